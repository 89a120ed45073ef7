"""Score the request stream continuously and append the results to the audit log.

A request counts once, however late it is sent again: each micro-batch leaves out the
requests that the log already answers. A micro-batch is one batch of the log, named by the
stream's checkpoint and its number, so a replay after a restart adds nothing twice.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.plans.audit_log import LOG_COLUMNS, AuditLog, batch_key
from custlens.plans.features import customer_features
from custlens.plans.registry import production_version
from custlens.plans.serving import audit_rows, score_requests
from custlens.plans.training import Trained, stored_clean, trained_for
from custlens.session import materialize, work_path
from custlens.sources.tables import read_table
from custlens.streaming.sources import table_stream


def score_stream(
    requests: DataFrame, features: DataFrame, t: Trained, model_version: Column, audit: AuditLog, checkpoint: str,
    available_now: bool = True,
):
    """Start the stream that scores requests and appends them to `audit`."""

    def process(batch: DataFrame, batch_id: int) -> None:
        started = time.time()
        answered = audit.read(with_requests=True).select("request_id")
        fresh = batch.drop("channel").dropDuplicates(["request_id"]).join(answered, "request_id", "left_anti")
        scored = score_requests(fresh, features, t, model_version, explanations=False).persist()
        scored.count()
        latency = (time.time() - started) * 1000.0
        if not audit.append(audit_rows(scored, F.lit(latency)), batch_key(checkpoint, batch_id)):
            raise RuntimeError(f"micro-batch {batch_id} isn't in the audit log; it is scored again at the next start")
        scored.unpersist()

    writer = requests.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def score_request_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests as a stream and return what the audit log then holds."""
    t = trained_for(spark, data_dir)
    feats = materialize(customer_features(stored_clean(spark, data_dir)))
    version = spark.range(1).select(production_version(read_table(spark, data_dir, "model_registry"))).first()[0]
    out = work_path(spark, "request_stream", uuid.uuid4().hex)
    audit = AuditLog(spark, os.path.join(out, "audit_log"))
    stream = score_stream(table_stream(spark, data_dir, "score_requests"), feats, t, F.lit(version), audit, os.path.join(out, "checkpoint"))
    stream.awaitTermination()
    return audit.read(with_requests=True).select("request_id", *LOG_COLUMNS)
