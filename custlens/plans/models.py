"""Model design, candidate models, out-of-fold scores and model selection on MLlib.

* The design (median imputation, population-σ scaling, one-hot with unseen
  levels all zero) is fitted with distributed aggregates and applied as plain
  column expressions feeding `array_to_vector`, so scoring stays in the JVM.
* Splits are deterministic functions of CustomerID and a seed: a row's fold or
  holdout flag never depends on partitioning. The stratified holdout is exact
  (per label within one row of 20%) via prefix sums over hashed ids.
* Many fits (candidates × folds) are independent; they are submitted from a
  driver thread pool so Spark runs their jobs side by side, over inputs that
  were checkpointed once.
* Model sizes default small for laptop runs; `ModelParams` takes production
  sizes (hundreds of trees and boosting rounds), and the segmenter's `starts`
  its restart count.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.ranking import exact_quantiles_by, prefix_sums
from custlens.plans import metrics
from custlens.plans.features import NUMERIC_FEATURES
from custlens.session import materialize

KEY = "CustomerID"
CHURN_NUMERIC = NUMERIC_FEATURES + ["PredictedCLV"]
CLV_CANDIDATES = ["linear_regression", "random_forest", "gradient_boosting", "two_stage"]
CHURN_CANDIDATES = ["logistic_regression", "random_forest", "gradient_boosting"]
DEFAULT_SEED = 42
MAX_LEVELS = 10_000
CUSTOMERS_PER_TASK = 50_000


@dataclass
class ModelParams:
    rf_trees: int = 30
    rf_depth: int = 8
    rf_min_leaf: int = 3
    gbt_iters: int = 30
    gbt_depth: int = 4
    gbt_step: float = 0.1
    gbt_subsample: float = 0.9
    churn_gbt_depth: int = 5
    logistic_iters: int = 300
    folds: int = 5
    holdout: float = 0.2
    seed: int = DEFAULT_SEED
    parallelism: int = 8


# ---------------------------------------------------------------- design


@dataclass
class Design:
    numeric: list[str]
    medians: list[float]
    means: list[float]
    stds: list[float]
    categorical: str | None = None
    fill: str | None = None
    levels: list[str] = field(default_factory=list)

    def feature_names(self) -> list[str]:
        """Transformed names: 'num__<feature>' and 'cat__<column>_<level>'."""
        return [f"num__{c}" for c in self.numeric] + [f"cat__{self.categorical}_{lv}" for lv in self.levels]

    def columns(self) -> list[Column]:
        out = []
        for c, med, mean, sd in zip(self.numeric, self.medians, self.means, self.stds):
            x = F.coalesce(F.col(c).cast("double"), F.lit(float(med)))
            out.append((x - F.lit(float(mean))) / F.lit(float(sd) if sd and sd > 0 else 1.0))
        if self.categorical:
            v = F.coalesce(F.col(self.categorical), F.lit(self.fill))
            out += [F.when(v == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)) for lv in self.levels]
        return out

    def array(self) -> Column:
        return F.array(*self.columns())

    def check(self, df: DataFrame) -> None:
        """Fail naming every model input the frame lacks."""
        needed = list(self.numeric) + ([self.categorical] if self.categorical else [])
        missing = [c for c in needed if c not in df.columns]
        if missing:
            raise ValueError(f"Missing model input columns: {', '.join(missing)}")

    def vector(self) -> Column:
        return array_to_vector(self.array())

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "Design":
        return Design(**json.loads(text))


def _medians(df: DataFrame, numeric: list[str], parts: list[int | None]) -> list[list[float]]:
    """The exact medians of the rows outside each fold (None: of all rows), found in one pass for all of them."""
    held = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(fold).cast("int").alias("fold")) for i, fold in enumerate(parts)])
    if parts != [None]:
        held = F.filter(held, lambda part: part["fold"].isNull() | (part["fold"] != F.col("Fold")))
    values = F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("double").alias("v")) for c in numeric])
    long = df.select(F.inline(held), values.alias("values")).select("part", F.inline("values"))
    found = {(r["part"], r["f"]): r["q_0"] for r in exact_quantiles_by(long, ["part", "f"], "v", [0.5]).collect()}
    return [[float(found.get((i, c)) or 0.0) for c in numeric] for i in range(len(parts))]


def fit_design(df: DataFrame, numeric: list[str], categorical: str | None, medians: list[float] | None = None) -> Design:
    """Fit medians (exact, linear interpolation), means and population σ after
    imputation, the most frequent category and the sorted category levels. `medians` are those
    of the same rows, if they are known already."""
    medians = medians or _medians(df, numeric, [None])[0]
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in zip(numeric, medians)]
    row = df.agg(
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(filled)],
        *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(filled)],
    ).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(len(numeric))]
    stds = [float(row[f"s{i}"] or 0.0) for i in range(len(numeric))]
    fill, levels = None, []
    if categorical:
        counts = df.where(F.col(categorical).isNotNull()).groupBy(categorical).agg(F.count(F.lit(1)).alias("n"))
        top = counts.orderBy(F.desc("n"), categorical).limit(1).collect()
        fill = top[0][categorical] if top else "Unknown"
        levels = [r[0] for r in counts.select(categorical).orderBy(categorical).limit(MAX_LEVELS + 1).collect()]
        if len(levels) > MAX_LEVELS:
            raise ValueError(f"{categorical} has more than {MAX_LEVELS} levels; one-hot encoding is not suitable")
        levels = levels or [fill]
    return Design(numeric, medians, means, stds, categorical, fill, levels)


def design_matrix(df: DataFrame, design: Design, key: str = KEY) -> DataFrame:
    return df.select(key, design.array().alias("features"))


def save_design(spark: SparkSession, design: Design, path: str) -> None:
    spark.createDataFrame([(design.to_json(),)], "design string").coalesce(1).write.mode("overwrite").parquet(path)


def load_design(spark: SparkSession, path: str) -> Design:
    return Design.from_json(spark.read.parquet(path).first()["design"])


def stored_by_key(rows: DataFrame, size: int, key: str = KEY) -> DataFrame:
    """About `size` rows, stored in an order that they alone decide: tree models sample by position,
    so the same rows give the same model. Small tables take one task, as a fit runs hundreds of short jobs."""
    parts = max(1, -(-size // CUSTOMERS_PER_TASK))
    return materialize(rows.repartition(parts, key).sortWithinPartitions(key))


# ---------------------------------------------------------------- splits


def hash_key(seed: int, key: str = KEY) -> Column:
    """A 52-bit hash of the key: exactly representable as double, fixed by the seed."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(int(seed))), F.lit(1 << 52)).cast("double")


def folds(df: DataFrame, k: int = 5, seed: int = DEFAULT_SEED, key: str = KEY) -> DataFrame:
    """Shuffled fold 0..k−1 per row (hash of key and seed)."""
    return df.withColumn("Fold", F.pmod(F.xxhash64(F.col(key), F.lit(int(seed) + 1)), F.lit(k)).cast("int"))


def holdout_split(df: DataFrame, fraction: float = 0.2, seed: int = DEFAULT_SEED, key: str = KEY) -> DataFrame:
    """Random holdout flag: about `fraction` of rows, fixed by key and seed."""
    u = F.pmod(F.xxhash64(F.col(key), F.lit(int(seed))), F.lit(1_000_000)) / 1_000_000.0
    return df.withColumn("holdout", u < F.lit(fraction))


def stratified_positions(df: DataFrame, label: str, seed: int, key: str = KEY) -> DataFrame:
    """0-based position of each row within its label, in hashed-key order (exact, distributed)."""
    tagged = df.select("*", hash_key(seed, key).alias("_h"), F.lit(1).alias("_one"))
    pos = prefix_sums(tagged, "_h", ["_one"], group=[label], tiebreak=[key])
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    return pos.join(F.broadcast(sizes), label).withColumnRenamed("_one_before", "_pos").drop("_h", "_one")


def stratified_split(df: DataFrame, label: str = "ChurnLabel", fraction: float = 0.2, seed: int = DEFAULT_SEED, key: str = KEY) -> DataFrame:
    """holdout = first round(fraction·n) rows of each label in hashed order, so each label's
    holdout size is within 0.5 of fraction·n."""
    pos = stratified_positions(df, label, seed, key)
    return pos.withColumn("holdout", F.col("_pos") < F.round(F.col("_n") * F.lit(fraction))).drop("_pos", "_n")


def stratified_folds(df: DataFrame, label: str, k: int = 5, seed: int = DEFAULT_SEED, key: str = KEY) -> DataFrame:
    pos = stratified_positions(df, label, seed + 1, key)
    return pos.withColumn("Fold", F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_pos", "_n")


# ---------------------------------------------------------------- CLV models


@dataclass
class ClvModel:
    kind: str
    design: Design
    models: dict

    def with_scores(self, df: DataFrame) -> DataFrame:
        """The rows with prediction (revenue, ≥ 0 only for two-stage) and log_prediction (explained
        space) added; two-stage models add buy_probability too."""
        self.design.check(df)
        own = [F.col(c) for c in df.columns]
        x = df.withColumn("features", self.design.vector())
        if self.kind == "two_stage":
            own.append(F.col("buy_probability"))
            bought = self.models["clf"].transform(x).withColumn("buy_probability", vector_to_array("probability")[1])
            x = bought.select(*own, "features")
            revenue = F.col("buy_probability") * F.greatest(F.expm1("prediction"), F.lit(0.0))
        else:
            revenue = F.col("prediction") if self.kind == "linear_regression" else F.expm1("prediction")
        out = self.models["reg"].transform(x)
        return out.select(*own, revenue.alias("prediction"), F.col("prediction").alias("log_prediction"))

    def predict(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """The key and the added columns of `with_scores`."""
        bought = ["buy_probability"] if self.kind == "two_stage" else []
        return self.with_scores(df).select(key, "prediction", "log_prediction", *bought)


def _clv_regressor(kind: str, p: ModelParams, label: str):
    if kind == "linear_regression":
        return LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, solver="normal")
    if kind == "random_forest":
        return RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=p.rf_trees, maxDepth=p.rf_depth,
                                     minInstancesPerNode=p.rf_min_leaf, seed=p.seed)
    return GBTRegressor(featuresCol="features", labelCol=label, maxIter=p.gbt_iters, maxDepth=p.gbt_depth,
                        stepSize=p.gbt_step, subsamplingRate=p.gbt_subsample, seed=p.seed)


def fit_clv(train: DataFrame, kind: str, p: ModelParams, target: str = "FutureRevenue", design: Design | None = None) -> ClvModel:
    """A CLV model of one kind; `design` is that of the same rows, if it is fitted already."""
    design = design or fit_design(train, NUMERIC_FEATURES, "Country")
    y = F.col(target).cast("double")
    x = train.select(design.vector().alias("features"), y.alias("y"), F.log1p(y).alias("ly"))
    if kind == "linear_regression":
        return ClvModel(kind, design, {"reg": _clv_regressor(kind, p, "y").fit(x)})
    if kind in ("random_forest", "gradient_boosting"):
        return ClvModel(kind, design, {"reg": _clv_regressor(kind, p, "ly").fit(x)})
    buy = x.withColumn("buy", (F.col("y") > 0).cast("double"))
    clf = GBTClassifier(featuresCol="features", labelCol="buy", maxIter=p.gbt_iters, maxDepth=p.gbt_depth,
                        stepSize=p.gbt_step, subsamplingRate=p.gbt_subsample, seed=p.seed)
    stages = [(clf, buy), (_clv_regressor("gradient_boosting", p, "ly"), buy.where(F.col("y") > 0))]
    clf, reg = in_parallel(lambda stage: stage[0].fit(stage[1]), stages, p.parallelism)
    return ClvModel("two_stage", design, {"clf": clf, "reg": reg})


# ---------------------------------------------------------------- churn models


@dataclass
class ChurnModel:
    kind: str
    design: Design
    model: object

    def with_scores(self, df: DataFrame) -> DataFrame:
        """The rows with the probability of churn added."""
        self.design.check(df)
        out = self.model.transform(df.withColumn("features", self.design.vector()))
        return out.select(*df.columns, vector_to_array("probability")[1].alias("probability"))

    def predict(self, df: DataFrame, key: str = KEY) -> DataFrame:
        return self.with_scores(df).select(key, "probability")


def fit_churn(
    train: DataFrame, kind: str, p: ModelParams, label: str = "ChurnLabel", numeric: list[str] = CHURN_NUMERIC,
    design: Design | None = None,
) -> ChurnModel:
    """A churn model of one kind; `design` is that of the same rows and features, if it is fitted already."""
    design = design or fit_design(train, numeric, "ClusterLabel")
    x = train.select(design.vector().alias("features"), F.col(label).cast("double").alias("label"))
    if kind == "logistic_regression":
        n = max(1, x.count())
        est = LogisticRegression(maxIter=p.logistic_iters, regParam=1.0 / n, elasticNetParam=0.0, standardization=False)
    elif kind == "random_forest":
        est = RandomForestClassifier(numTrees=p.rf_trees, maxDepth=p.rf_depth, minInstancesPerNode=p.rf_min_leaf, seed=p.seed)
    else:
        est = GBTClassifier(maxIter=p.gbt_iters, maxDepth=p.churn_gbt_depth, stepSize=p.gbt_step, seed=p.seed)
    return ChurnModel(kind, design, est.fit(x))


# ---------------------------------------------------------------- parallel fitting


def in_parallel(fn, items: list, parallelism: int):
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fn, items))


def _designs(train: DataFrame, parts: list[int | None], numeric: list[str], categorical: str, parallelism: int) -> dict[int | None, Design]:
    """The design of the rows outside each fold (None: of all rows), which all candidates share."""

    def fit(part: tuple[int | None, list[float]]) -> Design:
        fold, medians = part
        return fit_design(train if fold is None else train.where(F.col("Fold") != fold), numeric, categorical, medians)

    return dict(zip(parts, in_parallel(fit, list(zip(parts, _medians(train, numeric, parts))), parallelism)))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def clv_model_selection(
    dataset: DataFrame, p: ModelParams = ModelParams(), candidates: list[str] = CLV_CANDIDATES, cross_validate: bool = True
):
    """Holdout metrics and CV R² per candidate; returns (table, best kind). The CV figures never decide."""
    data = materialize(folds(holdout_split(dataset, p.holdout, p.seed), p.folds, p.seed))
    train, test = data.where(~F.col("holdout")), data.where(F.col("holdout"))
    jobs = [(c, None) for c in candidates] + [(c, f) for c in candidates for f in range(p.folds) if cross_validate]
    designs = _designs(train, [None, *range(p.folds if cross_validate else 0)], NUMERIC_FEATURES, "Country", p.parallelism)

    def run(job):
        kind, fold = job
        fit_on = train if fold is None else train.where(F.col("Fold") != fold)
        score_on = test if fold is None else train.where(F.col("Fold") == fold)
        model = fit_clv(fit_on, kind, p, design=designs[fold])
        return model.with_scores(score_on).select(KEY, F.lit(kind).alias("model"), F.lit(-1 if fold is None else fold).alias("fold"),
                           F.col("FutureRevenue").alias("y"), F.col("prediction").alias("s"))

    # The slowest kinds are last in the list. They start first, so that none of them is left to run alone.
    preds = materialize(union_all(in_parallel(run, jobs[::-1], p.parallelism)))
    hold = preds.where(F.col("fold") == -1)
    reg = metrics.regression_metrics_by(hold, "model", "y", "s")
    sp = metrics.spearman_by(hold, "model", "y", "s").select("model", "spearman")
    lift = metrics.top_decile_lift_by(hold, "model", "y", "s", KEY).select("model", F.col("lift").alias("top_decile_lift"))
    cv = preds.where(F.col("fold") >= 0).withColumn("g", F.concat_ws("#", "model", F.col("fold").cast("string")))
    cv_r2 = metrics.regression_metrics_by(cv, "g", "y", "s").select(
        F.split("g", "#")[0].alias("model"), "r2"
    ).groupBy("model").agg(F.avg("r2").alias("cv_r2_mean"), F.stddev_pop("r2").alias("cv_r2_std"))
    order = F.array_position(F.array(*[F.lit(c) for c in candidates]), F.col("model"))
    table = sp.join(lift, "model").join(reg, "model").join(cv_r2, "model", "left").withColumn("_order", order)
    rows = table.collect()
    best = sorted(rows, key=lambda r: (-(r["spearman"] if r["spearman"] is not None else float("-inf")), r["_order"]))[0]["model"]
    spark = dataset.sparkSession
    result = spark.createDataFrame(
        [(r["model"], r["spearman"], r["top_decile_lift"], r["rmse"], r["mae"], r["r2"], r["cv_r2_mean"], r["cv_r2_std"],
          r["model"] == best, r["_order"]) for r in rows],
        "model string, spearman double, top_decile_lift double, rmse double, mae double, r2 double, "
        "cv_r2_mean double, cv_r2_std double, is_best boolean, _order int",
    ).orderBy("_order").drop("_order")
    return result, best


def churn_model_selection(
    dataset: DataFrame, p: ModelParams = ModelParams(), candidates: list[str] = CHURN_CANDIDATES, cross_validate: bool = True
):
    """Stratified holdout metrics and stratified CV AUC per candidate; returns (table, best kind). The CV figures never decide."""
    size = dataset.count()
    data = stored_by_key(stratified_split(dataset, "ChurnLabel", p.holdout, p.seed), size)
    train = stored_by_key(stratified_folds(data.where(~F.col("holdout")), "ChurnLabel", p.folds, p.seed), size)
    test = data.where(F.col("holdout"))
    jobs = [(c, None) for c in candidates] + [(c, f) for c in candidates for f in range(p.folds) if cross_validate]
    designs = _designs(train, [None, *range(p.folds if cross_validate else 0)], CHURN_NUMERIC, "ClusterLabel", p.parallelism)

    def run(job):
        kind, fold = job
        fit_on = train if fold is None else train.where(F.col("Fold") != fold)
        score_on = test if fold is None else train.where(F.col("Fold") == fold)
        model = fit_churn(fit_on, kind, p, design=designs[fold])
        return model.with_scores(score_on).select(KEY, F.lit(kind).alias("model"), F.lit(-1 if fold is None else fold).alias("fold"),
                           F.col("ChurnLabel").alias("y"), F.col("probability").alias("p"))

    # The slowest kinds are last in the list. They start first, so that none of them is left to run alone.
    preds = materialize(union_all(in_parallel(run, jobs[::-1], p.parallelism)))
    hold = preds.where(F.col("fold") == -1)
    cls = metrics.classification_metrics_by(hold, "model", "y", "p")
    auc = metrics.roc_auc_by(hold, "model", "y", "p").select("model", "roc_auc")
    cv = preds.where(F.col("fold") >= 0).withColumn("g", F.concat_ws("#", "model", F.col("fold").cast("string")))
    cv_auc = metrics.roc_auc_by(cv, "g", "y", "p").select(F.split("g", "#")[0].alias("model"), "roc_auc").groupBy("model").agg(
        F.avg("roc_auc").alias("cv_auc_mean"), F.stddev_pop("roc_auc").alias("cv_auc_std")
    )
    order = F.array_position(F.array(*[F.lit(c) for c in candidates]), F.col("model"))
    rows = cls.join(auc, "model").join(cv_auc, "model", "left").withColumn("_order", order).collect()
    best = sorted(rows, key=lambda r: (-(r["roc_auc"] if r["roc_auc"] is not None else float("-inf")), r["_order"]))[0]["model"]
    result = dataset.sparkSession.createDataFrame(
        [(r["model"], r["accuracy"], r["precision"], r["recall"], r["f1"], r["brier"], r["roc_auc"], r["cv_auc_mean"],
          r["cv_auc_std"], r["model"] == best, r["_order"]) for r in rows],
        "model string, accuracy double, precision double, recall double, f1 double, brier double, roc_auc double, "
        "cv_auc_mean double, cv_auc_std double, is_best boolean, _order int",
    ).orderBy("_order").drop("_order")
    return result, best


def out_of_fold_clv(dataset: DataFrame, kind: str, p: ModelParams = ModelParams(), clip: bool = True) -> DataFrame:
    """Each customer scored by a model (whole design included) fitted on the other folds."""
    data = materialize(folds(dataset, p.folds, p.seed))
    designs = _designs(data, list(range(p.folds)), NUMERIC_FEATURES, "Country", p.parallelism)

    def run(fold: int) -> DataFrame:
        model = fit_clv(data.where(F.col("Fold") != fold), kind, p, design=designs[fold])
        return model.with_scores(data.where(F.col("Fold") == fold)).select(KEY, "Fold", "prediction")

    preds = union_all(in_parallel(run, list(range(p.folds)), p.parallelism))
    score = F.greatest(F.col("prediction"), F.lit(0.0)) if clip else F.col("prediction")
    return preds.select(KEY, F.col("Fold").cast("int"), score.alias("PredictedCLV"))


def two_stage_scores(dataset: DataFrame, p: ModelParams = ModelParams()) -> DataFrame:
    model = fit_clv(materialize(dataset), "two_stage", p)
    return model.predict(dataset).select(KEY, F.col("buy_probability").alias("BuyProbability"), F.col("prediction").alias("PredictedCLV"))


def background_sample(dataset: DataFrame, n: int = 200, seed: int = DEFAULT_SEED, key: str = KEY) -> DataFrame:
    """min(n, rows) rows chosen by the smallest hash of (key, seed): fixed by the seed,
    independent of partitioning; each task keeps at most n rows (TakeOrderedAndProject)."""
    return dataset.orderBy(hash_key(seed, key), key).limit(n)
