"""Mixing sources to target weights, budgeted through a tree of domains, languages and sources.

The token budget flows down the tree by weight. A branch can't take more than its texts
hold in `max_epochs` readings; what it leaves goes to its siblings by their weights, and
only what they can't take either goes back up to the parent's siblings. A source gives
whole epochs and then the beginning of one more, in an order drawn from the seed.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.sources.tables import read_table

LEVELS = ("__domain", "__language", "__source")
PART_ROWS = 4096  # documents that are put in order together
_SPAN = 1 << 62

CURATED = ("src3", "src7", "src11", "src15", "src19")
#: Weights by path from the root; paths that aren't listed weigh 1.
WEIGHTS = {("curated",): 1.0, ("web",): 3.0, ("curated", "en"): 2.0, ("web", "en"): 3.0, ("web", "en", "src0"): 2.0}
MAX_EPOCHS = 2


def share_out(budget: float, limits: dict[str, float], weights: dict[str, float]) -> dict[str, float]:
    """Split a budget by weight; what one can't take goes to the others by their weights."""
    shares, open_ = dict.fromkeys(limits, 0.0), {k for k in limits if weights[k] > 0 and limits[k] > 0}
    while open_:
        unit = budget / sum(weights[k] for k in open_)
        full = {k for k in open_ if limits[k] <= unit * weights[k]}
        for k in full or open_:
            shares[k] = limits[k] if full else unit * weights[k]
            budget -= shares[k] if full else 0
        if not full:
            break
        open_ -= full
    return shares


def leaf_budgets(supply: dict[tuple[str, ...], int], budget: float, weights: dict[tuple[str, ...], float], max_epochs: float) -> dict[tuple[str, ...], int]:
    """Tokens to take from each leaf of the tree, given the tokens that it holds. Nothing comes from below a weight of 0."""
    out: dict[tuple[str, ...], int] = {}
    usable = {leaf for leaf in supply if all(weights.get(leaf[:i], 1.0) > 0 for i in range(1, len(leaf) + 1))}

    def descend(path: tuple[str, ...], leaves: dict[tuple[str, ...], int], amount: float) -> None:
        if path in leaves:
            out[path] = int(amount + 1e-6)
            return
        below = defaultdict(dict)
        for leaf, tokens in leaves.items():
            below[leaf[len(path)]][leaf] = tokens
        limits = {k: max_epochs * sum(n for leaf, n in v.items() if leaf in usable) for k, v in below.items()}
        for k, share in share_out(amount, limits, {k: weights.get((*path, k), 1.0) for k in below}).items():
            descend((*path, k), below[k], share)

    if supply:
        descend((), supply, budget)
    return out


def mix_sources(
    df: DataFrame,
    domain: Column,
    weights: dict[tuple[str, ...], float],
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 1,
    text: str = "text",
    id_col: str = "doc_id",
    language: str = "lang",
    source: str = "source",
) -> DataFrame:
    """The documents that make up the mix, with `epoch` (from 1); repeated ones come once per epoch.

    Tokens are words between white space. budget: tokens in all, by default as many as the
    input has. Documents stay whole: a leaf's last epoch ends before or after the one that crosses
    its budget, whichever is nearer.
    Null languages and sources are a branch named ''. Rows with the same id and text stay
    together. The leaves, one per domain, language and source, must fit in the driver.
    """
    df = df.drop("epoch")
    named = df.withColumns({
        LEVELS[0]: F.coalesce(domain, F.lit("")), LEVELS[1]: F.coalesce(language, F.lit("")), LEVELS[2]: F.coalesce(source, F.lit("")),
    })
    tokens = F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")
    leaves = named.groupBy(*LEVELS).agg(F.sum(tokens).alias("tokens"), F.count(F.lit(1)).alias("rows")).collect()
    supply = {tuple(r[:3]): r.tokens for r in leaves}
    budgets = leaf_budgets(supply, sum(supply.values()) if budget is None else budget, weights, max_epochs)
    plan = []
    for r in leaves:
        whole, rest = divmod(budgets[tuple(r[:3])], r.tokens) if r.tokens else (0, 0)
        plan.append((*r[:3], whole, rest, r.rows // PART_ROWS + 1))
    schema = ", ".join(f"{c} string" for c in LEVELS)
    plan = df.sparkSession.createDataFrame(plan, f"{schema}, __whole bigint, __rest bigint, __parts bigint")
    draw = F.pmod(F.xxhash64(F.lit(seed), "__whole", id_col, text), F.lit(_SPAN))
    drawn = named.join(F.broadcast(plan), list(LEVELS)).withColumn("__draw", draw)
    limits = _last_draws(drawn.withColumn("__tokens", tokens))
    chosen = drawn.join(F.broadcast(limits), list(LEVELS), "left")
    copies = F.col("__whole") + F.when(F.col("__draw") <= F.col("__limit"), 1).otherwise(0)
    return chosen.withColumn("epoch", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies.cast("int"))))).select(*df.columns, "epoch")


def _last_draws(drawn: DataFrame) -> DataFrame:
    """For each leaf the largest draw up to which its documents come nearest to the rest of its budget.

    Documents fall into parts by their draw. Sums over the parts tell in which one the budget
    ends, and only that part is put in order.
    """
    share = F.floor(F.col("__draw") / F.lit(float(_SPAN)) * F.col("__parts"))
    rows = drawn.withColumn("__part", F.least(share, F.col("__parts") - 1)).select(*LEVELS, "__part", "__draw", "__tokens", "__rest")
    sums = rows.groupBy(*LEVELS, "__part", "__rest").agg(F.sum("__tokens").alias("n"), F.max("__draw").alias("last"))
    upto = sums.withColumn("end", F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("__part")))
    fits = upto.where(F.col("end") <= F.col("__rest")).groupBy(*LEVELS).agg(F.max("last").alias("__limit"))
    ends = upto.where("end > __rest and end - n <= __rest").groupBy(*LEVELS).agg(F.min_by(F.struct("__part", (F.col("end") - F.col("n")).alias("before")), "__part").alias("e"))
    ends = ends.select(*LEVELS, F.col("e.__part").alias("__part"), F.col("e.before").alias("before"))
    within = rows.join(F.broadcast(ends), [*LEVELS, "__part"]).groupBy(*LEVELS, "__draw", "__rest", "before").agg(F.sum("__tokens").alias("n"))
    running = within.withColumn("end", F.col("before") + F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("__draw")))
    nearer = F.col("end") - F.col("__rest") < F.col("__rest") - (F.col("end") - F.col("n"))
    inside = running.where((F.col("end") <= F.col("__rest")) | nearer).groupBy(*LEVELS).agg(F.max("__draw").alias("__limit"))
    return fits.unionByName(inside).groupBy(*LEVELS).agg(F.max("__limit").alias("__limit"))


def standing_mix(df: DataFrame) -> DataFrame:
    """The mix of curated and web sources used for training, as large as the input."""
    domain = F.when(F.col("source").isin(*CURATED), "curated").otherwise("web")
    return mix_sources(df, domain, WEIGHTS)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the training mix reads, and in which epochs."""
    return standing_mix(read_table(spark, data_dir, "documents")).select("doc_id", "lang", "source", "epoch")
