"""Chain diagnostics as distributed aggregates over draws tables.

A draws table has one row per (key, iter).  Every diagnostic here is written
as joins and grouped aggregates that combine partially before a shuffle, so
a chain holding a large share of all draws is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statframe.sources.staging import staged


def with_previous(draws: DataFrame, key: str = "chain_id") -> DataFrame:
    """Attach ``prev_x``, the draw at iter - 1 when stored, by an equi-join.

    Joining on (key, iter) spreads each chain over all tasks, unlike a
    window ordered within the chain.
    """
    prev = draws.select(key, (F.col("iter") + 1).alias("iter"), F.col("x").alias("prev_x"))
    return draws.select(key, "iter", "x").join(prev, [key, "iter"], "left")


def chain_summary(draws: DataFrame, key: str = "chain_id") -> DataFrame:
    paired = with_previous(draws, key)
    has_prev = F.col("prev_x").isNotNull()
    moved = has_prev & ~F.col("x").eqNullSafe(F.col("prev_x"))
    agg = paired.groupBy(key).agg(
        F.count(F.lit(1)).alias("draws"),
        F.max("iter").alias("last_iter"),
        F.min("iter").alias("first_iter"),
        F.avg("x").alias("mean"),
        F.var_samp("x").alias("variance"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.count_if(has_prev).alias("pairs"),
        F.count_if(moved).alias("moves"))
    contiguous = (F.col("first_iter") == 0) & (F.col("draws") == F.col("last_iter") + 1)
    rate = F.when(F.col("pairs") > 0, F.col("moves") / F.col("pairs"))
    return agg.select(key, "draws", "last_iter", contiguous.alias("contiguous"), "mean",
                      "variance", "min_x", "max_x", rate.alias("acceptance_rate"))


def exact_quantiles(draws: DataFrame, probs: dict[str, float], key: str = "chain_id",
                    partitions: int | None = None) -> DataFrame:
    """Per key, the draw at 1-based rank ceil(q N) (rank 1 when that is 0).

    Draws are range-partitioned on (key, x) and sorted within partitions, so
    a long chain is spread over many tasks.  Row numbers within a sorted
    partition are contiguous, and per (key, partition) counts give each
    partition's rank offset, so every draw gets its exact rank without a
    task ever holding a whole chain.
    """
    spark = draws.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: range bounds are sampled, so a second pass could cut elsewhere.
    ordered = staged(draws.select(key, "x").repartitionByRange(parts, key, "x")
                     .sortWithinPartitions(key, "x")
                     .select(key, "x", F.spark_partition_id().alias("pid"),
                             F.monotonically_increasing_id().alias("row")), "ordered-draws")
    pieces = ordered.groupBy(key, "pid").agg(F.count(F.lit(1)).alias("cnt"),
                                            F.min("row").alias("first_row"))
    before = Window.partitionBy(key).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(key, "pid", "first_row",
                           F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("offset"),
                           F.sum("cnt").over(Window.partitionBy(key)).alias("n"))
    ranked = ordered.join(pieces, [key, "pid"]).select(
        key, "x", "n", (F.col("offset") + F.col("row") - F.col("first_row") + 1).alias("rk"))

    def target(q: float):
        return F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("n")).cast("bigint"))
    wanted = None
    for q in probs.values():
        cond = F.col("rk") == target(q)
        wanted = cond if wanted is None else (wanted | cond)
    picked = ranked.filter(wanted)
    return picked.groupBy(key).agg(
        F.first("n").cast("bigint").alias("n"),
        *[F.max(F.when(F.col("rk") == target(q), F.col("x"))).alias(name)
          for name, q in probs.items()])


def approx_quantiles(draws: DataFrame, probs: dict[str, float], key: str = "chain_id",
                     accuracy: int = 10_000) -> DataFrame:
    """Per key quantile estimates from mergeable Greenwald-Khanna sketches.

    The rank error is at most N / accuracy, and the sketches combine
    partially, so hot keys cost one bounded sketch per task.
    """
    qs = list(probs.values())
    agg = draws.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx("x", qs, accuracy).alias("qs"))
    return agg.select(key, "n", *[F.col("qs")[idx].alias(name)
                                  for idx, name in enumerate(probs)])


def split_rhat(draws: DataFrame, key: str = "chain_id", min_draws: int = 8) -> DataFrame:
    """Split-chain potential scale reduction for chains stored as 0..L.

    The second half of each chain (iters >= floor((L+1)/2), an even count)
    is split into two halves of h draws; rhat compares between-half and
    within-half variance.
    """
    shape = draws.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"), F.min("iter").alias("lo"),
                                   F.max("iter").alias("hi"))
    shape = shape.filter((F.col("lo") == 0) & (F.col("cnt") == F.col("hi") + 1)
                         & (F.col("cnt") >= min_draws))
    start = F.floor(F.col("cnt") / 2)
    h = F.floor((F.col("cnt") - start) / 2)
    shape = shape.select(key, start.alias("start"), h.alias("h"))
    tagged = draws.select(key, "iter", "x").join(shape, key)
    tagged = tagged.filter((F.col("iter") >= F.col("start"))
                           & (F.col("iter") < F.col("start") + 2 * F.col("h")))
    half = F.when(F.col("iter") < F.col("start") + F.col("h"), 1).otherwise(2)
    halves = tagged.groupBy(key, half.alias("half")).agg(
        F.first("h").alias("h"), F.avg("x").alias("m"), F.var_samp("x").alias("s"))
    per = halves.groupBy(key).agg(
        F.first("h").alias("h"),
        F.max(F.when(F.col("half") == 1, F.col("m"))).alias("m1"),
        F.max(F.when(F.col("half") == 2, F.col("m"))).alias("m2"),
        F.max(F.when(F.col("half") == 1, F.col("s"))).alias("s1"),
        F.max(F.when(F.col("half") == 2, F.col("s"))).alias("s2"))
    w = (F.col("s1") + F.col("s2")) / 2
    b = F.col("h") * (F.col("m1") - F.col("m2")) * (F.col("m1") - F.col("m2")) / 2
    v = (F.col("h") - 1) * w / F.col("h") + b / F.col("h")
    rhat = F.when(w != 0, F.sqrt(v / w))
    return per.select(key, F.col("h").cast("bigint").alias("h"), rhat.alias("rhat"))


def effective_sample_size(draws: DataFrame, key: str = "chain_id") -> DataFrame:
    """Effective sample size per chain by the batch-means method.

    Draws are cut, in iter order, into batches of a = floor(sqrt(N)) draws;
    the integrated autocorrelation time is tau = a * var(batch means) /
    var(draws), and ess = N / tau.  Both are null for a chain that never moved.
    Everything is a grouped aggregate, so long chains spread over all tasks.
    """
    stats = draws.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min("iter").alias("lo"),
                                   F.var_samp("x").alias("var_x"))
    stats = stats.withColumn("a", F.greatest(F.lit(1), F.floor(F.sqrt("n"))).cast("bigint"))
    tagged = draws.select(key, "iter", "x").join(stats.select(key, "lo", "a", "n"), key)
    batch = F.floor((F.col("iter") - F.col("lo")) / F.col("a"))
    batches = tagged.groupBy(key, batch.alias("b")).agg(
        F.avg("x").alias("bm"), F.count(F.lit(1)).alias("size"), F.first("a").alias("a"))
    full = batches.filter(F.col("size") == F.col("a"))
    per = full.groupBy(key).agg(F.var_samp("bm").alias("var_bm"), F.count(F.lit(1)).alias("nb"))
    out = stats.join(per, key, "left")
    tau = F.when(F.col("var_x") > 0, F.col("a") * F.col("var_bm") / F.col("var_x"))
    ess = F.when((F.col("nb") >= 2) & (tau > 0), F.col("n") / tau)
    return out.select(key, F.col("n").cast("bigint").alias("n"), tau.alias("tau"),
                      ess.alias("ess"))
