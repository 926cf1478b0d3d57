"""Jobs on success rates: pooled, compared between channels, over time, and by what affects them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from statframe.functions.gamma import log_factorial
from statframe.operators.effects import outcome_effects
from statframe.operators.rates import chance_higher, fit_shared_rates
from statframe.plans.trial_jobs import unit_counts_frame
from statframe.sources.staging import staged
from statframe.sources.tables import read_table

_WHITE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def unit_rates_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's success rate from its own trials and from a prior fitted to all units.

    Units with few trials stay near the rate of all units.
    """
    counts = staged(unit_counts_frame(read_table(spark, data_dir, "trials")).select(
        "unit_id", "n", "k"), "unit-counts")
    a, b = fit_shared_rates(counts)
    rate = (F.col("k") + F.col("a")) / (F.col("n") + F.col("a") + F.col("b"))
    return counts.select("*", F.lit(a).alias("a"), F.lit(b).alias("b")).withColumn("rate", rate)


def channel_counts(trials: DataFrame) -> DataFrame:
    """Per channel the number n of current trials with an outcome, and k successes.

    Channels are told apart without outer white space and in lower case; trials
    without a channel are left out.
    """
    current = trials.groupBy("trial_id").agg(
        F.max_by("outcome", "arrived_ts").alias("outcome"),
        F.max_by("channel", "arrived_ts").alias("channel"))
    channel = F.lower(F.regexp_replace("channel", _WHITE, ""))
    return current.select(channel.alias("channel"), "outcome").filter(
        (F.col("channel") != "") & F.col("outcome").isin(0, 1)).groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == 1).alias("k"))


def channel_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of channels, how likely the first one's success rate is truly the higher."""
    counts = staged(channel_counts(read_table(spark, data_dir, "trials")), "channel-counts")
    a, b = (counts.select([F.col(c).alias(f"{c}_{side}") for c in counts.columns]) for side in "ab")

    @F.pandas_udf("double")
    def p_higher(n_a: pd.Series, k_a: pd.Series, n_b: pd.Series, k_b: pd.Series) -> pd.Series:
        return pd.Series([chance_higher(*row) for row in zip(n_a, k_a, n_b, k_b)], dtype=float)

    pairs = a.join(b, F.col("channel_a") < F.col("channel_b"))
    return pairs.select("channel_a", "channel_b", "n_a", "k_a", "n_b", "k_b",
                        p_higher("n_a", "k_a", "n_b", "k_b").alias("p_a_higher"))


def trial_outcome_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a trial's unit and its channel each add to its chance of success, and how sure that is.

    Effects are on the log odds.  Current trials with an outcome count.
    """
    current = read_table(spark, data_dir, "trials").groupBy("trial_id").agg(
        *[F.max_by(c, "arrived_ts").alias(c) for c in ("unit_id", "outcome", "channel")])
    name = F.lower(F.regexp_replace("channel", _WHITE, ""))
    cells = current.filter(F.col("outcome").isin(0, 1)).groupBy(
        "unit_id", F.when(name != "", name).alias("channel")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == 1).alias("k"))
    return outcome_effects(staged(cells, "outcome-counts"))


def _log_chance(n: Column, k: Column) -> Column:
    """Log of the chance of one order of k successes in n trials, all rates being as likely."""
    return log_factorial(k) + log_factorial(n - k) - log_factorial(n + 1)


# Splits whose weights differ by less than this share count as equally likely.
_SAME_WEIGHT = 1e-6


def unit_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unit, how likely its success rate changed once, when, and from what to what.

    Every time of a trial but the first may be the change.  Running counts are made
    per unit and hour and added up over the hours, so the trials of a busy unit are
    spread over many tasks.
    """
    current = read_table(spark, data_dir, "trials").groupBy("trial_id").agg(
        *[F.max_by(c, "arrived_ts").alias(c) for c in ("unit_id", "trial_ts", "outcome")])
    counts = F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == 1).alias("k")
    moments = staged(current.filter(F.col("outcome").isin(0, 1)).groupBy(
        "unit_id", F.date_trunc("hour", "trial_ts").alias("hour"), "trial_ts").agg(*counts),
        "unit-moments")

    def before(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    by_unit = Window.partitionBy("unit_id")
    earlier_hours = by_unit.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("unit_id", "hour").agg(F.sum("n").alias("n"), F.sum("k").alias("k")).select(
        "unit_id", "hour", before("n", earlier_hours).alias("hour_n"),
        before("k", earlier_hours).alias("hour_k"), F.sum("n").over(by_unit).alias("all_n"),
        F.sum("k").over(by_unit).alias("all_k"))
    earlier = Window.partitionBy("unit_id", "hour").orderBy("trial_ts").rowsBetween(
        Window.unboundedPreceding, -1)
    n, k, all_n, all_k = (F.col(c) for c in ("n", "k", "all_n", "all_k"))
    # A unit's first time has nothing before it.  It stays, without a weight, for units without others.
    splits = staged(moments.join(hours, ["unit_id", "hour"]).select(
        "unit_id", "trial_ts", "all_n", "all_k", (F.col("hour_n") + before("n", earlier)).alias("n"),
        (F.col("hour_k") + before("k", earlier)).alias("k")).withColumn(
        "weight", F.when(n > 0, _log_chance(n, k) + _log_chance(all_n - n, all_k - k))), "unit-splits")

    heaviest = splits.groupBy("unit_id").agg(F.max("weight").alias("heaviest"))
    lighter = F.col("weight") - F.col("heaviest")
    change = F.when(lighter >= -_SAME_WEIGHT, F.col("trial_ts"))
    found = splits.join(heaviest, "unit_id").groupBy("unit_id").agg(
        F.max("all_n").alias("all_n"), F.max("all_k").alias("all_k"),
        (F.max("heaviest") + F.log(F.avg(F.exp(lighter)))).alias("changed"),
        F.min(change).alias("change_ts"), F.min_by("n", change).alias("n"),
        F.min_by("k", change).alias("k"))
    odds_against = F.exp(_log_chance(all_n, all_k) - F.col("changed"))
    return found.select(
        "unit_id", all_n.alias("n"), all_k.alias("k"),
        F.coalesce(1 / (1 + odds_against), F.lit(0.0)).alias("p_changed"), "change_ts",
        ((k + 1) / (n + 2)).alias("rate_before"),
        ((all_k - k + 1) / (all_n - n + 2)).alias("rate_after"))


UNIT_RATE_CHANGES_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY arrived_ts DESC) AS rn FROM trials),
moments AS (
  SELECT unit_id, trial_ts, count(*) AS n, sum(outcome) AS k
  FROM latest WHERE rn = 1 AND outcome IN (0, 1) GROUP BY ALL),
sides AS (
  SELECT unit_id, trial_ts, sum(n) OVER u AS all_n, sum(k) OVER u AS all_k,
         sum(n) OVER (PARTITION BY unit_id ORDER BY trial_ts) - n AS n1,
         sum(k) OVER (PARTITION BY unit_id ORDER BY trial_ts) - k AS k1
  FROM moments WINDOW u AS (PARTITION BY unit_id)),
weighed AS (
  SELECT *, lgamma(all_k + 1) + lgamma(all_n - all_k + 1) - lgamma(all_n + 2) AS w0,
         CASE WHEN n1 > 0 THEN
           lgamma(k1 + 1) + lgamma(n1 - k1 + 1) - lgamma(n1 + 2) + lgamma(all_k - k1 + 1)
           + lgamma(all_n - n1 - all_k + k1 + 1) - lgamma(all_n - n1 + 2) END AS w
  FROM sides),
topped AS (SELECT *, max(w) OVER (PARTITION BY unit_id) AS top FROM weighed),
units AS (
  SELECT unit_id, any_value(all_n) AS n, any_value(all_k) AS k, any_value(w0) AS w0,
         any_value(top) + ln(avg(exp(w - top))) AS w1,
         min(trial_ts) FILTER (w >= top - 1e-6) AS change_ts,
         arg_min(n1, trial_ts) FILTER (w >= top - 1e-6) AS n1,
         arg_min(k1, trial_ts) FILTER (w >= top - 1e-6) AS k1
  FROM topped GROUP BY unit_id)
SELECT unit_id, CAST(n AS BIGINT) AS n, CAST(k AS BIGINT) AS k,
       CASE WHEN w1 IS NULL THEN 0.0 WHEN w0 - w1 > 700 THEN 0.0
            ELSE 1 / (1 + exp(w0 - w1)) END AS p_changed,
       change_ts, (k1 + 1) / (n1 + 2) AS rate_before, (k - k1 + 1) / (n - n1 + 2) AS rate_after
FROM units
"""
