"""Bounded-memory estimates for inputs too large for exact answers.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``).  With
  ``lg_config_k = 14`` the relative standard error is about 0.8 %, so a 5 %
  bound holds with a wide margin; small counts are exact in the sketch's
  sparse mode.  Sketches are mergeable, so per-day sketches can be stored
  and combined later.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary) whose
  rank error is at most ``n / accuracy``; it returns values that occur in
  the data.
* Heavy GET paths use the frequent-items sketch of ``approx_top_k``, which
  keeps a fixed number of counters per task and merges them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspan.operators.ranking import check_positive
from logspan.operators.traffic import filter_method

HLL_LG_K = 14
QUANTILES = (0.25, 0.5, 0.75, 0.99)


def _named(column: str) -> Column:
    """The value behind a mark; sketches skip empty texts, which are values here."""
    return F.concat(F.lit("="), F.col(column))


def approx_unique_hosts_daily(records: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per local date: estimated number of distinct hosts."""
    return records.groupBy("request_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_named("host"), lg_k)).alias("hosts_estimate"))


def daily_host_sketches(records: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One summary per local date from which distinct hosts of any range follow: request_date, hosts."""
    return records.groupBy("request_date").agg(F.hll_sketch_agg(_named("host"), lg_k).alias("hosts"))


def unique_hosts_by_range(sketches: DataFrame, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Estimated distinct hosts of the ranges that end on each date: last_date, days, hosts_estimate.

    ``sketches`` are stored ones of :func:`daily_host_sketches`; requests are
    not read.  Each date's summary goes to the ranges that hold the date.
    """
    lengths = tuple(check_positive(n, "length") for n in lengths)
    ends = F.explode(F.sequence("request_date", F.date_add("request_date", F.col("days") - 1)))
    held = sketches.withColumn("days", F.explode(F.array(*map(F.lit, lengths)))).select("days", "hosts", ends.alias("last_date"))
    dates = sketches.select(F.col("request_date").alias("last_date"))
    return held.join(dates, "last_date", "left_semi").groupBy("last_date", "days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("hosts_estimate"))


def approx_unique_paths(records: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: estimated number of distinct paths (0 for an empty table)."""
    return records.agg(F.coalesce(
        F.hll_sketch_estimate(F.hll_sketch_agg(_named("path"), lg_k)), F.lit(0))
        .cast("bigint").alias("paths_estimate"))


def approx_size_quantiles(records: DataFrame, accuracy: int = 10000,
                          quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Rows of (p, size): a known size whose rank is within n/accuracy of p*n."""
    est = records.agg(F.percentile_approx(
        "size", F.array(*[F.lit(q) for q in quantiles]), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("p"),
                         F.col("_q").alias("size"))
    return (est.filter(F.col("_q").isNotNull())
            .select(F.inline(pairs))
            .select(F.col("p").cast("double"), F.col("size").cast("bigint")))


def approx_top_get_paths(records: DataFrame, n: int = 10, counters: int = 10_000) -> DataFrame:
    """Estimated top GET paths: path and requests_estimate.

    Spark's frequent-items sketch keeps ``counters`` counters at most, whatever
    the number of paths, so its memory and error are bounded.
    """
    check_positive(n)
    check_positive(counters, "counters")
    top = filter_method(records).agg(F.expr(f"approx_top_k(path, {n}, {max(n, counters)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("path"), F.col("count").cast("bigint").alias("requests_estimate"))
