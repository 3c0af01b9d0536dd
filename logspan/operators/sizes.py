"""Response-size statistics.

Sizes are the ``size`` column; NULL means the log said ``-`` (unknown) and
such rows never take part in a size statistic.  Zero and negative sizes are
known sizes.

Exact quantiles interpolate linearly at position ``(n - 1) * p`` of the
ascending values, the same rule as Spark's ``percentile`` and pandas'
``quantile``.  Those keep a counter for each distinct size in one place;
:func:`exact_quantiles` spreads the counters over tasks by ranges of sizes.
:mod:`logspan.operators.approx` has the sketch version, which needs one pass.
One-row aggregates (the cap, the histogram bounds) are attached to rows
as scalar subqueries: Spark computes them once, before the main stage, and
reads them as constants, so no join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logspan.schema import RECORD_COLUMNS
from logspan.session import materialize

QUARTILES = (0.25, 0.5, 0.75)


def known_sizes(records: DataFrame) -> DataFrame:
    """Rows whose size is known (not NULL), zero and negative included."""
    return records.filter(F.col("size").isNotNull())


KNOWN_SIZES_SQL = """
SELECT host, "timestamp", request_date, method, path, protocol, status, size,
       utc_offset_seconds
FROM access_records WHERE size IS NOT NULL
"""


def size_stats(records: DataFrame) -> DataFrame:
    """One row: minimum, maximum and mean of known sizes (NULL if none)."""
    return records.agg(
        F.min("size").alias("minimum"),
        F.max("size").alias("maximum"),
        F.avg("size").alias("average"),
    )


SIZE_STATS_SQL = """
SELECT min(size)::BIGINT AS minimum, max(size)::BIGINT AS maximum,
       avg(size)::DOUBLE AS average
FROM access_records
"""


def exact_quantiles(rows: DataFrame, column: str, quantiles: tuple[float, ...]) -> DataFrame:
    """One row: ``quantiles`` of a whole-number column, as an array of doubles.

    Values are counted, and the counts saved in ranges of values.  How many rows
    each range holds tells in which one a position lies; running totals within
    it find the value.  The array holds NULLs if the column has no value.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "value-counts")
    # One row for each range.
    parts = counts.groupBy("part").agg(F.sum("n").alias("held"))
    before = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    last = parts.agg(F.sum("held") - 1).scalar()
    placed = counts.join(before, "part").select(
        "value", "n", (F.sum("n").over(Window.partitionBy("part").orderBy("value")) + F.col("before")).alias("upto"))

    def value_at(position: Column) -> Column:
        here = (F.col("upto") > position) & (F.col("upto") - F.col("n") <= position)
        return F.max(F.when(here, F.col("value"))).cast("double")

    found = []
    for q in quantiles:
        at = last * F.lit(float(q))
        low, high = F.floor(at), F.ceil(at)
        found.append(F.when(low == high, value_at(low)).otherwise((high - at) * value_at(low) + (at - low) * value_at(high)))
    return placed.agg(F.array(*found).alias("quantiles"))


def size_profile(records: DataFrame) -> DataFrame:
    """One row: count, mean, sample stddev, min, quartiles and max of sizes."""
    quartiles = exact_quantiles(records, "size", QUARTILES).scalar()
    return records.agg(
        F.count("size").alias("count"),
        F.avg("size").alias("mean"),
        F.stddev_samp("size").alias("stddev"),
        F.min("size").alias("min"),
        F.max("size").alias("max"),
    ).select("count", "mean", "stddev", "min", *(quartiles[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))), "max")


SIZE_PROFILE_SQL = """
SELECT count(size)::BIGINT AS count, avg(size)::DOUBLE AS mean,
       stddev_samp(size)::DOUBLE AS stddev, min(size)::BIGINT AS min,
       quantile_cont(size, 0.25)::DOUBLE AS q25, quantile_cont(size, 0.5)::DOUBLE AS q50,
       quantile_cont(size, 0.75)::DOUBLE AS q75, max(size)::BIGINT AS max
FROM access_records
"""


def size_bounds(records: DataFrame, quantile: float = 0.99) -> DataFrame:
    """One row: ``lo`` (smallest known size) and ``cap`` (exact quantile)."""
    if not 0.0 <= quantile <= 1.0:
        raise ValueError(f"quantile must lie in [0, 1], got {quantile!r}")
    cap = exact_quantiles(records, "size", (quantile,)).scalar()
    return records.agg(F.min("size").cast("double").alias("lo")).select("lo", cap[0].alias("cap"))


def capped_sizes(records: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Known-size rows with ``capped_size`` = min(size, exact quantile)."""
    cap = size_bounds(records, quantile).select("cap").scalar()
    return known_sizes(records).select(
        *RECORD_COLUMNS,
        F.least(F.col("size").cast("double"), cap).alias("capped_size"),
    )


CAPPED_SIZES_SQL = """
SELECT host, "timestamp", request_date, method, path, protocol, status, size,
       utc_offset_seconds,
       least(size::DOUBLE, (SELECT quantile_cont(size, 0.99)::DOUBLE FROM access_records))
         AS capped_size
FROM access_records
WHERE size IS NOT NULL
"""


def size_histogram(records: DataFrame, bins: int = 40, quantile: float = 0.99) -> DataFrame:
    """Counts of capped sizes in ``bins`` equal-width bins from min to cap.

    Bin ``i`` covers ``[lower, upper)``; the last bin also holds the cap.
    Equal bounds widen to ``lo - 0.5 .. hi + 0.5``.  Empty bins are listed
    with 0; with no known size there are no rows.
    """
    if isinstance(bins, bool) or not isinstance(bins, int) or bins <= 0:
        raise ValueError(f"bins must be a positive integer, got {bins!r}")
    spark = records.sparkSession
    lo, cap = F.col("lo"), F.col("cap")
    bounds = size_bounds(records, quantile).select(F.struct(
        F.when(lo == cap, lo - 0.5).otherwise(lo).alias("lo"),
        F.when(lo == cap, cap + 0.5).otherwise(cap).alias("hi"),
        cap.alias("cap"),
        ((F.when(lo == cap, F.lit(1.0)).otherwise(cap - lo)) / bins).alias("width"),
    )).scalar()
    lo, hi, width = bounds["lo"], bounds["hi"], bounds["width"]
    value = F.least(F.col("size").cast("double"), bounds["cap"])
    bin_of = F.least(F.greatest(F.floor((value - lo) / width), F.lit(0)), F.lit(bins - 1))
    counts = (known_sizes(records).select(bin_of.cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("requests")))
    all_bins = _bin_ids(spark, bins).filter(lo.isNotNull())
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("lower"),
        F.when(F.col("bin") == bins - 1, hi)
        .otherwise(lo + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
    )


def _bin_ids(spark: SparkSession, bins: int) -> DataFrame:
    return spark.range(bins, numPartitions=1).select(F.col("id").cast("int").alias("bin"))


SIZE_HISTOGRAM_SQL = """
WITH s AS (
  SELECT min(size)::DOUBLE AS lo, quantile_cont(size, 0.99)::DOUBLE AS cap
  FROM access_records WHERE size IS NOT NULL),
b AS (
  SELECT CASE WHEN lo = cap THEN lo - 0.5 ELSE lo END AS lo,
         CASE WHEN lo = cap THEN cap + 0.5 ELSE cap END AS hi, cap
  FROM s WHERE lo IS NOT NULL),
c AS (
  SELECT least(greatest(floor((least(size::DOUBLE, (SELECT cap FROM b)) - (SELECT lo FROM b))
                              / (((SELECT hi FROM b) - (SELECT lo FROM b)) / 40)), 0), 39)::INTEGER
           AS bin,
         count(*)::BIGINT AS requests
  FROM access_records WHERE size IS NOT NULL GROUP BY 1),
g AS (SELECT range::INTEGER AS bin FROM range(40) WHERE EXISTS (SELECT 1 FROM b))
SELECT g.bin, (SELECT lo FROM b) + g.bin * (((SELECT hi FROM b) - (SELECT lo FROM b)) / 40)
         AS lower,
       CASE WHEN g.bin = 39 THEN (SELECT hi FROM b)
            ELSE (SELECT lo FROM b) + (g.bin + 1) * (((SELECT hi FROM b) - (SELECT lo FROM b)) / 40)
       END AS upper,
       coalesce(c.requests, 0)::BIGINT AS requests
FROM g LEFT JOIN c ON c.bin = g.bin
"""


def size_stats_by_status(records: DataFrame) -> DataFrame:
    """Per status: requests, known sizes, and min/max/mean of those sizes."""
    return records.groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("size").alias("known_sizes"),
        F.min("size").alias("minimum"),
        F.max("size").alias("maximum"),
        F.avg("size").alias("average"),
    )


SIZE_STATS_BY_STATUS_SQL = """
SELECT status, count(*)::BIGINT AS requests, count(size)::BIGINT AS known_sizes,
       min(size)::BIGINT AS minimum, max(size)::BIGINT AS maximum,
       avg(size)::DOUBLE AS average
FROM access_records GROUP BY status
"""


def daily_bytes(records: DataFrame) -> DataFrame:
    """Per local date: requests, known sizes, bytes served and mean size."""
    return records.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("size").alias("known_sizes"),
        F.sum("size").alias("total_bytes"),
        F.avg("size").alias("average"),
    )


DAILY_BYTES_SQL = """
SELECT request_date, count(*)::BIGINT AS requests, count(size)::BIGINT AS known_sizes,
       sum(size)::BIGINT AS total_bytes, avg(size)::DOUBLE AS average
FROM access_records GROUP BY request_date
"""
