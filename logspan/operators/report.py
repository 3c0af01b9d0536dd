"""The one-row traffic summary.

Fields, in order: total_records, malformed_lines, top_get_paths (array of
{path, requests}), busiest_day ({date, requests}), status_counts (map),
successful_responses, non_200_responses and response_size_bytes
({minimum, maximum, average}).

All figures come from one scan and one shuffle: a grouping-sets aggregate
counts lines per class, GET requests per path, valid requests per date and
per status in a single pass, with map-side partial aggregation.  That
grouped table (one row per path, date and status, far smaller than the
lines) is saved to the shared checkpoint folder, and the report row is
reduced from the saved copy, so the parse runs once.  The status map is
bounded by the 1,000 three-digit codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspan.operators.parse import with_kind
from logspan.operators.ranking import check_positive
from logspan.session import materialize

# grouping_id() of each grouping set over (kind, get_path, day, status):
# a bit is set for every column the set leaves out.
_BY_KIND, _BY_PATH, _BY_DAY, _BY_STATUS = 0b0111, 0b1011, 0b1101, 0b1110


def summary_from_kinds(kinds: DataFrame, top_n: int = 10) -> DataFrame:
    """Build the report from classified lines (``kind`` plus record columns)."""
    check_positive(top_n)
    valid = F.col("kind") == "valid"
    keyed = kinds.filter(F.col("kind") != "blank").select(
        "kind",
        F.when(valid & (F.col("method") == "GET"), F.col("path")).alias("get_path"),
        F.when(valid, F.unix_date("request_date")).alias("day"),
        F.when(valid, F.col("status")).alias("status"),
        "size",
    )
    grouped = keyed.groupingSets(
        [["kind"], ["get_path"], ["day"], ["status"]], "kind", "get_path", "day", "status"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.sum(F.col("size").cast("decimal(38,0)")).alias("sum_size"),
        F.count("size").alias("known_sizes"),
    )
    grouped = materialize(grouped)
    gid, n = F.col("gid"), F.col("n")
    top = (grouped.filter((gid == _BY_PATH) & F.col("get_path").isNotNull())
           .orderBy(F.desc("n"), F.asc("get_path")).limit(top_n))
    ordered = F.sort_array(F.collect_list(
        F.struct((-n).alias("neg"), F.col("get_path").alias("path"))))
    top_paths = top.agg(F.transform(ordered, lambda e: F.struct(
        e["path"].alias("path"), (-e["neg"]).alias("requests")))).scalar()

    in_kind = (gid == _BY_KIND) & valid
    in_status = (gid == _BY_STATUS) & F.col("status").isNotNull()
    busiest = F.max(F.when((gid == _BY_DAY) & F.col("day").isNotNull(),
                           F.struct(n.alias("requests"), (-F.col("day")).alias("neg_day"))))
    row = grouped.agg(
        F.coalesce(F.sum(F.when(in_kind, n)), F.lit(0)).alias("total_records"),
        F.coalesce(F.sum(F.when((gid == _BY_KIND) & (F.col("kind") == "malformed"), n)),
                   F.lit(0)).alias("malformed_lines"),
        busiest.alias("_busiest"),
        F.map_from_entries(F.sort_array(F.collect_list(
            F.when(in_status, F.struct(F.col("status"), n))))).alias("status_counts"),
        F.coalesce(F.sum(F.when(in_status & (F.col("status") == 200), n)), F.lit(0))
        .alias("successful_responses"),
        F.coalesce(F.sum(F.when(in_status & (F.col("status") != 200), n)), F.lit(0))
        .alias("non_200_responses"),
        F.min(F.when(in_kind, F.col("min_size"))).alias("_min"),
        F.max(F.when(in_kind, F.col("max_size"))).alias("_max"),
        F.sum(F.when(in_kind, F.col("sum_size"))).alias("_sum"),
        F.sum(F.when(in_kind, F.col("known_sizes"))).alias("_known"),
    )
    return row.select(
        F.col("total_records").cast("bigint").alias("total_records"),
        F.col("malformed_lines").cast("bigint").alias("malformed_lines"),
        top_paths.alias("top_get_paths"),
        F.when(F.col("_busiest").isNotNull(), F.struct(
            F.date_from_unix_date(-F.col("_busiest.neg_day")).cast("string").alias("date"),
            F.col("_busiest.requests").alias("requests"),
        )).alias("busiest_day"),
        "status_counts",
        F.col("successful_responses").cast("bigint").alias("successful_responses"),
        F.col("non_200_responses").cast("bigint").alias("non_200_responses"),
        F.struct(
            F.col("_min").alias("minimum"),
            F.col("_max").alias("maximum"),
            F.when(F.col("_known") > 0, F.col("_sum").cast("double") / F.col("_known")).alias("average"),
        ).alias("response_size_bytes"),
    )


def summary_report(lines: DataFrame, top_n: int = 10, column: str = "value") -> DataFrame:
    """The one-row traffic report over raw log lines (every row counts)."""
    return summary_from_kinds(with_kind(lines.select(column), column), top_n)
