"""Reports over the stored request table, as jobs of ``(spark, tables_dir)``.

Each job reads ``access_records`` from ``tables_dir`` and returns the lazy
result of one operator, so filters and projections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logspan.operators import (
    approx,
    behavior,
    caching,
    graph,
    hosts,
    levels,
    ranking,
    routes,
    sessions,
    sizes,
    timeseries,
    traffic,
    visits,
)
from logspan.session import work_path
from logspan.sources.snapshots import current_path, replace_table
from logspan.sources.tables import read_access_records


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_access_records(spark, tables_dir)


def total_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.total_records(_records(spark, tables_dir))


def filter_get_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.filter_get_requests(_records(spark, tables_dir))


def path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.path_counts(_records(spark, tables_dir))


def daily_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_requests(_records(spark, tables_dir))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.status_counts(_records(spark, tables_dir))


def success_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.success_counts(_records(spark, tables_dir))


def method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.method_counts(_records(spark, tables_dir))


def hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_requests(_records(spark, tables_dir))


def status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.status_by_day(_records(spark, tables_dir))


def status_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.status_class_counts(_records(spark, tables_dir))


def unique_hosts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.unique_hosts_daily(_records(spark, tables_dir))


def utc_date_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.utc_date_shift(_records(spark, tables_dir))


def daily_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_error_rates(_records(spark, tables_dir))


def host_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.host_activity(_records(spark, tables_dir))


def repeated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.repeated_requests(_records(spark, tables_dir))


def top_get_paths(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ranking.top_get_paths(_records(spark, tables_dir), n)


def top_hosts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ranking.top_hosts(_records(spark, tables_dir), n)


def not_found_paths(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ranking.not_found_paths(_records(spark, tables_dir), n)


def bytes_by_path(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ranking.bytes_by_path(_records(spark, tables_dir), n)


def busiest_days(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ranking.busiest_days(_records(spark, tables_dir), n)


def busiest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.busiest_day(_records(spark, tables_dir))


def busiest_hours(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ranking.busiest_hours(_records(spark, tables_dir), n)


def largest_responses(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ranking.largest_responses(_records(spark, tables_dir), n)


def top_paths_by_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ranking.top_paths_by_day(_records(spark, tables_dir), n)


def peak_minute_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.peak_minute_per_day(_records(spark, tables_dir))


def known_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sizes.known_sizes(_records(spark, tables_dir))


def size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sizes.size_stats(_records(spark, tables_dir))


def size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sizes.size_profile(_records(spark, tables_dir))


def capped_sizes(spark: SparkSession, tables_dir: str, quantile: float = 0.99) -> DataFrame:
    return sizes.capped_sizes(_records(spark, tables_dir), quantile)


def size_histogram(spark: SparkSession, tables_dir: str, bins: int = 40,
                   quantile: float = 0.99) -> DataFrame:
    return sizes.size_histogram(_records(spark, tables_dir), bins, quantile)


def size_stats_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sizes.size_stats_by_status(_records(spark, tables_dir))


def daily_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sizes.daily_bytes(_records(spark, tables_dir))


def rolling_weekly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.rolling_weekly_requests(_records(spark, tables_dir))


def traffic_zscore_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.traffic_zscore_days(_records(spark, tables_dir))


def request_volume_forecast(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    return timeseries.request_volume_forecast(_records(spark, tables_dir), days)


def host_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    return sessions.host_sessions(_records(spark, tables_dir), gap_seconds)


def daily_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    return sessions.daily_sessions(_records(spark, tables_dir), gap_seconds)


def path_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.path_transition_rank(_records(spark, tables_dir))


def approx_unique_hosts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_unique_hosts_daily(_records(spark, tables_dir))


def approx_unique_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_unique_paths(_records(spark, tables_dir))


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_size_quantiles(_records(spark, tables_dir))


def approx_top_get_paths(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return approx.approx_top_get_paths(_records(spark, tables_dir), n)


def bot_host_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.bot_host_detection(_records(spark, tables_dir))


def host_behavior_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return behavior.host_behavior_clusters(_records(spark, tables_dir), k)


def anomalous_request_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behavior.anomalous_request_rates(_records(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.weekday_hour_profile(_records(spark, tables_dir))


def path_prefix_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.path_prefix_traffic(_records(spark, tables_dir))


def entry_exit_paths(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    return visits.entry_exit_paths(_records(spark, tables_dir), gap_seconds)


def peak_concurrent_visits(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    return visits.peak_concurrent_visits(_records(spark, tables_dir), gap_seconds)


def weekly_host_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hosts.weekly_host_retention(_records(spark, tables_dir))


def bot_paths(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return behavior.bot_paths(_records(spark, tables_dir), n)


def traffic_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.traffic_level_shifts(_records(spark, tables_dir))


def unique_hosts_by_range(spark: SparkSession, tables_dir: str, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Store one summary of hosts per date, and answer the ranges from the stored summaries."""
    path = work_path(spark, "daily-hosts")
    replace_table(approx.daily_host_sketches(_records(spark, tables_dir)), path)
    return approx.unique_hosts_by_range(spark.read.parquet(current_path(spark, path)), lengths)


def frequent_visit_routes(spark: SparkSession, tables_dir: str, min_visits: int = 3) -> DataFrame:
    """Paths requested one after another in many visits."""
    return routes.frequent_routes(routes.visit_steps(_records(spark, tables_dir)), min_visits)


def cache_hit_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of a cache in front of the site, for each cache size."""
    return caching.cache_hit_curve(_records(spark, tables_dir))
