"""Reports over the request table agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from logspan.operators import ranking, sizes, timeseries, traffic
from logspan.plans import records as jobs
from tests.oracle import assert_same

CASES = [
    ("total_records", jobs.total_records, traffic.TOTAL_RECORDS_SQL),
    ("filter_get_requests", jobs.filter_get_requests, traffic.FILTER_GET_REQUESTS_SQL),
    ("path_counts", jobs.path_counts, traffic.PATH_COUNTS_SQL),
    ("daily_requests", jobs.daily_requests, traffic.DAILY_REQUESTS_SQL),
    ("status_counts", jobs.status_counts, traffic.STATUS_COUNTS_SQL),
    ("success_counts", jobs.success_counts, traffic.SUCCESS_COUNTS_SQL),
    ("method_counts", jobs.method_counts, traffic.METHOD_COUNTS_SQL),
    ("hourly_requests", jobs.hourly_requests, traffic.HOURLY_REQUESTS_SQL),
    ("status_by_day", jobs.status_by_day, traffic.STATUS_BY_DAY_SQL),
    ("status_class_counts", jobs.status_class_counts, traffic.STATUS_CLASS_COUNTS_SQL),
    ("unique_hosts_daily", jobs.unique_hosts_daily, traffic.UNIQUE_HOSTS_DAILY_SQL),
    ("utc_date_shift", jobs.utc_date_shift, traffic.UTC_DATE_SHIFT_SQL),
    ("daily_error_rates", jobs.daily_error_rates, traffic.DAILY_ERROR_RATES_SQL),
    ("host_activity", jobs.host_activity, traffic.HOST_ACTIVITY_SQL),
    ("repeated_requests", jobs.repeated_requests, traffic.REPEATED_REQUESTS_SQL),
    ("top_get_paths", jobs.top_get_paths, ranking.TOP_GET_PATHS_SQL),
    ("top_hosts", jobs.top_hosts, ranking.TOP_HOSTS_SQL),
    ("not_found_paths", jobs.not_found_paths, ranking.NOT_FOUND_PATHS_SQL),
    ("bytes_by_path", jobs.bytes_by_path, ranking.BYTES_BY_PATH_SQL),
    ("busiest_days", jobs.busiest_days, ranking.BUSIEST_DAYS_SQL),
    ("busiest_day", jobs.busiest_day, ranking.BUSIEST_DAY_SQL),
    ("busiest_hours", jobs.busiest_hours, ranking.BUSIEST_HOURS_SQL),
    ("largest_responses", jobs.largest_responses, ranking.LARGEST_RESPONSES_SQL),
    ("top_paths_by_day", jobs.top_paths_by_day, ranking.TOP_PATHS_BY_DAY_SQL),
    ("peak_minute_per_day", jobs.peak_minute_per_day, ranking.PEAK_MINUTE_PER_DAY_SQL),
    ("known_sizes", jobs.known_sizes, sizes.KNOWN_SIZES_SQL),
    ("size_stats", jobs.size_stats, sizes.SIZE_STATS_SQL),
    ("size_profile", jobs.size_profile, sizes.SIZE_PROFILE_SQL),
    ("capped_sizes", jobs.capped_sizes, sizes.CAPPED_SIZES_SQL),
    ("size_histogram", jobs.size_histogram, sizes.SIZE_HISTOGRAM_SQL),
    ("size_stats_by_status", jobs.size_stats_by_status, sizes.SIZE_STATS_BY_STATUS_SQL),
    ("daily_bytes", jobs.daily_bytes, sizes.DAILY_BYTES_SQL),
    ("rolling_weekly_requests", jobs.rolling_weekly_requests,
     timeseries.ROLLING_WEEKLY_REQUESTS_SQL),
    ("traffic_zscore_days", jobs.traffic_zscore_days, timeseries.TRAFFIC_ZSCORE_DAYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, scale, name, job, sql):
    tables_dir = f"{data_root}/{scale}"
    assert_same(job(spark, tables_dir), tables_dir, sql)
