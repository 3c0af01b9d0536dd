"""Daily and hourly traffic series: rolling totals, scores and forecasts.

These work on the *aggregated* series (one row per local date or per
local hour), whose size grows with the time span, not with the number of
requests.  Windows over the series therefore run on a handful of rows even
when the request table is huge; the request table itself is only read by the
map-side partial counts that build the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspan.functions.localtime import local_hour
from logspan.operators.traffic import daily_requests


def _with_day_number(daily: DataFrame) -> DataFrame:
    return daily.withColumn("_day", F.unix_date("request_date"))


def rolling_weekly_requests(records: DataFrame) -> DataFrame:
    """Per local date: requests and the trailing seven-calendar-day total.

    Calendar dates without rows count 0, which a range window over the day
    number gives for free.
    """
    daily = _with_day_number(daily_requests(records))
    week = Window.orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "request_date", "requests",
        F.sum("requests").over(week).alias("week_requests"),
    )


ROLLING_WEEKLY_REQUESTS_SQL = """
WITH d AS (SELECT request_date, count(*)::BIGINT AS requests FROM access_records
           GROUP BY request_date)
SELECT a.request_date, a.requests, sum(b.requests)::BIGINT AS week_requests
FROM d a JOIN d b ON b.request_date BETWEEN a.request_date - 6 AND a.request_date
GROUP BY a.request_date, a.requests
"""


def traffic_zscore_days(records: DataFrame) -> DataFrame:
    """Score each date's count against the seven calendar days before it.

    Only dates at least seven days after the first date are scored.  The
    baseline mean and sample deviation (divisor 6) treat missing dates as 0;
    sums of counts and squared counts are exact integers, so a flat baseline
    gives a deviation of exactly 0 and a NULL score.
    """
    daily = _with_day_number(daily_requests(records))
    prior = Window.orderBy("_day").rangeBetween(-7, -1)
    everything = Window.orderBy("_day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    # Squares of large counts do not fit in 64 bits.
    count = F.col("requests").cast("decimal(19,0)")
    scored = daily.select(
        "request_date", "requests", "_day",
        F.min("_day").over(everything).alias("_first"),
        F.coalesce(F.sum(count).over(prior), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(count * count).over(prior), F.lit(0))
        .alias("_s2"),
    ).filter(F.col("_day") >= F.col("_first") + 7)
    mean = F.col("_s").cast("double") / 7.0
    spread = (F.col("_s2") * 7 - F.col("_s") * F.col("_s")).cast("double")
    var = F.greatest(spread, F.lit(0.0)) / 42.0
    return scored.select(
        "request_date", "requests",
        mean.alias("baseline_mean"),
        F.sqrt(var).alias("baseline_stddev"),
    ).withColumn(
        "z_score",
        F.when(F.col("baseline_stddev") > 0,
               (F.col("requests") - F.col("baseline_mean")) / F.col("baseline_stddev")),
    )


TRAFFIC_ZSCORE_DAYS_SQL = """
WITH d AS (SELECT request_date, count(*)::BIGINT AS requests FROM access_records
           GROUP BY request_date),
s AS (
  SELECT a.request_date, a.requests,
         coalesce(sum(b.requests), 0)::BIGINT AS s1,
         coalesce(sum(b.requests * b.requests), 0)::BIGINT AS s2
  FROM d a LEFT JOIN d b ON b.request_date BETWEEN a.request_date - 7 AND a.request_date - 1
  WHERE a.request_date >= (SELECT min(request_date) FROM d) + 7
  GROUP BY a.request_date, a.requests)
SELECT request_date, requests, s1 / 7.0 AS baseline_mean,
       sqrt(greatest(s2 * 7 - s1 * s1, 0) / 42.0) AS baseline_stddev,
       CASE WHEN greatest(s2 * 7 - s1 * s1, 0) > 0
            THEN (requests - s1 / 7.0) / sqrt(greatest(s2 * 7 - s1 * s1, 0) / 42.0) END
         AS z_score
FROM s
"""


def hourly_series(records: DataFrame) -> DataFrame:
    """Requests per local date and local hour."""
    return records.groupBy(
        "request_date",
        local_hour(F.col("timestamp"), F.col("utc_offset_seconds")).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("requests"))


def _day_of_week(epoch_day):
    """Day of week 0..6 with 0 = Monday (1970-01-01 was a Thursday)."""
    return F.pmod(epoch_day + 3, F.lit(7))


def request_volume_forecast(records: DataFrame, days: int = 7) -> DataFrame:
    """Forecast hourly requests for the ``days`` local dates after the log ends.

    Seasonal model on the hourly series: each (weekday, hour) slot gets its
    requests divided by the number of dates of that weekday in the span, where
    an hour without rows counts 0, scaled by the level of the last seven days
    against the whole span (a damped trend).  A weekday that the span lacks
    gets the mean of all hours.  Output: forecast_date, hour,
    requests_forecast (double) and dates_observed (dates averaged).
    """
    if days <= 0:
        raise ValueError("days must be positive")
    spark = records.sparkSession
    series = hourly_series(records).withColumn("_day", F.unix_date("request_date"))
    span = series.agg(
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        F.sum("requests").alias("total"),
    ).select(F.struct("first_day", "last_day", "total")).scalar()
    last_day, total = span["last_day"], span["total"]
    first_day = span["first_day"]
    days_seen = last_day - first_day + 1
    recent = series.filter(F.col("_day") > last_day - 7).agg(
        F.sum("requests")).scalar()
    # One row per (weekday, hour): at most 168 rows whatever the input size.
    slots = series.groupBy(_day_of_week(F.col("_day")).alias("dow"), "hour").agg(
        F.sum("requests").alias("slot_total"))
    grid = spark.range(days * 24).select(
        (last_day + 1 + F.floor(F.col("id") / 24)).cast("int").alias("day"),
        F.pmod(F.col("id"), F.lit(24)).cast("int").alias("hour"),
    ).filter(last_day.isNotNull()).withColumn("dow", _day_of_week(F.col("day")))
    # Dates of a weekday: from its first date in the span on, every seventh.
    offset = F.pmod(F.col("dow") - _day_of_week(first_day), F.lit(7))
    dates = F.greatest(F.floor((days_seen - 1 - offset) / 7) + 1, F.lit(0))
    level = F.when(total > 0, (recent / F.least(days_seen, F.lit(7))) / (total / days_seen))
    damped = 0.5 + 0.5 * F.coalesce(level, F.lit(1.0))
    return grid.join(F.broadcast(slots), ["dow", "hour"], "left").select(
        F.date_from_unix_date("day").alias("forecast_date"),
        "hour",
        (F.when(dates > 0, F.coalesce(F.col("slot_total"), F.lit(0)) / F.greatest(dates, F.lit(1)))
         .otherwise(total / days_seen / 24) * damped).alias("requests_forecast"),
        dates.alias("dates_observed"),
    )


def weekday_hour_profile(records: DataFrame) -> DataFrame:
    """Traffic rhythm: mean requests per local (weekday, hour) slot.

    ``weekday`` is 1 (Monday) to 7 (Sunday) of the written date; ``days``
    counts the dates of that weekday in the table's span (days without
    traffic included), and ``avg_requests`` is total requests / days.
    """
    series = hourly_series(records).withColumn("_day", F.unix_date("request_date"))
    first = series.agg(F.min("_day")).scalar()
    last = series.agg(F.max("_day")).scalar()
    weekday = _day_of_week(F.col("_day")) + 1
    totals = series.groupBy(weekday.alias("weekday"), "hour").agg(
        F.sum("requests").cast("bigint").alias("requests"))
    # Dates of each weekday between the first and last date, inclusive.
    offset = F.pmod(F.col("weekday") - 1 - _day_of_week(first), F.lit(7))
    days = F.floor((last - first - offset) / 7) + 1
    return totals.select("weekday", "hour", "requests", days.cast("bigint").alias("days"),
                         (F.col("requests") / days).alias("avg_requests"))


WEEKDAY_HOUR_PROFILE_SQL = """
WITH h AS (
  SELECT request_date, isodow(request_date)::INTEGER AS weekday,
         ((((epoch("timestamp")::BIGINT + utc_offset_seconds) % 86400) + 86400) % 86400
           // 3600)::INTEGER AS hour
  FROM access_records),
days AS (SELECT isodow(d)::INTEGER AS weekday, count(*)::BIGINT AS days
         FROM generate_series((SELECT min(request_date) FROM access_records),
                              (SELECT max(request_date) FROM access_records),
                              INTERVAL 1 DAY) AS g(d)
         GROUP BY 1)
SELECT t.weekday, t.hour, t.requests, days.days, t.requests / days.days AS avg_requests
FROM (SELECT weekday, hour, count(*)::BIGINT AS requests FROM h GROUP BY 1, 2) t
JOIN days ON days.weekday = t.weekday
"""
