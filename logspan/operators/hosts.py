"""Client hosts over time, and their names in exports for outsiders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspan.schema import RECORD_COLUMNS


def weekly_host_retention(records: DataFrame) -> DataFrame:
    """Of the hosts first seen in a week, how many return in each later week.

    Weeks begin on Monday.  Requests are reduced to one row per host and week
    first, so no host brings more rows than the table has weeks.
    """
    weeks = records.select("host", F.trunc("request_date", "week").alias("_week")).distinct()
    first = F.min("_week").over(Window.partitionBy("host"))
    counts = weeks.withColumn("cohort_week", first).groupBy(
        "cohort_week", (F.date_diff("_week", "cohort_week") / 7).cast("int").alias("weeks_later")
    ).agg(F.count(F.lit(1)).alias("hosts"))
    # Every host of a cohort is there in its first week.
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("hosts"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_hosts", cohort).withColumn(
        "share", F.col("hosts") / F.col("cohort_hosts"))


WEEKLY_HOST_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT host, date_trunc('week', request_date)::DATE AS week FROM access_records),
c AS (SELECT host, min(week) AS cohort_week FROM w GROUP BY host),
n AS (SELECT cohort_week, count(*) AS cohort_hosts FROM c GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*)::BIGINT AS hosts,
       any_value(cohort_hosts)::BIGINT AS cohort_hosts, count(*) / any_value(cohort_hosts) AS share
FROM w JOIN c USING (host) JOIN n USING (cohort_week) GROUP BY cohort_week, week
"""


def pseudonymize_hosts(records: DataFrame, secret: str) -> DataFrame:
    """Replace ``host`` by ``host_id``, a keyed hash (HMAC-SHA256) of it.

    Equal hosts get equal ids in every run with the same secret; without the
    secret, nobody can test whether an id stands for a host they know.
    """
    if not secret:
        raise ValueError("secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.encode(F.coalesce(F.col("host"), F.lit("")), "UTF-8")
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
    return records.select(digest.alias("host_id"), *[c for c in RECORD_COLUMNS if c != "host"])
