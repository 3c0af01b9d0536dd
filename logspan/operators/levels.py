"""Lasting changes in the level of traffic, apart from its weekly rhythm.

Each hour is compared with the median of its weekday and hour of day.  The
series of these deviations is cut into runs so that the squared distances from
the runs' means, plus a price for each run, are as small as possible; the price
grows with the noise of the series, so flat traffic stays one run.

Requests are counted by hour first, so the series that is cut grows with time
only, by 8,766 rows a year, whatever the traffic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspan.operators.traffic import hourly_requests

HOUR = 3600


def hourly_deviations(records: DataFrame) -> DataFrame:
    """Every local hour from the first to the last: at (hours since 1970-01-01), requests, deviation."""
    counts = hourly_requests(records).select(
        (F.unix_date("request_date") * 24 + F.col("hour")).cast("bigint").alias("at"), "requests")
    span = counts.agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first IS NOT NULL")
    hours = span.select(F.explode(F.sequence("first", "last")).alias("at"))
    series = hours.join(counts, "at", "left").na.fill(0, ["requests"])
    usual = F.median("requests").over(Window.partitionBy(F.pmod("at", F.lit(24 * 7))))
    return series.withColumn("deviation", F.col("requests") - usual)


def traffic_level_shifts(records: DataFrame, min_hours: int = 24, price: float = 3.0) -> DataFrame:
    """One row per run of at least ``min_hours``: from_date, from_hour, hours,
    requests and level, the mean deviation from the usual count."""

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("at")
        starts = best_cuts(series["deviation"].to_numpy(float), min_hours, price)
        run = np.searchsorted(starts, np.arange(len(series)), "right") - 1
        found = series.groupby(run).agg(at=("at", "min"), hours=("at", "size"), requests=("requests", "sum"), level=("deviation", "mean"))
        return found.astype({"hours": "int64", "requests": "int64"})

    runs = hourly_deviations(records).groupBy().applyInPandas(cut, "at bigint, hours bigint, requests bigint, level double")
    return runs.select(
        F.date_from_unix_date(F.floor(F.col("at") / 24).cast("int")).alias("from_date"),
        F.pmod("at", F.lit(24)).cast("int").alias("from_hour"), "hours", "requests", "level")


def best_cuts(values: np.ndarray, least: int, price: float) -> list[int]:
    """Starts of the cheapest runs: squared distances from each run's mean, plus
    ``price`` * ln(n) * noise per run.  Ties go to fewer runs, then to earlier cuts.

    The best cut of the first t values is a best cut up to the start of its last
    run, so one pass over t finds the best of all.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    cost_of_run = price * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (values, values**2))
    # Sums of rounding errors; totals closer than this are equal.
    same = 1e-9 * max(1.0, squares[-1])
    total, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    total[0] = 0
    for t in range(least, n + 1):
        start = np.arange(t - least + 1)
        within = squares[t] - squares[start] - (sums[t] - sums[start]) ** 2 / (t - start)
        costs = total[start] + within + cost_of_run
        tied = np.flatnonzero(costs <= costs.min() + same)
        cuts[t] = min(((*cuts[s], int(s)) for s in tied), key=lambda c: (len(c), c))
        total[t] = costs[cuts[t][-1]]
    return list(cuts[n])
