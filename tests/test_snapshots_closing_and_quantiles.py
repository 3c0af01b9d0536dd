"""Safe replacement, line numbers of text files, exact quantiles and closed windows."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logspan.operators import sizes
from logspan.streaming import closing, jobs
from logspan.streaming.ingest import ExactlyOnceWriter, RANGES, RANGE_SCHEMA, new_lines

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _lines_of(raw: bytes) -> list[str]:
    lines = re.split("\r\n|\r|\n", raw.decode("latin-1"))
    return lines[:-1] if lines[-1] == "" else lines


@pytest.mark.parametrize("values", [[5], [3, 3, 3, 3], [None, 2, -7, 2**40, 0, None], None, []])
def test_exact_quantiles_equal_numpy(spark, values):
    if values is None:
        rng = random.Random(4)
        values = [rng.choice((rng.randrange(100), rng.randrange(10**9))) for _ in range(5000)]
    asked = (0.0, 0.25, 0.5, 0.99, 1.0)
    rows = spark.createDataFrame([(v,) for v in values], "size long").repartition(4)
    found = sizes.exact_quantiles(rows, "size", asked).first()[0]
    known = [v for v in values if v is not None]
    assert found == (pytest.approx(np.quantile(known, asked).tolist()) if known else [None] * 5)


def _kinds(spark, rows):
    """Classified lines: host, request minute, arrival minute, status."""
    full = [("valid", h, T0 + dt.timedelta(minutes=t), T0 + dt.timedelta(minutes=a), s) for h, t, a, s in rows]
    return spark.createDataFrame(full, "kind string, host string, timestamp timestamp, received_at timestamp, status int")


def test_windows_and_visits_are_reported_once(spark, scratch_dir):
    rng = random.Random(8)
    rows = sorted(
        ((f"h{rng.randrange(4)}", t, t + rng.choice((0, 0, 1, 9, 12, 200)), rng.choice((200, 500))) for t in rng.choices(range(600), k=250)),
        key=lambda r: r[2],
    )
    batches, out = [rows[i : i + 50] for i in range(0, 250, 50)], os.path.join(scratch_dir, "out")
    for i, batch in enumerate(batches):
        closing.close_windows(_kinds(spark, batch), out, i)
        closing.report_new_hosts(_kinds(spark, batch), out, i)
        if i == 2:  # stopped after writing, and run again
            reported = sorted(map(tuple, closing.visits(spark, out, open_too=False).collect()))
            closing.close_windows(_kinds(spark, batch), out, i)
            closing.report_new_hosts(_kinds(spark, batch), out, i)
            assert sorted(map(tuple, closing.visits(spark, out, open_too=False).collect())) == reported
    minutes = {}
    for _, t, a, _ in rows:
        if a <= t + 11:
            minutes[T0 + dt.timedelta(minutes=t)] = minutes.get(T0 + dt.timedelta(minutes=t), 0) + 1
    found = closing.windows(spark, out, closing.MINUTE).collect()
    assert {r["window_start"]: r["requests"] for r in found} == minutes and len(found) == len(minutes)

    visits = []
    for host, t, _, _ in sorted((r for r in rows if r[2] <= r[1] + 10), key=lambda r: r[:2]):
        if visits and visits[-1][0] == host and t - visits[-1][2] <= 30:
            visits[-1][2:] = [t, visits[-1][3] + 1]
        else:
            visits.append([host, t, t, 1])
    minute = lambda at: int((at - T0).total_seconds() // 60)
    found = [[h, minute(a), minute(b), n] for h, a, b, n in closing.visits(spark, out).collect()]
    assert sorted(found) == visits
    # A line that arrives within the gap of the last request keeps its visit open.
    closing.close_windows(_kinds(spark, [("h0", 900, 900, 200)]), out, len(batches))
    done = closing.visits(spark, out, open_too=False).count()
    assert done == len(visits) == closing.visits(spark, out).count() - 1
    hosts = [r["host"] for r in closing.new_hosts(spark, out).collect()]
    assert sorted(hosts) == sorted({r[0] for r in rows})
    assert jobs.minute_counts(spark, os.path.join(scratch_dir, "none")).count() == 0


def test_stored_line_numbers_are_kept_as_ranges(spark, scratch_dir):
    numbers = [*range(1, 40), 50, 9_999, 10_000, 10_001]
    lines = spark.createDataFrame([("f", n, T0, "x") for n in numbers], "log_file string, line_no long, received_at timestamp, value string")
    out = os.path.join(scratch_dir, "out")
    writer = ExactlyOnceWriter(out)
    writer(lines.where("line_no % 2 = 0"), 0)
    writer(lines, 1)
    writer(lines, 2)
    ranges = spark.read.parquet(os.path.join(out, RANGES))
    assert ranges.agg(F.sum(F.col("last_line") - F.col("first_line") + 1)).first()[0] == len(numbers)
    assert ranges.where("batch_id = 2").count() == 0
    assert spark.read.parquet(os.path.join(out, "lines")).count() == len(numbers)


def test_lines_are_shuffled_once_however_many_ranges_are_stored(spark):
    lines = spark.createDataFrame([("f", n % 7, T0, "x") for n in range(20)], "log_file string, line_no long, received_at timestamp, value string")
    ranges = spark.createDataFrame([("f", 0, 2, 3, 0)], RANGE_SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = new_lines(lines, ranges)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = found.select("line_no", "run").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2  # the lines and the ranges
    assert [r["line_no"] for r in rows] == [0, 1, 4, 5, 6]
    # Line 0 lies in the block before.
    assert len({r["run"] for r in rows[2:]}) == 1 and rows[1]["run"] != rows[2]["run"]


def test_a_table_before_its_first_batch_needs_no_task(spark, scratch_dir):
    none = closing.new_hosts(spark, os.path.join(scratch_dir, "none"))
    assert none.columns == ["host", "first_received_at", "batch_id"] and none.count() == 0
    assert "LocalTableScan" in none._jdf.queryExecution().executedPlan().toString()
