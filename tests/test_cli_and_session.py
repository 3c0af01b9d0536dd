"""The command-line entry and the session helpers."""

from __future__ import annotations

import json
import os

import pytest

from logspan.__main__ import main
from logspan.session import checkpoint_root, work_path

LINES = [
    '192.0.2.7 - - [15/Jul/2027:16:41:07 -0400] "GET /a HTTP/1.0" 200 512',
    "not a log line",
    "",
    '192.0.2.8 - - [16/Jul/2027:16:41:07 -0400] "GET /b HTTP/1.0" 404 -',
]


def _log(folder):
    path = os.path.join(folder, "access.log")
    with open(path, "w", encoding="latin-1") as fh:
        fh.write("\n".join(LINES) + "\n")
    return path


def test_analyse_command(spark, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "records")
    assert main(["analyse", _log(scratch_dir), out, "--top-n", "1"]) == 0
    printed = capsys.readouterr().out
    assert "Valid records: 2" in printed and "Malformed lines: 1" in printed
    assert spark.read.parquet(out).count() == 2


def test_summary_command(spark, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "summary")
    assert main(["summary", _log(scratch_dir), out]) == 0
    doc = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert doc["total_records"] == 2 and doc["malformed_lines"] == 1
    assert doc["status_counts"] == {"200": 1, "404": 1}
    with pytest.raises(SystemExit):
        main(["summary", _log(scratch_dir), out, "--top-n", "0"])


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    first, second = work_path(spark, "x"), work_path(spark, "x")
    assert first != second and first.startswith(root)
