"""Merging bronze files: no line is lost or doubled, also when a merge stops part way."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

import pytest

from tierlake.jobs.bronze import bronze_compact_days
from tierlake.jobs.tables import bronze_lines
from tierlake.schemas import DAY_LABELS
from tierlake.sources.compaction import _swap, compact_folders
from tierlake.sources.jsonl import jsonl_partitioned_append, read_lines

LINES = "value string, year string, month string, day string"
# Made up: repeated, broken, empty and odd lines.
FIRST = [("{}", "2024", "01", "05"), ("{}", "2024", "01", "05"), ("cut {", "2024", "01", "05"), ("", "2024", "02", "29"), ("é\r\x1dz", "2025", "12", "31")]
SECOND = [("{}", "2024", "01", "05"), ("b", "2024", "02", "29"), ("only here", "2023", "03", "03")]


def stored(spark, bronze):
    return Counter(tuple(r) for r in read_lines(spark, bronze).select("value", *DAY_LABELS).collect())


@pytest.fixture
def bronze(spark, scratch_dir):
    path = f"{scratch_dir}/bronze"
    for rows in (FIRST, SECOND):
        jsonl_partitioned_append(spark.createDataFrame(rows, LINES), path, DAY_LABELS)
    return path


def test_a_merge_keeps_all_lines_in_one_file_each(spark, bronze):
    out = {(r.year, r.month, r.day): (r.lines, r.files_before, r.files_after) for r in compact_folders(spark, bronze).collect()}
    assert {k: (n, after) for k, (n, _, after) in out.items()} == {
        ("2024", "01", "05"): (4, 1), ("2024", "02", "29"): (2, 1), ("2025", "12", "31"): (1, 1), ("2023", "03", "03"): (1, 1),
    }
    assert out["2024", "02", "29"][1] == 2
    assert stored(spark, bronze) == Counter(FIRST + SECOND)
    files = sorted(glob.glob(f"{bronze}/*/*/*/*"))
    assert len(files) == 4
    compact_folders(spark, bronze)
    assert sorted(glob.glob(f"{bronze}/*/*/*/*")) == files
    jsonl_partitioned_append(spark.createDataFrame(SECOND, LINES), bronze, DAY_LABELS)
    assert stored(spark, bronze) == Counter(FIRST + SECOND + SECOND)


def stop_before(merged, path, labels):
    raise KeyboardInterrupt


def stop_between_deleting_and_moving(merged, path, labels):
    _swap(merged.where("month = '02'"), path, labels)
    shutil.rmtree(os.path.join(path, "year=2024", "month=01", "day=05"))
    raise KeyboardInterrupt


def stop_after(merged, path, labels):
    _swap(merged, path, labels)
    raise KeyboardInterrupt


@pytest.mark.parametrize("stop", [stop_before, stop_between_deleting_and_moving, stop_after])
@pytest.mark.parametrize("more", [[], SECOND])
def test_a_stopped_merge_is_put_right(spark, bronze, stop, more):
    with pytest.raises(KeyboardInterrupt):
        compact_folders(spark, bronze, swap=stop)
    if more:  # a run appended before the merge started again
        jsonl_partitioned_append(spark.createDataFrame(more[1:], LINES), bronze, DAY_LABELS)
    assert {r.files_after for r in compact_folders(spark, bronze).collect()} == {1}
    assert stored(spark, bronze) == Counter(FIRST + SECOND + more[1:])


def test_compact_days_job_keeps_the_table(spark, sf001):
    rows = bronze_compact_days(spark, sf001).collect()
    lines = Counter(tuple(r) for r in bronze_lines(spark, sf001).select(*DAY_LABELS).collect())
    assert {(r.year, r.month, r.day): r.lines for r in rows} == lines
    assert all(r.files_after == 1 <= r.files_before for r in rows) and any(r.files_before > 1 for r in rows)
