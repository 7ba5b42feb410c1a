"""Looking up stored rows by key equals a plain filter and leaves other folders unread."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F
from tierlake.jobs.records import silver_clean_records
from tierlake.sources.keyed import look_up, write_keyed


def test_lookup_reads_only_the_folders_of_wanted_keys(spark, scratch_dir):
    rows = [(k, n) for n, k in enumerate([*map(str, range(300)), "A", "a", "a ", "", None, "twice", "twice"])]
    table = spark.createDataFrame(rows, "id string, n int")
    write_keyed(table, scratch_dir, "id")
    wanted = [("a",), ("a",), ("17",), ("",), (None,), ("absent",), ("twice",)]
    wanted = spark.createDataFrame(wanted, "id string")
    want = [("", True, 303), ("17", True, 17), ("a", True, 301), ("absent", False, None), ("twice", True, 305), ("twice", True, 306)]

    def found():
        return sorted(map(tuple, look_up(spark, scratch_dir, table.schema, "id", wanted).collect()))

    assert found() == want
    folders = wanted.where("id is not null").select(F.expr("pmod(xxhash64(id), 256)").alias("folder"))
    kept = {r.folder for r in folders.collect()}
    others = [p for p in glob.glob(f"{scratch_dir}/*/*.parquet") if int(p.split("/")[-2].partition("=")[2]) not in kept]
    assert len(others) > 100
    for path in others:  # a file that is read now fails the lookup
        with open(path, "w") as broken:
            broken.write("no Parquet")
    assert found() == want
    nothing = look_up(spark, scratch_dir, table.schema, "id", wanted.where("id is null"))
    assert nothing.collect() == []
