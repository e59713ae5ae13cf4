"""Upserts into tables stored in buckets. All rows are made up."""

from __future__ import annotations

import os

import pytest

from basketlake.operators.loads import upsert_all, upsert_changed
from basketlake.plans.recovery import Stopped
from basketlake.sources.buckets import read_buckets, upsert_buckets

SCHEMA = "id long, name string, price int"
STORED = [(i, f"n{i}", None if i % 7 == 0 else i) for i in range(40)]


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def _files(path: str) -> dict[str, set[str]]:
    return {name: set(os.listdir(f"{path}/{name}")) for name in os.listdir(path) if "=" in name}


def _rewritten(before: dict, after: dict) -> list[str]:
    return [name for name in after if before.get(name) != after[name]]


def test_an_upsert_of_one_key_rewrites_one_bucket(spark, scratch):
    path = f"{scratch}/table"
    upsert_buckets(spark.createDataFrame(STORED, SCHEMA), path, ["id"], buckets=8)
    before = _files(path)
    assert len(before) == 8
    # A narrower key type must reach the same bucket; unchanged and keyless rows change nothing.
    batch = spark.createDataFrame([(5, "new", 1), (6, "n6", 6), (7, "n7", None), (None, "lost", 1)],
                                  "id int, name string, price int")
    out = upsert_buckets(batch, path, ["id"])
    assert _rows(out) == sorted([r for r in STORED if r[0] != 5] + [(5, "new", 1)], key=str)
    after = _files(path)
    assert len(_rewritten(before, after)) == 1
    upsert_buckets(batch, path, ["id"])
    assert _files(path) == after


@pytest.mark.parametrize("cols, null_safe", [(None, False), (["name", "price"], False), (["name", "price"], True)])
def test_buckets_hold_what_a_plain_upsert_gives(spark, scratch, cols, null_safe):
    target = spark.createDataFrame(STORED, SCHEMA)
    source = spark.createDataFrame([(i, None if i % 3 else "x", i % 5 or None) for i in range(30, 55)], SCHEMA)
    want = upsert_changed(target, source, ["id"], cols, null_safe) if cols else upsert_all(target, source, ["id"])
    upsert_buckets(target, f"{scratch}/table", ["id"], buckets=4)
    assert _rows(upsert_buckets(source, f"{scratch}/table", ["id"], cols, null_safe)) == _rows(want)


def test_a_stopped_upsert_leaves_the_old_or_the_new_table(spark, scratch):
    target, source = (spark.createDataFrame(r, SCHEMA) for r in (STORED, [(1, "new", 1), (99, "more", 2)]))
    old, new = _rows(target), _rows(upsert_all(target, source, ["id"]))
    seen = []
    for stop in range(3):
        path, changes = f"{scratch}/table-{stop}", []
        upsert_buckets(target, path, ["id"], buckets=4)

        def before_change(name, changes=changes, stop=stop):
            if len(changes) == stop:
                raise Stopped(name)
            changes.append(name)

        with pytest.raises(Stopped):
            upsert_buckets(source, path, ["id"], before_change=before_change)
        seen.append(_rows(read_buckets(spark, path)))
        assert _rows(upsert_buckets(source, path, ["id"])) == new
        assert _rows(read_buckets(spark, path)) == new
    assert seen == [old, new, new]


def test_a_half_moved_bucket_is_read_from_the_pending_folder(spark, scratch):
    """A crash can also fall between the removal of an old bucket and the arrival of the new one."""
    path = f"{scratch}/table"
    upsert_buckets(spark.createDataFrame(STORED, SCHEMA), path, ["id"], buckets=2)

    def stop(name):
        if name == "put the changed buckets in place":
            raise Stopped(name)

    changed = spark.createDataFrame([(i, "new", i) for i in range(40)], SCHEMA)
    with pytest.raises(Stopped):
        upsert_buckets(changed, path, ["id"], before_change=stop)
    os.rename(f"{path}/bucket_of_2=0", f"{scratch}/gone")
    assert _rows(read_buckets(spark, path)) == _rows(changed)
    assert _rows(upsert_buckets(changed, path, ["id"])) == _rows(changed)


def test_empty_batches_and_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert _rows(upsert_buckets(none, f"{scratch}/table", ["id"])) == []
    with pytest.raises(FileNotFoundError):
        read_buckets(spark, f"{scratch}/table")
    rows = spark.createDataFrame(STORED[:3], SCHEMA)
    assert _rows(upsert_buckets(rows, f"{scratch}/table", ["id"])) == sorted(STORED[:3], key=str)
    assert _rows(upsert_buckets(none, f"{scratch}/table", ["id"])) == sorted(STORED[:3], key=str)
