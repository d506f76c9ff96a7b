"""Tables that grow by deliveries: what a delivery rewrites, replays, stops and the log."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import league, upsert


def numbered(spark, ids, value):
    return spark.createDataFrame([(i, value) for i in ids], "k long, v string")


def files_of(table):
    return set(table.inputFiles())


def test_small_delivery_leaves_most_files_untouched(spark, scratch):
    target = f"{scratch}/growing_{uuid.uuid4().hex}"
    first = upsert.merge_delivery(spark, numbered(spark, range(2_000), "a"), target, "k")
    second = upsert.merge_delivery(spark, numbered(spark, [7, 9_000], "b"), target, "k")
    assert len(files_of(first)) >= upsert.BUCKETS
    assert len(files_of(first) - files_of(second)) <= 2
    got = {r.k: r.v for r in second.collect()}
    assert len(got) == 2_001 and {k for k, v in got.items() if v == "b"} == {7, 9_000}
    log = [(r.delivered, r.added, r.updated, r.table_rows) for r in
           upsert.delivery_log(spark, target).orderBy("sequence").collect()]
    assert log == [(2_000, 2_000, 0, 2_000), (2, 1, 1, 2_001)]


def test_empty_deliveries_repeats_and_null_keys(spark, scratch):
    target = f"{scratch}/growing_{uuid.uuid4().hex}"
    assert upsert.merge_delivery(spark, numbered(spark, [], "a"), target, "k").count() == 0
    assert upsert.merge_delivery(spark, numbered(spark, [1, 1, None], "a"), target, "k").count() == 2
    assert upsert.merge_delivery(spark, numbered(spark, [], "a"), target, "k").count() == 2
    again = upsert.merge_delivery(spark, numbered(spark, [None], "b"), target, "k")
    assert {(r.k, r.v) for r in again.collect()} == {(1, "a"), (None, "b")}
    with pytest.raises(FileNotFoundError):
        upsert.read_merged(spark, f"{target}_other")


def test_stopped_delivery_leaves_the_table_and_is_done_anew(spark, scratch, monkeypatch):
    target = f"{scratch}/growing_{uuid.uuid4().hex}"
    upsert.merge_delivery(spark, numbered(spark, range(50), "a"), target, "k", delivery="one")
    with monkeypatch.context() as m:
        def stop(*_args):
            raise KeyboardInterrupt
        # The rows of the second delivery are written, its log row is not.
        m.setattr(upsert, "_log", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert.merge_delivery(spark, numbered(spark, range(25, 75), "b"), target, "k", delivery="two")
    assert len(os.listdir(f"{target}/rows")) == 2
    assert upsert.read_merged(spark, target).where("v = 'b'").count() == 0
    for _ in range(2):
        table = upsert.merge_delivery(spark, numbered(spark, range(25, 75), "b"), target, "k", delivery="two")
        assert (table.count(), table.where("v = 'b'").count()) == (75, 50)
    assert upsert.delivery_log(spark, target).count() == 2


def test_quarters_go_on_where_they_ended(spark, odd_dir, scratch):
    target, early = f"{scratch}/quarters", f"{scratch}/early_quarters"
    feed = league.read_match_feed(spark, odd_dir)
    cut = feed.select(F.expr("percentile_approx(reported_at, 0.5)")).first()[0]
    # The first run finds the older quarters only, and its last one is complete.
    feed.where(F.date_trunc("quarter", "reported_at") < F.date_trunc("quarter", F.lit(cut))).write.parquet(
        f"{early}/match_results.parquet")
    part = league.match_feed_deliveries(spark, early, target).collect()
    whole = league.match_feed_deliveries(spark, odd_dir, target)
    rows = whole.collect()
    assert 0 < len(part) < len(rows) and set(part) < set(rows)
    assert sorted(rows) == sorted(league.match_feed_deliveries(spark, odd_dir, target).collect())
    assert sum(r.reports for r in rows) == feed.count()
    want = league.match_feed_upsert(spark, odd_dir)
    assert sorted(map(str, upsert.read_merged(spark, target).collect())) == sorted(map(str, want.collect()))


def test_merge_and_write_share_one_shuffle_of_the_table(spark):
    stored = numbered(spark, [*range(500), None], "a").withColumns(
        {upsert.ADDED: F.lit(0).cast("long"), upsert.TOUCHED: F.lit(0).cast("long"), "_delivered": F.lit(0)})
    newer = stored.where("k < 100").withColumns({"v": F.lit("b"), upsert.TOUCHED: F.lit(1).cast("long")})
    merged = upsert._merged(stored.union(newer), ["k", "v"], "k", None, F.pmod(F.xxhash64("k"), F.lit(4)).cast("int"), 3)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    rows = merged.collect()
    assert {(r.k, r.v) for r in rows} == {(k, "b" if k < 100 else "a") for k in range(500)} | {(None, "a")}
    assert len(rows) == 501 and {r._bucket for r in rows} == {0, 1, 2, 3}


def test_large_buckets_are_merged_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "ROWS_PER_PART", 20)
    target = f"{scratch}/growing_{uuid.uuid4().hex}"
    upsert.merge_delivery(spark, numbered(spark, [*range(2_000), None], "a"), target, "k")
    table = upsert.merge_delivery(spark, numbered(spark, [*range(1_000, 3_000), None], "b"), target, "k")
    got = table.collect()
    assert len(got) == 3_001
    assert {(r.k, r.v) for r in got} == {(k, "a" if k < 1_000 else "b") for k in range(3_000)} | {(None, "b")}
