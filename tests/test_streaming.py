"""Streaming jobs fed file by file, in shuffled arrival order, stopped and restarted on their checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pyarrow.parquet as pq
import pytest

from compare import assert_same
from ledgerframe.plans import league, models
from ledgerframe.streaming import jobs


def stage_parts(source_dir: str, table: str, folder: str, parts: int, seed: int = 3) -> list[str]:
    """Cuts a table into ``parts`` Parquet files of shuffled rows; returns them in arrival order."""
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    order = list(range(data.num_rows))
    random.Random(seed).shuffle(order)
    os.makedirs(folder, exist_ok=True)
    names = []
    for k in range(parts):
        chunk = data.take(order[k::parts])
        name = os.path.join(folder, f"{table}-{k:03d}.parquet")
        pq.write_table(chunk, name + ".tmp")
        names.append(name)
    return names


def arrive(names: list[str]) -> None:
    """Makes staged files visible to the stream (a file appears whole, as on object stores)."""
    for name in names:
        os.replace(name + ".tmp", name)


@pytest.fixture()
def run_dir(scratch):
    path = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def test_standings_stream_equals_batch_after_restart(spark, odd_dir, run_dir):
    inbox, out, ck = f"{run_dir}/inbox", f"{run_dir}/out", f"{run_dir}/ck"
    names = stage_parts(odd_dir, "match_results", inbox, parts=6)
    arrive(names[:3])
    jobs.start_standings_stream(spark, inbox, out, ck, max_files_per_trigger=1).awaitTermination()
    arrive(names[3:])
    jobs.start_standings_stream(spark, inbox, out, ck, max_files_per_trigger=2).awaitTermination()
    assert_same(jobs.read_standings(spark, out), odd_dir, league.LEAGUE_STANDINGS_SQL)


def test_standings_batch_appends_only_changes(spark, run_dir):
    inbox, out, ck = f"{run_dir}/inbox", f"{run_dir}/out", f"{run_dir}/ck"
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    report = lambda match, home, away, hg, ag, hour: (match, "D", "s", "01/01/2024", "12:00", home, away, hg, ag, at(hour))
    # Made-up reports: 30 matches, then a correction of score and team, a repeat and a late older report.
    first = [report(i, f"H{i}", f"A{i}", "1", "0", 5) for i in range(30)]
    second = [report(0, "H0", "X", "0", "2", 6), first[1], report(2, "H2", "A2", "9", "9", 4)]
    for rows in (first, second):
        spark.createDataFrame(rows, league.MATCH_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        jobs.start_standings_stream(spark, inbox, out, ck).awaitTermination()
    sizes = [r["count"] for r in spark.read.parquet(f"{out}/changes").groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert sizes == [60, 3]
    teams = {r.Team: (r.Points, r.GoalDifference) for r in jobs.read_standings(spark, out).collect()}
    assert len(teams) == 60 and "A0" not in teams
    assert (teams["H0"], teams["X"], teams["H2"], teams["H1"]) == ((0, -2), (3, 2), (3, 1), (3, 1))


def test_standings_state_has_few_entries_for_many_matches(spark, run_dir, monkeypatch):
    monkeypatch.setattr(jobs, "STATE_GROUPS", 4)
    inbox, out, ck = f"{run_dir}/inbox", f"{run_dir}/out", f"{run_dir}/ck"
    # Made-up reports of 300 matches, each won 2-0 by the same team.
    rows = [(i, "D", "s", "01/01/2024", "12:00", "H", f"A{i}", "2", "0", dt.datetime(2024, 1, 1)) for i in range(300)]
    spark.createDataFrame(rows, league.MATCH_FEED_SCHEMA).write.parquet(inbox)
    query = jobs.start_standings_stream(spark, inbox, out, ck)
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 4
    top = jobs.read_standings(spark, out).where("Place = 1").first()
    assert (top.Team, top.Points, top.Goals) == ("H", 900, 600)


def test_dedup_stream_writes_each_report_once(spark, odd_dir, run_dir):
    inbox, out, ck = f"{run_dir}/inbox", f"{run_dir}/out", f"{run_dir}/ck"
    names = stage_parts(odd_dir, "match_results", inbox, parts=5)
    arrive(names[:2])
    jobs.start_dedup_stream(spark, inbox, out, ck, max_files_per_trigger=1).awaitTermination()
    arrive(names[2:])
    jobs.start_dedup_stream(spark, inbox, out, ck).awaitTermination()
    result = spark.read.schema(league.MATCH_FEED_SCHEMA).parquet(out)
    assert_same(result, odd_dir, jobs.MATCH_FEED_DEDUP_STREAM_SQL)


def test_hourly_counts_keep_late_reports(spark, odd_dir, run_dir):
    inbox, out, ck = f"{run_dir}/inbox", f"{run_dir}/out", f"{run_dir}/ck"
    names = stage_parts(odd_dir, "match_results", inbox, parts=4)
    arrive(names[:1])
    jobs.start_reports_per_hour_stream(spark, inbox, out, ck).awaitTermination()
    arrive(names[1:])
    jobs.start_reports_per_hour_stream(spark, inbox, out, ck, max_files_per_trigger=1).awaitTermination()
    assert_same(jobs.read_hourly_counts(spark, out), odd_dir, jobs.REPORTS_PER_HOUR_STREAM_SQL)


def test_usage_ingest_routes_and_dedups(spark, odd_dir, run_dir):
    inbox, out, ck = f"{run_dir}/inbox", f"{run_dir}/out", f"{run_dir}/ck"
    names = stage_parts(odd_dir, "customer_usage", inbox, parts=4)
    arrive(names[:2])
    jobs.start_usage_ingest(spark, inbox, out, ck, max_files_per_trigger=1).awaitTermination()
    arrive(names[2:])
    jobs.start_usage_ingest(spark, inbox, out, ck).awaitTermination()
    clean, quarantine = jobs.read_usage_tables(spark, out)
    assert_same(clean, odd_dir, jobs.USAGE_STREAM_INGEST_SQL)
    distinct = spark.read.parquet(f"{odd_dir}/customer_usage.parquet").distinct().count()
    assert clean.count() + quarantine.count() == distinct


def test_incentives_stream_equals_batch_scoring(spark, sf_small, run_dir):
    model_path = f"{run_dir}/model"
    models.churn_training(spark, sf_small, model_path=model_path)
    batch = models.churn_incentives(spark, sf_small, model_path=model_path, output_base=f"{run_dir}/runs")
    inbox, out, ck = f"{run_dir}/inbox", f"{run_dir}/out", f"{run_dir}/ck"
    names = stage_parts(sf_small, "customer_usage", inbox, parts=3)
    model = models.load_or_train(spark, sf_small, model_path)
    master = spark.read.parquet(f"{sf_small}/customer_master.parquet")
    demo = spark.read.parquet(f"{sf_small}/demographics.parquet")
    arrive(names[:1])
    jobs.start_incentives_stream(spark, inbox, master, demo, model, out, ck).awaitTermination()
    arrive(names[1:])
    jobs.start_incentives_stream(spark, inbox, master, demo, model, out, ck,
                                 max_files_per_trigger=1).awaitTermination()
    streamed = spark.read.parquet(out)
    assert sorted(streamed.collect()) == sorted(batch.collect())
