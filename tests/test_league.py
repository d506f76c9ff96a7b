"""League jobs: hand-worked standings, goal parsing, laws, and the DuckDB statements of each result."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from ledgerframe.functions.columns import goal_value, kickoff_epoch_seconds, match_date
from ledgerframe.plans import league
from ledgerframe.sources.files import read_csv, write_csv

def feed(spark, rows):
    """Builds a match feed from (match_id, home, away, fthg, ftag[, reported_at[, date]]) tuples."""
    full = []
    for r in rows:
        match_id, home, away, hg, ag = r[:5]
        reported = r[5] if len(r) > 5 else dt.datetime(2024, 1, 1, 12, 0)
        date = r[6] if len(r) > 6 else "01/01/2024"
        full.append((match_id, "D1", "2023/24", date, "15:30", home, away, hg, ag, reported))
    return spark.createDataFrame(full, league.MATCH_FEED_SCHEMA)

def table(df):
    return {r.Team: (r.Goals, r.GoalsAgainst, r.Points, r.GoalDifference, r.Place) for r in df.collect()}

def test_hand_worked_standings(spark):
    matches = feed(spark, [(1, "A", "B", "2", "0"), (2, "D", "C", "0", "2"), (3, "B", "D", "1", "1"),
                           (4, "A", "C", "0", "0")])
    got = table(league.standings(matches))
    assert got == {"A": (2, 0, 4, 2, 1), "C": (2, 0, 4, 2, 2), "B": (1, 3, 1, -2, 3), "D": (1, 3, 1, -2, 4)}

def test_unplayed_match_gives_each_side_a_point(spark):
    matches = feed(spark, [(1, "A", "B", "2", "0"), (2, "D", "C", "0", "2"), (3, "B", "D", "1", "1"),
                           (4, "A", "C", "0", "0"), (5, "B", "C", None, None)])
    got = table(league.standings(matches))
    assert {t: v[2] for t, v in got.items()} == {"C": 5, "A": 4, "B": 2, "D": 1}
    assert got["C"][:2] == (2, 0) and got["B"][:2] == (1, 3)

def test_latest_report_wins_and_copies_count_once(spark):
    early, late = dt.datetime(2024, 1, 1, 18), dt.datetime(2024, 1, 3, 9)
    matches = feed(spark, [(1, "A", "B", "0", "1", early), (1, "A", "B", "0", "1", early),
                           (1, "A", "B", "3", "1", late), (2, "B ", "A", "1", "1", early)])
    got = table(league.standings(league.latest_reports(matches)))
    assert got["A"] == (4, 2, 4, 2, 1)
    assert got["B"] == (2, 4, 1, -2, 2)

def test_goal_text_parsing(spark):
    df = spark.createDataFrame([(" 3 ",), ("NA",), (None,), ("",), ("2.0",), ("-1",), ("07",)], "g string")
    assert [r[0] for r in df.select(goal_value("g")).collect()] == [3, None, None, None, None, None, 7]

def test_dates_and_kickoff_are_strict_and_zone_free(spark):
    df = spark.createDataFrame([("29/02/2024", "19:30"), ("31/02/2024", "19:30"), ("2024-01-01", "10:00"),
                                ("01/01/1970", "01:00"), ("01/01/1970", "24:00")], "d string, t string")
    rows = df.select(match_date("d").alias("d"), kickoff_epoch_seconds("d", "t").alias("k")).collect()
    assert rows[0].d == dt.date(2024, 2, 29)
    assert rows[1].d is None and rows[2].d is None
    assert rows[3].k == 3600 and rows[4].k is None

def test_goal_difference_sums_to_zero_per_group(spark, sf_mid):
    out = league.league_standings(spark, sf_mid)
    sums = out.groupBy("Div", "Season").agg(F.sum("GoalDifference").alias("s")).collect()
    assert sums and all(r.s == 0 for r in sums)
    places = out.groupBy("Div", "Season").agg(F.count("*").alias("n"), F.max("Place").alias("m"),
                                                F.countDistinct("Place").alias("d")).collect()
    assert all(r.n == r.m == r.d for r in places)

def test_last_matchday_equals_final_standings(spark, sf_small):
    by_day = league.standings_by_matchday(spark, sf_small)
    last = by_day.groupBy("Div", "Season").agg(F.max("match_date").alias("match_date"))
    final = by_day.join(last, ["Div", "Season", "match_date"]).drop("match_date", "played")
    expected = league.league_standings(spark, sf_small)
    assert sorted(final.collect()) == sorted(expected.select(*final.columns).collect())

EXPECTED = [
    (league.league_standings, league.LEAGUE_STANDINGS_SQL),
    (league.match_outcomes, league.MATCH_OUTCOMES_SQL),
    (league.unpivot_sides, league.UNPIVOT_SIDES_SQL),
    (league.row_count_gate, league.ROW_COUNT_GATE_SQL),
    (league.division_results_summary, league.DIVISION_RESULTS_SUMMARY_SQL),
    (league.standings_by_matchday, league.STANDINGS_BY_MATCHDAY_SQL),
    (league.team_form_last5, league.TEAM_FORM_LAST5_SQL),
    (league.head_to_head, league.HEAD_TO_HEAD_SQL),
    (league.feed_latency_report, league.FEED_LATENCY_REPORT_SQL),
    (league.scoreline_distribution, league.SCORELINE_DISTRIBUTION_SQL),
    (league.top_scoring_teams, league.TOP_SCORING_TEAMS_SQL),
    (league.match_feed_validation, league.MATCH_FEED_VALIDATION_SQL),
    (league.match_feed_upsert, league.MATCH_FEED_UPSERT_SQL),
    (league.match_feed_deliveries, league.MATCH_FEED_DELIVERIES_SQL),
    (league.matches_typed_parquet, league.MATCHES_TYPED_PARQUET_SQL),
    (league.season_matches_sql, league.SEASON_MATCHES_SQL),
    (league.home_away_table, league.HOME_AWAY_TABLE_SQL),
]

@pytest.mark.parametrize("job,sql", EXPECTED, ids=[j.__name__ for j, _ in EXPECTED])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), source, sql, approx=1e-9)

def test_validation_writes_clean_and_quarantine_tables(spark, odd_dir, scratch):
    out = f"{scratch}/validation"
    result = league.match_feed_validation(spark, odd_dir, output_path=out)
    clean = league.clean_reports(spark, out)
    quarantine = league.quarantined_reports(spark, out)
    assert clean.count() == result.where("valid").count()
    assert quarantine.count() == result.where("NOT valid").count() > 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0

def test_typed_parquet_refuses_to_overwrite(spark, sf_small, scratch):
    out = f"{scratch}/typed"
    league.matches_typed_parquet(spark, sf_small, output_path=out)
    with pytest.raises(Exception):
        league.matches_typed_parquet(spark, sf_small, output_path=out)
    again = league.matches_typed_parquet(spark, sf_small, output_path=out, replace=True)
    assert dict(again.dtypes)["Date"] == "date" and dict(again.dtypes)["FTHG"] == "int"

def test_upsert_takes_every_delivery(spark, odd_dir, scratch):
    whole = league.match_feed_upsert(spark, odd_dir)
    reports = league.read_match_feed(spark, odd_dir)
    late = F.crc32(F.concat_ws("|", "match_id", "reported_at")) % 2 == 0
    for name, part in (("b", reports.where(late)), ("a", reports.where(~late))):
        part.write.parquet(f"{scratch}/halves/{name}/match_results.parquet")
        both = league.match_feed_upsert(spark, f"{scratch}/halves/{name}", f"{scratch}/upsert", delivery=name)
    again = league.match_feed_upsert(spark, f"{scratch}/halves/b", f"{scratch}/upsert", delivery="b")
    assert sorted(map(str, both.collect())) == sorted(map(str, whole.collect())) == sorted(map(str, again.collect()))


def test_matchday_table_lists_teams_yet_to_play(spark, scratch):
    matches = feed(spark, [(1, "A", "B", "1", "0", dt.datetime(2024, 1, 1), "01/01/2024"),
                           (2, "C", "A", "2", "0", dt.datetime(2024, 1, 9), "08/01/2024")])
    matches.write.parquet(f"{scratch}/late_start/match_results.parquet")
    rows = league.standings_by_matchday(spark, f"{scratch}/late_start").collect()
    assert {(r.match_date.day, r.Team, r.played, r.Points, r.Place) for r in rows} == {
        (1, "A", 1, 3, 1), (1, "B", 1, 0, 3), (1, "C", 0, 0, 2), (8, "A", 2, 3, 2), (8, "B", 1, 0, 3), (8, "C", 1, 3, 1)}


def test_matchday_table_over_breaks_repeated_dates_and_unnamed_teams(spark, scratch):
    at = dt.datetime(2024, 6, 1)
    matches = feed(spark, [(1, "A", "B", "1", "0", at, "30/11/2023"), (2, "A", "B", "0", "0", at, "30/11/2023"),
                           (3, "B", None, "3", "0", at, "01/02/2024"), (4, "B", "A", "1", "0", at, "29/02/2024")])
    matches.write.parquet(f"{scratch}/winter_break/match_results.parquet")
    table = league.standings_by_matchday(spark, f"{scratch}/winter_break")
    rows = {(str(r.match_date), r.Team): (r.played, r.Points, r.GoalDifference, r.Place) for r in table.collect()}
    assert table.count() == len(rows) == 9
    assert rows == {
        ("2023-11-30", "A"): (2, 4, 1, 1), ("2023-11-30", "B"): (2, 1, -1, 2), ("2023-11-30", None): (0, 0, 0, 3),
        ("2024-02-01", "A"): (2, 4, 1, 2), ("2024-02-01", "B"): (3, 4, 2, 1), ("2024-02-01", None): (0, 0, 0, 3),
        ("2024-02-29", "A"): (3, 4, 0, 2), ("2024-02-29", "B"): (4, 7, 3, 1), ("2024-02-29", None): (0, 0, 0, 3)}


@pytest.mark.parametrize("results_per_task", [1, 50_000])
def test_matchday_rows_are_ranked_where_they_are_made(spark, sf_small, monkeypatch, results_per_task):
    monkeypatch.setattr(league, "RESULTS_PER_TASK", results_per_task)
    table = league.standings_by_matchday(spark, sf_small)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Join")]
    assert_same(table, sf_small, league.STANDINGS_BY_MATCHDAY_SQL)


def test_unparseable_kickoff_counts_in_reports_only(spark, scratch):
    row = (1, "A", "B", "1", "0", dt.datetime(2024, 3, 5), "31/02/2024")
    feed(spark, [row, row, (*row[:3], "2", *row[4:5], dt.datetime(2024, 3, 6), row[6])]).write.parquet(
        f"{scratch}/no_kickoff/match_results.parquet")
    r = league.feed_latency_report(spark, f"{scratch}/no_kickoff").first()
    assert (r.reports, r.late_reports, r.repeated_reports, r.corrected_matches) == (3, 0, 0, 0)


def test_season_parameter_matching_nothing_gives_no_rows(spark, sf_small):
    assert league.season_matches_sql(spark, sf_small, season="1999/00").count() == 0
    assert league.season_matches_sql(spark, sf_small, season="2021/22 ").count() == 0


def test_standings_do_not_depend_on_partitioning(spark, odd_dir):
    feed_df = league.read_match_feed(spark, odd_dir)
    one = league.standings(league.latest_reports(feed_df.coalesce(1)))
    many = league.standings(league.latest_reports(feed_df.repartition(17)))
    assert sorted(one.collect()) == sorted(many.collect())


def test_unparseable_date_counts_in_standings_but_not_per_matchday(spark):
    matches = feed(spark, [(1, "A", "B", "1", "0", dt.datetime(2024, 1, 1), "01/01/2024"),
                           (2, "B", "A", "2", "0", dt.datetime(2024, 1, 9), "31/02/2024")])
    final = table(league.standings(matches))
    assert final["A"][2] == 3 and final["B"][2] == 3
    dated = matches.where(match_date("Date").isNotNull())
    assert table(league.standings(dated)) == {"A": (1, 0, 3, 1, 1), "B": (0, 1, 0, -1, 2)}


def test_corrections_name_teams_whose_standing_changed(spark, odd_dir, sf_small):
    for source in (odd_dir, sf_small):
        assert_same(league.standings_corrections(spark, source), source, league.STANDINGS_CORRECTIONS_SQL)


def test_csv_export_writes_one_ordered_file_per_league(spark, odd_dir, scratch):
    out = f"{scratch}/standings_csv"
    rows = league.standings_csv_export(spark, odd_dir, out).persist()
    assert_same(rows.drop("file"), odd_dir, league.LEAGUE_STANDINGS_SQL)
    leagues = rows.select("Div", "Season").distinct().count()
    assert rows.select("file").distinct().count() == rows.select("Div", "Season", "file").distinct().count() == leagues
    for name in [r.file for r in rows.select("file").distinct().limit(5).collect()]:
        with open(f"{out}/{name}", newline="", encoding="utf-8") as f:
            places = [int(r["Place"]) for r in csv.DictReader(f)]
        assert places == list(range(1, len(places) + 1))


def test_csv_export_deals_rows_out_once_for_ranks_and_files(spark, sf_mid, scratch, monkeypatch):
    written, write = [], league.write_csv
    monkeypatch.setattr(league, "write_csv", lambda df, *args, **kwargs: written.append(df) or write(df, *args, **kwargs))
    rows = league.standings_csv_export(spark, sf_mid, f"{scratch}/shelves")
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    # By match, by team and by division-season.
    assert plan.count("Exchange ") == 3
    files = [r.file for r in rows.select("file").distinct().collect()]
    assert all(os.path.isfile(f"{scratch}/shelves/{name}") for name in files)
    assert len(os.listdir(f"{scratch}/shelves")) <= 256 + 2


def test_csv_values_longer_than_the_buffer_stay_whole(spark, scratch):
    df = spark.createDataFrame([(1, 'ä", \n' * 500), (2, None), (3, "")], "k int, v string")
    path = write_csv(df, f"{scratch}/long_values")
    assert sorted(read_csv(spark, path, df.schema, buffer_chars=64).collect()) == sorted(df.collect())
