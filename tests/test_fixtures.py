"""Open fixtures and season outlooks: worked cases, laws and SQL."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from ledgerframe.plans import fixtures

NOON = dt.datetime(2024, 5, 1, 12)


def season(spark, rows, name="s"):
    return spark.createDataFrame([("D1", name, *r, NOON) for r in rows],
                                 "Div string, Season string, home string, away string, hg int, ag int, "
                                 "reported_at timestamp")


def test_open_fixtures_of_one_match(spark):
    rows = fixtures.open_fixtures(season(spark, [("A", "B", 1, 0)])).collect()
    assert [tuple(r) for r in rows] == [("D1", "s", "B", "A", "not reported", None)]


def test_match_without_score_is_open_until_another_report_has_one(spark):
    rows = [("A", "B", None, 0), ("B", "A", None, None), ("B", "A", 2, 2), ("A", "A", 1, 1)]
    got = fixtures.open_fixtures(season(spark, rows)).collect()
    assert [(r.HomeTeam, r.AwayTeam, r.status, r.last_report) for r in got] == [("A", "B", "no score", NOON)]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_outstanding_fixtures_match_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same(fixtures.outstanding_fixtures(spark, source), source, fixtures.OUTSTANDING_FIXTURES_SQL)


def exact_outlook(teams, played, still_open):
    """Title odds and mean places over all equally likely combinations of scores."""
    titles, places, n = dict.fromkeys(teams, 0), dict.fromkeys(teams, 0), 0
    scores = [r[2:] for r in played]
    for drawn in itertools.product(scores, repeat=len(still_open)):
        table = {t: [0, 0] for t in teams}
        for home, away, hg, ag in [*played, *((*f, *s) for f, s in zip(still_open, drawn))]:
            for team, ahead in ((home, hg - ag), (away, ag - hg)):
                table[team][0] += 3 if ahead > 0 else 1 if ahead == 0 else 0
                table[team][1] += ahead
        order = sorted(teams, key=lambda t: (-table[t][0], -table[t][1], t))
        titles[order[0]] += 1
        for place, team in enumerate(order, 1):
            places[team] += place
        n += 1
    return {t: (titles[t] / n, places[t] / n) for t in teams}


def test_outlook_matches_all_combinations(spark):
    played = [("A", "B", 2, 0), ("B", "C", 1, 1), ("C", "A", 0, 3)]
    still_open = [("A", "C"), ("B", "A"), ("C", "B")]
    got = {r.Team: r for r in fixtures.outlook(season(spark, [*played, ("C", "B", None, None)])).collect()}
    for team, (title, place) in exact_outlook("ABC", played, still_open).items():
        assert got[team].title_odds == pytest.approx(title, abs=0.04)
        assert got[team].expected_place == pytest.approx(place, abs=0.06)
        assert got[team].open_matches == 2
    assert (got["A"].points, got["B"].points, got["C"].points) == (6, 1, 1)


def test_finished_season_is_certain_and_unplayed_one_left_out(spark):
    done = season(spark, [("B", "A", 0, 1), ("A", "B", 0, 1)]).unionByName(season(spark, [("A", "B", None, 1)], "t"))
    rows = fixtures.outlook(done).orderBy("Team").collect()
    assert [tuple(r)[1:] for r in rows] == [("s", "A", 3, 0, 1.0, 1.0), ("s", "B", 3, 0, 0.0, 2.0)]
    assert fixtures.outlook(done.limit(0)).count() == 0


def test_outlook_of_the_feed(spark, odd_dir):
    rows = fixtures.season_outlook(spark, odd_dir)
    sums = rows.groupBy("Div", "Season").agg(F.sum("title_odds").alias("t"), F.sum("expected_place").alias("p"),
                                             F.count("*").alias("n"), F.sum("open_matches").alias("open"))
    assert sums.where("abs(t - 1) > 1e-9 OR abs(p - n * (n + 1) / 2) > 1e-6").count() == 0
    still_open = fixtures.outstanding_fixtures(spark, odd_dir).count()
    assert sums.agg(F.sum("open")).first()[0] == 2 * still_open
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, fixtures.season_outlook(spark, odd_dir).collect()))
