"""Team ratings and distribution distances against NumPy and brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from ledgerframe.operators.drift import compare_distributions
from ledgerframe.plans import league, models, ratings


def typed(spark, rows):
    """Matches from (season, home, away, home goals, away goals)."""
    return spark.createDataFrame([("D1", *r) for r in rows],
                                 "Div string, Season string, home string, away string, hg int, ag int")


def rated(df):
    return {(r.Season, r.Team): (r.matches, r.rating, r.home_advantage) for r in df.collect()}


def brute_ratings(rows):
    """The least-norm solution from one row per match."""
    teams = sorted({t for r in rows for t in r[1:3]})
    design = np.zeros((len(rows), len(teams) + 1))
    for i, (_, home, away, _, _) in enumerate(rows):
        design[i, 0] = 1
        design[i, 1 + teams.index(home)] += 1
        design[i, 1 + teams.index(away)] -= 1
    solution = np.linalg.pinv(design) @ np.array([hg - ag for *_, hg, ag in rows], float)
    return solution[0], dict(zip(teams, solution[1:]))


def test_ratings_of_two_teams(spark):
    got = rated(ratings.rate_teams(typed(spark, [("s", "A", "B", 2, 0), ("s", "B", "A", 1, 1)])))
    assert got == {("s", "A"): (2, 0.5, 1.0), ("s", "B"): (2, -0.5, 1.0)}


def test_ratings_match_least_norm_solution(spark):
    rng = np.random.default_rng(5)
    # Made-up fixtures: two groups of teams that never meet, uneven numbers of matches.
    groups = (["A", "B", "C"], ["Ø", "X y", "Z", "W"])
    rows = [("s", *rng.choice(groups[i % 2], 2, replace=False).tolist(), int(rng.integers(6)), int(rng.integers(4)))
            for i in range(25)]
    got = rated(ratings.rate_teams(typed(spark, [*rows, ("s", "A", "B", None, 1), ("t", "A", "B", 0, 3)])))
    home_advantage, want = brute_ratings(rows)
    for team, rating in want.items():
        n = sum(team in r[1:3] for r in rows)
        assert got[("s", team)] == (n, pytest.approx(rating, abs=2e-6), pytest.approx(home_advantage, abs=2e-6))
    # One match: the least-norm solution spreads the difference of -3 over all three unknowns.
    assert got[("t", "A")] == (1, -1.0, -1.0) and got[("t", "B")] == (1, 1.0, -1.0)
    assert len(got) == len(want) + 2


def test_ratings_of_the_feed(spark, odd_dir):
    rows = ratings.team_strength_ratings(spark, odd_dir)
    sums = rows.groupBy("Div", "Season").agg(F.sum("rating").alias("s"), F.count_distinct("home_advantage").alias("h"))
    assert sums.where("abs(s) > 1e-4 OR h <> 1").count() == 0
    played = league.head_to_head(spark, odd_dir).agg(F.sum("matches")).first()[0]
    assert rows.agg(F.sum("matches")).first()[0] == 2 * played


def brute_ks(a, b):
    a, b = ([x for x in v if x is not None and x == x] for v in (a, b))
    if not a or not b:
        return None
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)


def test_distribution_distance_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    nan, inf = float("nan"), float("inf")
    a = {"ties": rng.integers(0, 9, 300).astype(float), "wide": rng.standard_normal(300) ** 9 * 1e6,
         "gone": [None] * 300, "odd": [None, nan, -0.0, 5.0, -inf, 1e300] * 50, "apart": [1.0] * 300}
    b = {"ties": rng.integers(3, 12, 200).astype(float), "wide": rng.standard_normal(200) ** 9 * 2e6,
         "gone": [1.0] * 200, "odd": [nan, 0.0, 1e-300, 7.0] * 50, "apart": [2.0] * 200}
    frames = [spark.createDataFrame([tuple(None if x is None else float(x) for x in r) for r in zip(*t.values())],
                                    ", ".join(f"{c} double" for c in t)).repartition(5) for t in (a, b)]
    got = {r.feature: r for r in compare_distributions(*frames, list(a)).collect()}
    assert set(got) == set(a)
    for c in a:
        want = brute_ks(a[c], b[c])
        assert got[c].ks == (None if want is None else pytest.approx(want, abs=1e-12)), c
    assert got["apart"].ks == 1.0 and (got["gone"].n_first, got["gone"].mean_first) == (0, None)
    assert got["ties"].mean_second == pytest.approx(b["ties"].mean())
    empty = compare_distributions(frames[0].limit(0), frames[1].limit(0), ["ties"]).first()
    assert tuple(empty) == ("ties", 0, 0, None, None, None)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_drift_report_matches_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same(models.feature_drift_report(spark, source), source, models.FEATURE_DRIFT_REPORT_SQL, approx=1e-9)
