"""What is left of a season: fixtures without a result, and how the table may end.

In a division-season every team hosts every other team once. Spark finds the open fixtures by
joins on division and season; the outlook then plays them out at random, one task for a season.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.plans.league import (
    GROUP,
    latest_reports,
    match_sides,
    read_match_feed,
    team_totals,
    typed_matches,
)

PLAYED = "hg IS NOT NULL AND ag IS NOT NULL"
SEASONS_PLAYED = 4000  # an estimated chance is then off by 0.008 at most in two cases of three
SCORES_AT_ONCE = 2_000_000


def season_teams(matches: DataFrame) -> DataFrame:
    """The teams of each division-season, with or without a result."""
    return matches.select(*GROUP, F.explode(F.array("home", "away")).alias("Team")).distinct()


def open_fixtures(matches: DataFrame) -> DataFrame:
    """Ordered pairs of a season's teams without a match that has both goals.

    ``matches`` has one row per match, as from :func:`typed_matches`. ``last_report`` is the newest
    report of a match without a score, null if none was reported.
    """
    reported = matches.groupBy(*GROUP, F.col("home").alias("HomeTeam"), F.col("away").alias("AwayTeam")).agg(
        F.max(F.expr(PLAYED)).alias("played"), F.max("reported_at").alias("last_report"))
    teams = season_teams(matches)
    pairs = (teams.withColumnRenamed("Team", "HomeTeam").join(teams.withColumnRenamed("Team", "AwayTeam"), list(GROUP))
             .where("HomeTeam <> AwayTeam"))
    return (pairs.join(reported, [*GROUP, "HomeTeam", "AwayTeam"], "left").where("NOT coalesce(played, false)")
            .select(*GROUP, "HomeTeam", "AwayTeam",
                    F.when(F.col("played").isNull(), "not reported").otherwise("no score").alias("status"),
                    "last_report"))


def outstanding_fixtures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fixtures of each division-season that are still to be played or reported."""
    return open_fixtures(typed_matches(latest_reports(read_match_feed(spark, source_dir))))


def play_out(season: pd.DataFrame, seed: int, times: int = SEASONS_PLAYED) -> pd.DataFrame:
    """Chance of the title and mean place of each team of one season.

    ``season`` has three kinds of rows: teams with the ``points`` and goal ``difference`` of their
    played matches, scores with how often each occurred, and open fixtures. Each open fixture gets
    a score drawn from those; places go by points, goal difference and name.
    """
    kinds = dict(iter(season.groupby("kind")))
    if "score" not in kinds:
        return pd.DataFrame(columns=["Team", "points", "open_matches", "title_odds", "expected_place"])
    teams = kinds["team"].sort_values("home")
    scores = kinds["score"].sort_values(["a", "b"])
    fixtures = kinds.get("open", season.iloc[:0]).sort_values(["home", "away"])
    number = {name: i for i, name in enumerate(teams["home"])}
    home, away = (fixtures[side].map(number).to_numpy(np.int64) for side in ("home", "away"))
    at_home, at_away = np.eye(len(teams))[home], np.eye(len(teams))[away]
    hg, ag, upto = scores["a"].to_numpy(), scores["b"].to_numpy(), scores["n"].to_numpy().cumsum()

    rng = np.random.default_rng(seed)
    titles, places = np.zeros(len(teams)), np.zeros(len(teams))
    left = times if len(fixtures) else 1
    total = left
    while left:
        size = min(left, max(1, SCORES_AT_ONCE // max(1, len(fixtures))))
        drawn = np.searchsorted(upto, rng.integers(0, upto[-1], (size, len(fixtures))), "right")
        ahead = (hg - ag)[drawn]
        points = (teams["a"].to_numpy() + np.select([ahead > 0, ahead == 0], [3, 1], 0) @ at_home
                  + np.select([ahead < 0, ahead == 0], [3, 1], 0) @ at_away)
        difference = teams["b"].to_numpy() + ahead @ (at_home - at_away)
        # Sorting is stable and the teams are in order of their names, which settles ties.
        order = np.lexsort((-difference, -points), axis=1)
        titles += np.bincount(order[:, 0], minlength=len(teams))
        places += size + np.argsort(order, axis=1).sum(axis=0)
        left -= size
    return pd.DataFrame({"Team": teams["home"], "points": teams["a"],
                         "open_matches": np.bincount(np.append(home, away), minlength=len(teams)),
                         "title_odds": titles / total, "expected_place": places / total})


def outlook(matches: DataFrame) -> DataFrame:
    """:func:`play_out` for every division-season of ``matches`` that has a played match.

    A task gets a season's teams, distinct scores and open fixtures, never its single matches.
    """
    played = matches.where(PLAYED)
    totals = season_teams(matches).join(team_totals(match_sides(played)), [*GROUP, "Team"], "left")
    kinds = {"team": totals.select(*GROUP, F.col("Team").alias("home"), F.coalesce("Points", F.lit(0)).alias("a"),
                                   F.coalesce("GoalDifference", F.lit(0)).alias("b")),
             "score": played.groupBy(*GROUP, F.col("hg").cast("long").alias("a"), F.col("ag").cast("long").alias("b"))
                            .agg(F.count("*").alias("n")),
             "open": open_fixtures(matches).select(*GROUP, F.col("HomeTeam").alias("home"),
                                                   F.col("AwayTeam").alias("away"))}
    first, *others = (rows.withColumn("kind", F.lit(kind)) for kind, rows in kinds.items())
    rows = first
    for more in others:
        rows = rows.unionByName(more, allowMissingColumns=True)

    def play(key: tuple, season: pd.DataFrame) -> pd.DataFrame:
        table = play_out(season, zlib.crc32(repr(key).encode()))
        for i, value in enumerate(key):
            table.insert(i, GROUP[i], value)
        return table

    return rows.groupBy(*GROUP).applyInPandas(
        play, "Div string, Season string, Team string, points long, open_matches long, title_odds double, "
              "expected_place double")


def season_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's chance of the title and expected final place, from the feed's latest reports."""
    return outlook(typed_matches(latest_reports(read_match_feed(spark, source_dir))))


OUTSTANDING_FIXTURES_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (match_id) Div, Season, trim(HomeTeam, E' \\t\\n\\r\\f\\x0B') AS home,
         trim(AwayTeam, E' \\t\\n\\r\\f\\x0B') AS away, trim(FTHG, E' \\t\\n\\r\\f\\x0B') AS hg,
         trim(FTAG, E' \\t\\n\\r\\f\\x0B') AS ag, reported_at
  FROM match_results ORDER BY match_id, reported_at DESC
), teams AS (SELECT Div, Season, home AS Team FROM latest UNION SELECT Div, Season, away FROM latest),
reported AS (
  SELECT Div, Season, home, away, max(reported_at) AS last_report,
         bool_or(coalesce(regexp_full_match(hg, '[0-9]+') AND regexp_full_match(ag, '[0-9]+'), false)) AS played
  FROM latest GROUP BY ALL)
SELECT h.Div, h.Season, h.Team AS HomeTeam, a.Team AS AwayTeam,
       CASE WHEN played IS NULL THEN 'not reported' ELSE 'no score' END AS status, last_report
FROM teams h JOIN teams a ON h.Div = a.Div AND h.Season = a.Season AND h.Team <> a.Team
LEFT JOIN reported r ON r.Div = h.Div AND r.Season = h.Season AND r.home = h.Team AND r.away = a.Team
WHERE played IS NOT TRUE
"""
