"""Team strength from goal differences, fair to teams that have met harder opponents.

Spark sums the goal differences of each pair of teams. What is left of a division-season is a
least-squares problem with one unknown per team, solved in one small task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.plans.league import GROUP, latest_reports, read_match_feed, typed_matches


def solve_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of the teams in ``pairs`` (home, away, matches, difference summed over them).

    Minimizes the squared error of ``home advantage + rating of home - rating of away`` over all
    matches. Where several solutions do, as for groups of teams that never met, it takes the one
    with the least sum of squares. The errors of n matches of a pair differ from n times that of
    their mean by a constant, so a row for each pair weighted by the root of n is enough.
    """
    teams, sides = np.unique(np.concatenate([pairs["home"], pairs["away"]]).astype(str), return_inverse=True)
    home, away = np.split(sides, 2)
    row, weight = np.arange(len(pairs)), np.sqrt(pairs["matches"].to_numpy(float))
    design = np.zeros((len(pairs), len(teams) + 1))
    design[:, 0] = 1
    np.add.at(design, (row, home + 1), 1)
    np.add.at(design, (row, away + 1), -1)
    found = np.linalg.lstsq(design * weight[:, None], pairs["difference"].to_numpy(float) / weight, rcond=None)[0]
    counts = np.bincount(home, pairs["matches"], len(teams))
    counts += np.bincount(away, np.where(home == away, 0, pairs["matches"]), len(teams))
    return pd.DataFrame({"Team": teams, "matches": counts.astype(np.int64),
                         "rating": found[1:].round(6) + 0.0, "home_advantage": found[0].round(6) + 0.0})


def rate_teams(matches: DataFrame, groups=GROUP) -> DataFrame:
    """One row per group and team: ``matches``, ``rating`` and the group's ``home_advantage``.

    ``matches`` has one row per match with ``home``, ``away`` and goals ``hg``, ``ag``; those without
    both goals or a team name don't count. A group is a league season: its pairs of teams fit one task.
    """
    pairs = (matches.where("hg IS NOT NULL AND ag IS NOT NULL AND home IS NOT NULL AND away IS NOT NULL")
             .groupBy(*groups, "home", "away")
             .agg(F.count("*").alias("matches"), F.sum(F.col("hg") - F.col("ag")).alias("difference")))
    keys = [f"{name} {pairs.schema[name].dataType.simpleString()}" for name in groups]

    def solve(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rated = solve_ratings(group)
        for i, value in enumerate(key):
            rated.insert(i, groups[i], value)
        return rated

    return pairs.groupBy(*groups).applyInPandas(
        solve, ", ".join([*keys, "Team string, matches long, rating double, home_advantage double"]))


def team_strength_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's strength in a division-season in goals, and the season's home advantage."""
    return rate_teams(typed_matches(latest_reports(read_match_feed(spark, source_dir))))
