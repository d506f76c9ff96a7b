"""League analytics over the raw match-results feed.

The feed has one row per report: a match can be re-reported (identical copies) or
corrected later (same ``match_id``, later ``reported_at``), goals arrive as text and
may be missing or ``NA``, and team names may carry stray spaces. The jobs here
deduplicate the feed to the latest report per match, type it, and derive standings,
form tables, head-to-head records and feed quality reports.

Scale notes: every job is a handful of hash aggregations keyed by match or by
(division, season, team). The latest-report step is a rank-1 window filter that Spark
executes as a group limit, so at most one row per match and map task is shuffled.
Ranking windows run on aggregated tables (one row per team) and are partitioned by
division-season, which is bounded by the number of teams in a league.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerframe.functions.columns import (
    clean_text,
    goal_value,
    kickoff_epoch_seconds,
    match_date,
    points_for,
    result_letter,
)
from ledgerframe.operators.relational import (
    latest_per_key,
    persisted,
    rank_within,
    spread,
    sql_query,
    top_n_per_group,
)
from ledgerframe.session import ensure_checkpoint_dir, fresh_path
from ledgerframe.plans.upsert import deliver, delivery_log, merge_delivery
from ledgerframe.sources.files import publish_parquet, read_csv, read_table, write_csv, write_parquet

# The feed as delivered: every field text except the ids and the delivery time.
MATCH_FEED_SCHEMA = StructType([
    StructField("match_id", LongType()),
    StructField("Div", StringType()),
    StructField("Season", StringType()),
    StructField("Date", StringType()),
    StructField("Time", StringType()),
    StructField("HomeTeam", StringType()),
    StructField("AwayTeam", StringType()),
    StructField("FTHG", StringType()),
    StructField("FTAG", StringType()),
    StructField("reported_at", TimestampType()),
])

GROUP = ("Div", "Season")
MIN_MATCHES = 45
# Tasks that spread a season's results over all of its dates take about so many results each.
RESULTS_PER_TASK = 50_000


def read_match_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``match_results`` table read with the feed's explicit schema."""
    return read_table(spark, source_dir, "match_results", MATCH_FEED_SCHEMA)


def latest_reports(feed: DataFrame) -> DataFrame:
    """One row per match: its report with the greatest ``reported_at``."""
    return latest_per_key(feed, ["match_id"], "reported_at")


def typed_matches(matches: DataFrame, trim_teams: bool = True) -> DataFrame:
    """Adds integer goals ``hg``/``ag`` (null when missing) and cleaned team names."""
    home = clean_text("HomeTeam") if trim_teams else F.col("HomeTeam")
    away = clean_text("AwayTeam") if trim_teams else F.col("AwayTeam")
    return matches.withColumns({"hg": goal_value("FTHG"), "ag": goal_value("FTAG"),
                                "home": home, "away": away})


def match_sides(typed: DataFrame, keep: Sequence[str] = GROUP) -> DataFrame:
    """Two rows per match, one per side: ``side, Team, gf, ga, pts`` plus ``keep`` columns.

    Built with one ``inline`` over an array of two structs, so the input is scanned
    once (a union of two projections would scan it twice).
    """
    home = F.struct(F.lit("H").alias("side"), F.col("home").alias("Team"),
                    F.col("hg").alias("gf"), F.col("ag").alias("ga"))
    away = F.struct(F.lit("A").alias("side"), F.col("away").alias("Team"),
                    F.col("ag").alias("gf"), F.col("hg").alias("ga"))
    sides = typed.select(*keep, F.inline(F.array(home, away)))
    return sides.withColumn("pts", points_for("gf", "ga"))


def team_totals(sides: DataFrame, keys: Sequence[str] = GROUP + ("Team",)) -> DataFrame:
    """Goals, goals against and points per team; missing goals add nothing."""
    return (sides.groupBy(*keys)
            .agg(F.sum(F.coalesce("gf", F.lit(0))).cast("long").alias("Goals"),
                 F.sum(F.coalesce("ga", F.lit(0))).cast("long").alias("GoalsAgainst"),
                 F.sum("pts").cast("long").alias("Points"))
            .withColumn("GoalDifference", F.col("Goals") - F.col("GoalsAgainst")))


def place_order():
    """Standings order: points, then goal difference, both descending, then team name."""
    return [F.col("Points").desc(), F.col("GoalDifference").desc(), F.col("Team").asc()]


def standings(matches: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    """Ranked standings from one row per match (already deduplicated)."""
    return standings_of_typed(typed_matches(matches), groups)


def standings_of_typed(typed: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    """:func:`standings` from matches that went through :func:`typed_matches` before."""
    totals = team_totals(match_sides(typed, keep=groups), keys=tuple(groups) + ("Team",))
    ranked = rank_within(totals, list(groups), place_order(), "Place")
    return ranked.select(*groups, "Team", "Goals", "GoalsAgainst", "Points", "GoalDifference", "Place")


def league_standings(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Ranked standings per division and season, each match counted once by its latest report.

    Reads the feed with its explicit schema, writes the standings as Parquet and returns
    the written table.
    """
    table = standings(latest_reports(read_match_feed(spark, source_dir)))
    path = output_path or fresh_path(spark, "league_standings")
    write_parquet(table, path)
    return spark.read.parquet(path)


def standings_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams whose standing differs between the first reports of all matches and the latest ones.

    Both tables are stacked and grouped by team, so a team that only one of them holds is
    found too and missing names compare equal.
    """
    feed = read_match_feed(spark, source_dir)
    earliest = top_n_per_group(feed, ["match_id"], [F.col("reported_at").asc_nulls_last()], 1).drop("rank")
    values = F.struct("Points", "GoalDifference", "Place", "Goals", "GoalsAgainst")
    both = (standings(earliest).select(*GROUP, "Team", values.alias("first"), F.lit(None).alias("final"))
            .union(standings(latest_reports(feed)).select(*GROUP, "Team", F.lit(None), values)))
    teams = both.groupBy(*GROUP, "Team").agg(F.max("first").alias("first"), F.max("final").alias("final"))
    return (teams.where(~F.col("first").eqNullSafe(F.col("final")))
            .select(*GROUP, "Team", *[F.col(f"{table}.{value}").alias(f"{table}_{name}")
                                      for value, name in (("Points", "points"), ("GoalDifference", "goal_difference"),
                                                          ("Place", "place")) for table in ("first", "final")]))


# A league's file has a few dozen short lines; the CSV parser would set aside a million characters for each file.
SMALL_FILE_CHARS = 16_384
STANDINGS_TYPES = ("Div string, Season string, Team string, Goals bigint, GoalsAgainst bigint, Points bigint, "
                   "GoalDifference bigint, Place bigint")


def standings_csv_export(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Publishes the standings as one headered CSV file per division-season, teams in order of place.

    A file's folder is named by a digest of division and season, which may hold any characters. These
    folders lie in up to 256 others, named by the digest's first two digits: Spark lists a folder with
    many subfolders by one task for each of them.
    Returns the files' rows with ``file``, the path below the export folder.
    """
    # Typed first, so that goals are numbers and not text in the shuffle that finds the latest reports.
    table = standings_of_typed(latest_reports(typed_matches(read_match_feed(spark, source_dir))))
    league = F.sha2(F.to_json(F.struct(*GROUP)), 256)
    path = output_path or fresh_path(spark, "standings_csv_export")
    # Ranking has brought each division-season into one task, which writes its file.
    folders = table.withColumn("league", league).withColumn("shelf", F.substring("league", 1, 2))
    write_csv(folders.sortWithinPartitions("shelf", "league", "Place"), path, partition_by=["shelf", "league"])
    rows = read_csv(spark, path, StructType.fromDDL(STANDINGS_TYPES), buffer_chars=SMALL_FILE_CHARS)
    return rows.select(*table.columns, F.substring_index("_metadata.file_path", "/", -3).alias("file"))


def match_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report: typed goals, goal difference, result letter and both sides' points."""
    feed = read_match_feed(spark, source_dir)
    hg, ag = goal_value("FTHG"), goal_value("FTAG")
    out = feed.select("match_id", "reported_at", hg.alias("FTHG"), ag.alias("FTAG"))
    out = out.withColumn("GoalDelta", F.col("FTHG") - F.col("FTAG"))
    out = out.withColumn("Result", result_letter("FTHG", "FTAG"))
    return out.withColumns({
        "PointsHome": F.when(F.col("Result") == "H", 3).when(F.col("Result") == "A", 0).otherwise(1),
        "PointsAway": F.when(F.col("Result") == "H", 0).when(F.col("Result") == "A", 3).otherwise(1),
    })


def unpivot_sides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every report as two side rows (team names as given, repeats kept)."""
    feed = read_match_feed(spark, source_dir)
    typed = typed_matches(feed, trim_teams=False)
    sides = match_sides(typed, keep=("match_id", "reported_at", "Div", "Season"))
    return sides.select("match_id", "reported_at", "Div", "Season", "side", "Team",
                        F.col("gf").alias("Goals"), F.col("ga").alias("GoalsAgainst"),
                        F.col("pts").alias("Points"))


def row_count_gate(spark: SparkSession, source_dir: str, minimum: int = MIN_MATCHES) -> DataFrame:
    """Distinct matches per division-season, flagged when there are enough to judge teams."""
    feed = read_match_feed(spark, source_dir)
    per_match = feed.select(*GROUP, "match_id").distinct()
    counts = per_match.groupBy(*GROUP).agg(F.count("*").alias("n_matches"))
    return counts.withColumn("enough", F.col("n_matches") >= minimum)


def division_results_summary(spark: SparkSession, source_dir: str, minimum: int = MIN_MATCHES,
                             output_path: str | None = None) -> DataFrame:
    """Match count gate plus home wins, draws, away wins and goals per division-season.

    The deduplicated per-match table is computed once and kept for its two consumers
    (the gate and the result counts), then released.
    """
    latest = typed_matches(latest_reports(read_match_feed(spark, source_dir)))
    per_match = latest.select(*GROUP, "match_id", "hg", "ag")
    with persisted(per_match) as kept:
        gate = kept.groupBy(*GROUP).agg(F.count("*").alias("n_matches"))
        played = F.col("hg").isNotNull() & F.col("ag").isNotNull()
        counts = kept.groupBy(*GROUP).agg(
            F.count_if(played & (F.col("hg") > F.col("ag"))).alias("home_wins"),
            F.count_if(played & (F.col("hg") == F.col("ag"))).alias("draws"),
            F.count_if(played & (F.col("hg") < F.col("ag"))).alias("away_wins"),
            F.count_if(~played).alias("unplayed"),
            F.coalesce(F.sum("hg").cast("long"), F.lit(0).cast("long")).alias("home_goals"),
            F.coalesce(F.sum("ag").cast("long"), F.lit(0).cast("long")).alias("away_goals"),
        )
        result = (gate.join(counts, list(GROUP))
                  .withColumn("enough", F.col("n_matches") >= minimum)
                  .select(*GROUP, "n_matches", "enough", "home_wins", "draws", "away_wins", "unplayed",
                          "home_goals", "away_goals"))
        # Materialize while the intermediate is kept, so releasing it afterwards is safe.
        path = output_path or fresh_path(spark, "division_results_summary")
        write_parquet(result, path)
    return spark.read.parquet(path)


def standings_by_matchday(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of each division-season as it stood after every match date.

    Results are summed up per team and date and stored. A team's totals hold from one of its
    dates until its next, so they are kept as spells (one per date on which it played) and only spread over
    the division-season's dates where these are ranked. Both happen month by month, so that the
    table's rows, which outnumber the results, are never shuffled.
    """
    typed = typed_matches(read_match_feed(spark, source_dir)).withColumn("match_date", match_date("Date"))
    dated = latest_reports(typed).where(F.col("match_date").isNotNull())
    sides = match_sides(dated, keep=GROUP + ("match_date",))
    daily = (sides.groupBy(*GROUP, "Team", "match_date")
             .agg(F.count("*").alias("played"),
                  F.sum(F.coalesce("gf", F.lit(0))).cast("long").alias("Goals"),
                  F.sum(F.coalesce("ga", F.lit(0))).cast("long").alias("GoalsAgainst"),
                  F.sum("pts").cast("long").alias("Points")))
    # The per-day table feeds three consumers; checkpointing it to the shared folder
    # computes the feed deduplication once and cuts the lineage.
    ensure_checkpoint_dir(spark)
    daily = daily.checkpoint()
    dates = daily.select(*GROUP, "match_date").distinct().withColumn("month", F.trunc("match_date", "month"))
    # A month has few dates, so these are hashed and the spells need no sort for the join.
    spells = spread(team_spells(daily, dates), daily.count(), [*GROUP, "month"], RESULTS_PER_TASK)
    totals = (spells.join(dates.hint("shuffle_hash"), [*GROUP, "month"])
              .where((F.col("since") <= F.col("match_date")) & (F.col("match_date") < F.col("until")))
              .withColumn("GoalDifference", F.col("Goals") - F.col("GoalsAgainst")))
    # A date lies in one month, so the month changes no group; named here, it spares another shuffle.
    ranked = rank_within(totals, [*GROUP, "month", "match_date"], place_order(), "Place")
    return ranked.select(*GROUP, "match_date", "Team", "played", "Goals", "GoalsAgainst", "Points",
                         "GoalDifference", "Place")


def team_spells(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Each team's running totals with the days ``since`` and ``until`` (exclusive) which they hold, one row per ``month``.

    A team's spells reach from the first to the last of its division-season's ``dates``, with zero totals
    before its first match. Results without a team name are not added up.
    """
    counts = ["played", "Goals", "GoalsAgainst", "Points"]
    season = dates.groupBy(*GROUP).agg(F.min("match_date").alias("first"),
                                       F.date_add(F.max("match_date"), 1).alias("end"))
    bounds = (daily.select(*GROUP, "Team").distinct().join(season, list(GROUP))
              .select(*GROUP, "Team", F.explode(F.array("first", "end")).alias("match_date"),
                      *[F.lit(0).cast("long").alias(c) for c in counts]))
    by_date = Window.partitionBy(*GROUP, "Team").orderBy("match_date")
    upto = by_date.rowsBetween(Window.unboundedPreceding, 0)
    spells = daily.where(F.col("Team").isNotNull()).unionByName(bounds).select(
        *GROUP, "Team", F.col("match_date").alias("since"), F.lead("match_date").over(by_date).alias("until"),
        *[F.sum(c).over(upto).alias(c) for c in counts])
    months = F.sequence(F.trunc("since", "month"), F.date_sub("until", 1), F.expr("INTERVAL 1 MONTH"))
    return spells.where(F.col("since") < F.col("until")).withColumn("month", F.explode(months))


def team_form_last5(spark: SparkSession, source_dir: str, last: int = 5) -> DataFrame:
    """Each team's last five results of a season, most recent first, with their points."""
    latest = typed_matches(latest_reports(read_match_feed(spark, source_dir)))
    played = (latest.withColumn("match_date", match_date("Date"))
              .where(F.col("match_date").isNotNull() & F.col("hg").isNotNull() & F.col("ag").isNotNull()))
    sides = match_sides(played, keep=GROUP + ("match_date", "Time", "match_id"))
    sides = sides.withColumn("letter", result_letter("gf", "ga", win="W", loss="L", draw="D"))
    recent = top_n_per_group(
        sides, list(GROUP) + ["Team"],
        [F.col("match_date").desc(), F.col("Time").desc(), F.col("match_id").desc()], last, "k")
    grouped = recent.groupBy(*GROUP, "Team").agg(
        F.array_sort(F.collect_list(F.struct("k", "letter", "pts"))).alias("seq"))
    return grouped.select(
        *GROUP, "Team",
        F.array_join(F.transform("seq", lambda s: s["letter"]), "").alias("form"),
        F.aggregate("seq", F.lit(0), lambda acc, s: acc + F.when(s["letter"] == "D", 1)
                    .when(s["letter"] == "W", 3).otherwise(0)).cast("int").alias("form_points"),
        F.size("seq").cast("int").alias("n"),
    )


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record of every pair of teams that met in a division-season (played matches only)."""
    latest = typed_matches(latest_reports(read_match_feed(spark, source_dir)))
    played = latest.where(F.col("hg").isNotNull() & F.col("ag").isNotNull())
    home_is_a = F.col("home") <= F.col("away")
    pairs = played.select(
        *GROUP,
        F.least("home", "away").alias("team_a"), F.greatest("home", "away").alias("team_b"),
        F.when(home_is_a, F.col("hg")).otherwise(F.col("ag")).alias("ga_"),
        F.when(home_is_a, F.col("ag")).otherwise(F.col("hg")).alias("gb_"),
    )
    return pairs.groupBy(*GROUP, "team_a", "team_b").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("ga_") > F.col("gb_")).alias("wins_a"),
        F.count_if(F.col("ga_") < F.col("gb_")).alias("wins_b"),
        F.count_if(F.col("ga_") == F.col("gb_")).alias("draws"),
        F.sum("ga_").cast("long").alias("goals_a"),
        F.sum("gb_").cast("long").alias("goals_b"),
    )


def feed_latency_report(spark: SparkSession, source_dir: str, late_after_hours: int = 24) -> DataFrame:
    """Late, repeated and corrected reports per division-season.

    A report whose kick-off does not parse counts in ``reports`` only. Three aggregation levels: identical rows, then matches, then division-seasons.
    Each level shrinks the data before the next shuffle.
    """
    feed = read_match_feed(spark, source_dir)
    kickoff = kickoff_epoch_seconds("Date", "Time")
    late = (F.unix_micros("reported_at") - kickoff * 1_000_000) > late_after_hours * 3600 * 1_000_000
    copies = feed.groupBy(*feed.columns).agg(F.count("*").alias("copies"))
    copies = copies.withColumns({"late": F.coalesce(late, F.lit(False)), "timed": kickoff.isNotNull()})
    per_match = copies.groupBy(*GROUP, "match_id").agg(
        F.sum("copies").alias("reports"),
        F.sum(F.when(F.col("late"), F.col("copies")).otherwise(0)).alias("late_reports"),
        F.sum(F.when(F.col("timed"), F.col("copies") - 1).otherwise(0)).alias("repeated_reports"),
        F.count_if("timed").alias("distinct_reports"),
    )
    return per_match.groupBy(*GROUP).agg(
        F.sum("reports").cast("long").alias("reports"),
        F.sum("late_reports").cast("long").alias("late_reports"),
        F.sum("repeated_reports").cast("long").alias("repeated_reports"),
        F.count_if(F.col("distinct_reports") >= 2).alias("corrected_matches"),
    )


def scoreline_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each final score occurs over played matches, with its share of them."""
    latest = typed_matches(latest_reports(read_match_feed(spark, source_dir)))
    played = latest.where(F.col("hg").isNotNull() & F.col("ag").isNotNull())
    counts = played.groupBy(F.col("hg").alias("FTHG"), F.col("ag").alias("FTAG")).agg(F.count("*").alias("n"))
    # One row per distinct scoreline: a handful of rows, so the total is a window over one partition.
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def top_scoring_teams(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` team-seasons with the most goals across all divisions."""
    latest = typed_matches(latest_reports(read_match_feed(spark, source_dir)))
    totals = team_totals(match_sides(latest))
    order = [F.col("Goals").desc(), F.col("Div").asc(), F.col("Season").asc(), F.col("Team").asc()]
    top = top_n_per_group(totals, [], order, n, "rank")
    return top.select("rank", "Div", "Season", "Team", "Goals")


def home_away_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's home and away record per division-season (latest report per match).

    Played, won, drawn and lost count matches with both goals present; goals and
    points follow the standings rules (a match with a missing goal gives a point and
    no goals, and is not counted as played here).
    """
    latest = typed_matches(latest_reports(read_match_feed(spark, source_dir)))
    sides = match_sides(latest)
    played = F.col("gf").isNotNull() & F.col("ga").isNotNull()
    return sides.groupBy(*GROUP, "Team", F.when(F.col("side") == "H", "home").otherwise("away").alias("venue")).agg(
        F.count_if(played).alias("played"),
        F.count_if(played & (F.col("gf") > F.col("ga"))).alias("won"),
        F.count_if(played & (F.col("gf") == F.col("ga"))).alias("drawn"),
        F.count_if(played & (F.col("gf") < F.col("ga"))).alias("lost"),
        F.sum(F.coalesce("gf", F.lit(0))).cast("long").alias("goals_for"),
        F.sum(F.coalesce("ga", F.lit(0))).cast("long").alias("goals_against"),
        F.sum("pts").cast("long").alias("points"))


def validate_reports(feed: DataFrame) -> DataFrame:
    """Adds ``reason`` (first failing check, else null) and ``valid`` to every report."""
    bad_goals = goal_value("FTHG").isNull() | goal_value("FTAG").isNull()
    bad_date = match_date("Date").isNull()
    same_team = clean_text("HomeTeam") == clean_text("AwayTeam")
    reason = (F.when(bad_goals, "bad_goals").when(bad_date, "bad_date")
              .when(F.coalesce(same_team, F.lit(False)), "same_team"))
    return feed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def match_feed_validation(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Routes valid reports to a clean table and invalid ones, with a reason, to a quarantine.

    Both tables come from one pass over the feed: the checked feed is written once,
    partitioned by route, so ``<output>/route=clean`` is the clean table and
    ``<output>/route=quarantine`` the quarantine. Returns ``match_id, reported_at,
    valid, reason`` for every report.
    """
    checked = validate_reports(read_match_feed(spark, source_dir))
    routed = checked.withColumn("route", F.when(F.col("valid"), "clean").otherwise("quarantine")).drop("valid")
    base = output_path or fresh_path(spark, "match_feed_validation")
    write_parquet(routed, base, partition_by=["route"])
    written = spark.read.parquet(base)
    return written.select("match_id", "reported_at", F.col("reason").isNull().alias("valid"), "reason")


def clean_reports(spark: SparkSession, validation_path: str) -> DataFrame:
    """The clean table written by :func:`match_feed_validation`."""
    return spark.read.parquet(validation_path).where(F.col("route") == "clean").drop("reason", "route")


def quarantined_reports(spark: SparkSession, validation_path: str) -> DataFrame:
    """The quarantine written by :func:`match_feed_validation`, with reasons."""
    return spark.read.parquet(validation_path).where(F.col("route") == "quarantine").drop("route")


def match_feed_upsert(spark: SparkSession, source_dir: str, target_path: str | None = None,
                      delivery: str | None = None) -> DataFrame:
    """Merges a delivery of the feed into a current-results table with one row per match.

    Later reports replace earlier ones, whichever delivery brings them. Delivering the same
    reports again changes nothing.
    """
    target = target_path or fresh_path(spark, "match_feed_upsert")
    return merge_delivery(spark, read_match_feed(spark, source_dir), target, "match_id", "reported_at", delivery)


def match_feed_deliveries(spark: SparkSession, source_dir: str, target_path: str | None = None) -> DataFrame:
    """Delivers the feed to one growing results table, quarter by quarter, and returns the delivery log.

    A delivery is all reports of a calendar quarter (UTC) by ``reported_at``, the oldest first. Each
    reads its own quarter only, and quarters that are already in are skipped. So a run that was
    stopped goes on where it ended, and later quarters can be added to the same target.
    """
    target = target_path or fresh_path(spark, "match_feed_deliveries")
    feed = read_match_feed(spark, source_dir)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("reported_at") / 86_400).cast("int"))
    starts = feed.select(F.trunc(day, "quarter").alias("start")).distinct().where("start IS NOT NULL").collect()
    done = {r.delivery for r in delivery_log(spark, target).select("delivery").collect()}
    instant = lambda date: F.timestamp_seconds(F.unix_date(F.lit(date)) * 86_400)
    for start in sorted(r.start for r in starts):
        if start.isoformat() not in done:
            end = dt.date(start.year + start.month // 10, (start.month + 2) % 12 + 1, 1)
            reports = feed.where((F.col("reported_at") >= instant(start)) & (F.col("reported_at") < instant(end)))
            deliver(spark, reports, target, "match_id", "reported_at", start.isoformat())
    return delivery_log(spark, target).select(
        F.to_date("delivery").alias("delivery_start"), F.col("delivered").alias("reports"),
        F.col("added").alias("new_matches"), F.col("updated").alias("updated_matches"),
        F.col("table_rows").alias("table_matches"))


def matches_typed_parquet(spark: SparkSession, source_dir: str, output_path: str | None = None,
                          replace: bool = False) -> DataFrame:
    """Converts the raw feed into a typed Parquet table, keeping every row.

    Reads with an explicit all-text schema, converts ``Date`` to DATE and goals to INT
    (bad text gives null, never an error) and publishes it as the table at the target;
    fails if the target already holds a table unless ``replace`` is set, in which
    case a new version becomes current (earlier versions are kept, never deleted).
    """
    feed = read_match_feed(spark, source_dir)
    typed = feed.withColumns({"Date": match_date("Date"), "FTHG": goal_value("FTHG"), "FTAG": goal_value("FTAG")})
    path = output_path or fresh_path(spark, "matches_typed")
    return spark.read.parquet(publish_parquet(spark, typed, path, replace=replace))


SEASON_QUERY = "SELECT * FROM {view} WHERE Season = :season"


def season_matches_sql(spark: SparkSession, source_dir: str, season: str = "2021/22",
                       view: str = "match_feed") -> DataFrame:
    """One season's reports, selected by a parameterized SQL query over a named view."""
    feed = read_match_feed(spark, source_dir)
    return sql_query(feed, view, SEASON_QUERY.format(view=view), {"season": season})


# Expected-result SQL (DuckDB dialect) stating what the league queries return, over the
# ``match_results`` table. Used by the tests as an independent statement of each result.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _goal_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}, {_WS}), '[0-9]+') "
            f"THEN TRY_CAST(trim({col}, {_WS}) AS INTEGER) END")


_LATEST_SQL = f"""latest AS (
  SELECT Div, Season, match_id, Date, Time,
         trim(HomeTeam, {_WS}) AS home, trim(AwayTeam, {_WS}) AS away,
         {_goal_sql('FTHG')} AS hg, {_goal_sql('FTAG')} AS ag
  FROM match_results
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY reported_at DESC) = 1
)"""

_SIDES_SQL = """sides AS (
  SELECT Div, Season, home AS Team, hg AS gf, ag AS ga FROM latest
  UNION ALL
  SELECT Div, Season, away, ag, hg FROM latest
), totals AS (
  SELECT Div, Season, Team,
         CAST(sum(coalesce(gf, 0)) AS BIGINT) AS Goals,
         CAST(sum(coalesce(ga, 0)) AS BIGINT) AS GoalsAgainst,
         CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf < ga THEN 0 ELSE 1 END) AS BIGINT) AS Points
  FROM sides GROUP BY Div, Season, Team
)"""

LEAGUE_STANDINGS_SQL = f"""
WITH {_LATEST_SQL}, {_SIDES_SQL}
SELECT Div, Season, Team, Goals, GoalsAgainst, Points, Goals - GoalsAgainst AS GoalDifference,
       CAST(row_number() OVER (PARTITION BY Div, Season
            ORDER BY Points DESC, Goals - GoalsAgainst DESC, Team) AS BIGINT) AS Place
FROM totals
"""

_FIRST_STANDINGS_SQL = LEAGUE_STANDINGS_SQL.replace("reported_at DESC", "reported_at ASC NULLS LAST")
STANDINGS_CORRECTIONS_SQL = f"""
SELECT coalesce(a.Div, b.Div) AS Div, coalesce(a.Season, b.Season) AS Season, coalesce(a.Team, b.Team) AS Team,
       a.Points AS first_points, b.Points AS final_points, a.GoalDifference AS first_goal_difference,
       b.GoalDifference AS final_goal_difference, a.Place AS first_place, b.Place AS final_place
FROM ({_FIRST_STANDINGS_SQL}) a FULL JOIN ({LEAGUE_STANDINGS_SQL}) b
  ON a.Div IS NOT DISTINCT FROM b.Div AND a.Season IS NOT DISTINCT FROM b.Season AND a.Team IS NOT DISTINCT FROM b.Team
WHERE (a.Goals, a.GoalsAgainst, a.Points, a.Place) IS DISTINCT FROM (b.Goals, b.GoalsAgainst, b.Points, b.Place)
"""

TOP_SCORING_TEAMS_SQL = f"""
WITH {_LATEST_SQL}, {_SIDES_SQL}
SELECT CAST(row_number() OVER (ORDER BY Goals DESC, Div, Season, Team) AS INTEGER) AS rank,
       Div, Season, Team, Goals
FROM totals
ORDER BY Goals DESC, Div, Season, Team
LIMIT 10
"""

MATCH_OUTCOMES_SQL = f"""
WITH g AS (
  SELECT match_id, reported_at, {_goal_sql('FTHG')} AS FTHG, {_goal_sql('FTAG')} AS FTAG FROM match_results
), r AS (
  SELECT *, FTHG - FTAG AS GoalDelta,
         CASE WHEN FTHG - FTAG > 0 THEN 'H' WHEN FTHG - FTAG < 0 THEN 'A' ELSE 'D' END AS Result
  FROM g
)
SELECT match_id, reported_at, FTHG, FTAG, GoalDelta, Result,
       CASE Result WHEN 'H' THEN 3 WHEN 'A' THEN 0 ELSE 1 END AS PointsHome,
       CASE Result WHEN 'H' THEN 0 WHEN 'A' THEN 3 ELSE 1 END AS PointsAway
FROM r
"""

UNPIVOT_SIDES_SQL = f"""
WITH g AS (
  SELECT match_id, reported_at, Div, Season, HomeTeam, AwayTeam,
         {_goal_sql('FTHG')} AS hg, {_goal_sql('FTAG')} AS ag FROM match_results
), s AS (
  SELECT match_id, reported_at, Div, Season, 'H' AS side, HomeTeam AS Team, hg AS Goals, ag AS GoalsAgainst FROM g
  UNION ALL
  SELECT match_id, reported_at, Div, Season, 'A', AwayTeam, ag, hg FROM g
)
SELECT *, CASE WHEN Goals > GoalsAgainst THEN 3 WHEN Goals < GoalsAgainst THEN 0 ELSE 1 END AS Points FROM s
"""

ROW_COUNT_GATE_SQL = """
SELECT Div, Season, CAST(count(DISTINCT match_id) AS BIGINT) AS n_matches, count(DISTINCT match_id) >= 45 AS enough
FROM match_results GROUP BY Div, Season
"""

DIVISION_RESULTS_SUMMARY_SQL = f"""
WITH {_LATEST_SQL}
SELECT Div, Season, CAST(count(*) AS BIGINT) AS n_matches, count(*) >= 45 AS enough,
       CAST(count(*) FILTER (WHERE hg > ag) AS BIGINT) AS home_wins,
       CAST(count(*) FILTER (WHERE hg = ag) AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE hg < ag) AS BIGINT) AS away_wins,
       CAST(count(*) FILTER (WHERE hg IS NULL OR ag IS NULL) AS BIGINT) AS unplayed,
       CAST(coalesce(sum(hg), 0) AS BIGINT) AS home_goals,
       CAST(coalesce(sum(ag), 0) AS BIGINT) AS away_goals
FROM latest GROUP BY Div, Season
"""

HEAD_TO_HEAD_SQL = f"""
WITH {_LATEST_SQL}, p AS (
  SELECT Div, Season, least(home, away) AS team_a, greatest(home, away) AS team_b,
         CASE WHEN home <= away THEN hg ELSE ag END AS ga_, CASE WHEN home <= away THEN ag ELSE hg END AS gb_
  FROM latest WHERE hg IS NOT NULL AND ag IS NOT NULL
)
SELECT Div, Season, team_a, team_b, CAST(count(*) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE ga_ > gb_) AS BIGINT) AS wins_a,
       CAST(count(*) FILTER (WHERE ga_ < gb_) AS BIGINT) AS wins_b,
       CAST(count(*) FILTER (WHERE ga_ = gb_) AS BIGINT) AS draws,
       CAST(sum(ga_) AS BIGINT) AS goals_a, CAST(sum(gb_) AS BIGINT) AS goals_b
FROM p GROUP BY Div, Season, team_a, team_b
"""

SCORELINE_DISTRIBUTION_SQL = f"""
WITH {_LATEST_SQL}
SELECT hg AS FTHG, ag AS FTAG, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM latest WHERE hg IS NOT NULL AND ag IS NOT NULL GROUP BY hg, ag
"""

FEED_LATENCY_REPORT_SQL = """
WITH k AS (
  SELECT *, CASE WHEN regexp_full_match(Time, '[0-9]{2}:[0-9]{2}')
                  AND CAST(substr(Time, 1, 2) AS INTEGER) < 24 AND CAST(substr(Time, 4, 2) AS INTEGER) < 60
             THEN epoch(try_strptime(Date, '%d/%m/%Y')::DATE) + CAST(substr(Time, 1, 2) AS INTEGER) * 3600
                  + CAST(substr(Time, 4, 2) AS INTEGER) * 60 END AS kick
  FROM match_results
), d AS (
  SELECT Div, Season, match_id, reported_at, count(*) AS copies,
         coalesce(epoch_us(any_value(reported_at)) - any_value(kick) * 1000000 > 86400000000, false) AS late,
         any_value(kick) IS NOT NULL AS timed
  FROM k GROUP BY ALL
), m AS (
  SELECT Div, Season, match_id, sum(copies) AS reports, sum(CASE WHEN late THEN copies ELSE 0 END) AS late_reports,
         sum(CASE WHEN timed THEN copies - 1 ELSE 0 END) AS repeated_reports,
         count(*) FILTER (WHERE timed) AS distinct_reports
  FROM d GROUP BY Div, Season, match_id
)
SELECT Div, Season, CAST(sum(reports) AS BIGINT) AS reports, CAST(sum(late_reports) AS BIGINT) AS late_reports,
       CAST(sum(repeated_reports) AS BIGINT) AS repeated_reports,
       CAST(count(*) FILTER (WHERE distinct_reports >= 2) AS BIGINT) AS corrected_matches
FROM m GROUP BY Div, Season
"""

MATCH_FEED_VALIDATION_SQL = f"""
SELECT match_id, reported_at, reason IS NULL AS valid, reason
FROM (
  SELECT match_id, reported_at,
         CASE WHEN ({_goal_sql('FTHG')}) IS NULL OR ({_goal_sql('FTAG')}) IS NULL THEN 'bad_goals'
              WHEN try_strptime(Date, '%d/%m/%Y') IS NULL THEN 'bad_date'
              WHEN trim(HomeTeam, {_WS}) = trim(AwayTeam, {_WS}) THEN 'same_team' END AS reason
  FROM match_results
)
"""

MATCH_FEED_UPSERT_SQL = """
SELECT match_id, Div, Season, Date, Time, HomeTeam, AwayTeam, FTHG, FTAG, reported_at
FROM match_results
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY reported_at DESC) = 1
"""

MATCH_FEED_DELIVERIES_SQL = """
WITH r AS (
  SELECT match_id, CAST(date_trunc('quarter', reported_at) AS DATE) AS q,
         min(date_trunc('quarter', reported_at)::DATE) OVER (PARTITION BY match_id) AS first_q
  FROM match_results
), d AS (
  SELECT q AS delivery_start, CAST(count(*) AS BIGINT) AS reports,
         CAST(count(DISTINCT match_id) FILTER (WHERE q = first_q) AS BIGINT) AS new_matches,
         CAST(count(DISTINCT match_id) FILTER (WHERE q > first_q) AS BIGINT) AS updated_matches
  FROM r GROUP BY q
)
SELECT *, CAST(sum(new_matches) OVER (ORDER BY delivery_start) AS BIGINT) AS table_matches FROM d
"""

MATCHES_TYPED_PARQUET_SQL = f"""
SELECT match_id, Div, Season, try_strptime(Date, '%d/%m/%Y')::DATE AS Date, Time, HomeTeam, AwayTeam,
       {_goal_sql('FTHG')} AS FTHG, {_goal_sql('FTAG')} AS FTAG, reported_at
FROM match_results
"""

SEASON_MATCHES_SQL = "SELECT * FROM match_results WHERE Season = '2021/22'"

STANDINGS_BY_MATCHDAY_SQL = f"""
WITH {_LATEST_SQL}, dated AS (
  SELECT *, try_strptime(Date, '%d/%m/%Y')::DATE AS match_date FROM latest WHERE try_strptime(Date, '%d/%m/%Y') IS NOT NULL
), sides AS (
  SELECT Div, Season, match_date, home AS Team, hg AS gf, ag AS ga FROM dated
  UNION ALL SELECT Div, Season, match_date, away, ag, hg FROM dated
), daily AS (
  SELECT Div, Season, Team, match_date, count(*) AS dp, sum(coalesce(gf, 0)) AS dg, sum(coalesce(ga, 0)) AS da,
         sum(CASE WHEN gf > ga THEN 3 WHEN gf < ga THEN 0 ELSE 1 END) AS dpts
  FROM sides GROUP BY ALL
), teams AS (SELECT DISTINCT Div, Season, Team FROM daily),
dates AS (SELECT DISTINCT Div, Season, match_date FROM daily),
cum AS (
  SELECT t.Div, t.Season, d.match_date, t.Team,
         (SELECT coalesce(sum(dp), 0) FROM daily x WHERE x.Div = t.Div AND x.Season = t.Season AND x.Team = t.Team AND x.match_date <= d.match_date) AS played,
         (SELECT coalesce(sum(dg), 0) FROM daily x WHERE x.Div = t.Div AND x.Season = t.Season AND x.Team = t.Team AND x.match_date <= d.match_date) AS Goals,
         (SELECT coalesce(sum(da), 0) FROM daily x WHERE x.Div = t.Div AND x.Season = t.Season AND x.Team = t.Team AND x.match_date <= d.match_date) AS GoalsAgainst,
         (SELECT coalesce(sum(dpts), 0) FROM daily x WHERE x.Div = t.Div AND x.Season = t.Season AND x.Team = t.Team AND x.match_date <= d.match_date) AS Points
  FROM teams t JOIN dates d ON t.Div = d.Div AND t.Season = d.Season
)
SELECT Div, Season, match_date, Team, CAST(played AS BIGINT) AS played, CAST(Goals AS BIGINT) AS Goals,
       CAST(GoalsAgainst AS BIGINT) AS GoalsAgainst, CAST(Points AS BIGINT) AS Points,
       CAST(Goals - GoalsAgainst AS BIGINT) AS GoalDifference,
       CAST(row_number() OVER (PARTITION BY Div, Season, match_date
            ORDER BY Points DESC, Goals - GoalsAgainst DESC, Team) AS BIGINT) AS Place
FROM cum
"""

TEAM_FORM_LAST5_SQL = f"""
WITH {_LATEST_SQL}, dated AS (
  SELECT *, try_strptime(Date, '%d/%m/%Y')::DATE AS match_date FROM latest
  WHERE try_strptime(Date, '%d/%m/%Y') IS NOT NULL AND hg IS NOT NULL AND ag IS NOT NULL
), sides AS (
  SELECT Div, Season, match_date, Time, match_id, home AS Team, hg AS gf, ag AS ga FROM dated
  UNION ALL SELECT Div, Season, match_date, Time, match_id, away, ag, hg FROM dated
), ranked AS (
  SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf < ga THEN 'L' ELSE 'D' END AS letter,
         row_number() OVER (PARTITION BY Div, Season, Team ORDER BY match_date DESC, Time DESC, match_id DESC) AS k
  FROM sides
)
SELECT Div, Season, Team, string_agg(letter, '' ORDER BY k) AS form,
       CAST(sum(CASE letter WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS INTEGER) AS form_points,
       CAST(count(*) AS INTEGER) AS n
FROM ranked WHERE k <= 5 GROUP BY Div, Season, Team
"""

HOME_AWAY_TABLE_SQL = f"""
WITH {_LATEST_SQL}, s AS (
  SELECT Div, Season, home AS Team, 'home' AS venue, hg AS gf, ag AS ga FROM latest
  UNION ALL SELECT Div, Season, away, 'away', ag, hg FROM latest
)
SELECT Div, Season, Team, venue,
       CAST(count(*) FILTER (WHERE gf IS NOT NULL AND ga IS NOT NULL) AS BIGINT) AS played,
       CAST(count(*) FILTER (WHERE gf > ga) AS BIGINT) AS won,
       CAST(count(*) FILTER (WHERE gf = ga) AS BIGINT) AS drawn,
       CAST(count(*) FILTER (WHERE gf < ga) AS BIGINT) AS lost,
       CAST(sum(coalesce(gf, 0)) AS BIGINT) AS goals_for, CAST(sum(coalesce(ga, 0)) AS BIGINT) AS goals_against,
       CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf < ga THEN 0 ELSE 1 END) AS BIGINT) AS points
FROM s GROUP BY ALL
"""
