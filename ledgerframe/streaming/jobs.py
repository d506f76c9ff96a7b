"""Structured Streaming jobs over folders where table files arrive.

Every job reads files with an explicit schema (no inference) and keeps its progress
in a checkpoint folder (file-source log, offsets, state). Output is only ever added:
either through the exactly-once file sink, or from ``foreachBatch`` as a new attempt
folder per micro-batch plus a commit record, so a micro-batch replayed after a stop
neither loses nor repeats rows, and nothing earlier is overwritten or deleted.

Nothing is dropped for lateness: the feed may deliver reports days late or out of
order, so these jobs keep state without watermarks. Deduplication state is keyed by
row key and grows with the number of distinct keys; on large clusters use the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerframe.functions.columns import points_for
from ledgerframe.operators.relational import persisted, rank_within
from ledgerframe.plans.customers import KEY, customer_regions, with_usage
from ledgerframe.plans.league import GROUP, MATCH_FEED_SCHEMA, place_order, typed_matches
from ledgerframe.plans.models import churn_model, features_present, score_incentives
from ledgerframe.plans.usage import MEASURES, USAGE_SCHEMA
from ledgerframe.session import ensure_checkpoint_dir, fresh_path
from ledgerframe.sources.files import read_table, table_path
from ledgerframe.sources.versions import append_attempt, commit_attempt, new_id, read_committed


def stream_files(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Parquet files arriving in ``folder`` (names matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_source(spark: SparkSession, source_dir: str, table: str) -> tuple[str, str, bool]:
    """Where a named table's files are, as (folder, file pattern, recursive) for :func:`stream_files`.

    A table stored as one Parquet file is streamed from its folder with its file name
    as the pattern; a table stored as a folder of part files is streamed from that
    folder, recursively.
    """
    path = table_path(source_dir, table)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return source_dir, name, False
    return path, "*.parquet", True


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


# What the stream remembers of each match: its latest report, with missing goals as 0.
MATCH_FIELDS = ("reported long, Div string, Season string, home string, away string, hg long, ag long, "
                "home_points long, away_points long")
MATCH_COLUMNS = [field.split(" ")[0] for field in MATCH_FIELDS.split(", ")]
TOTALS = ["matches", "Goals", "GoalsAgainst", "Points"]
# Matches share a state entry with others of the same hash: a call to Python and an entry cost far more
# than a report. A restarted stream needs the same number.
STATE_GROUPS = 4096


def _replace_reports(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Takes in new reports; gives each match's latest with sign 1 and the one that it replaces with -1."""
    latest = json.loads(state.get[0]) if state.exists else {}
    replaced = {}
    for batch in batches:
        for match, *report in batch[["match", *MATCH_COLUMNS]].itertuples(index=False, name=None):
            known = latest.get(match)
            if known is None or report[0] > known[0]:
                replaced.setdefault(match, known)
                latest[match] = report
    if replaced:
        state.update((json.dumps(latest),))
        signed = [(1, *latest[match]) for match in replaced] + [(-1, *old) for old in replaced.values() if old]
        yield pd.DataFrame(signed, columns=["sign", *MATCH_COLUMNS])


def _team_changes(signed: DataFrame) -> DataFrame:
    """What signed reports add to or take from each team's totals; teams without a change are left out."""
    sides = F.array(*(F.struct(F.col(team).alias("Team"), F.lit(1).alias("matches"), F.col(scored).alias("Goals"),
                               F.col(conceded).alias("GoalsAgainst"), F.col(f"{team}_points").alias("Points"))
                      for team, scored, conceded in (("home", "hg", "ag"), ("away", "ag", "hg"))))
    changes = signed.select("sign", *GROUP, F.inline(sides)).groupBy(*GROUP, "Team").agg(
        *(F.sum(F.col("sign") * F.col(c)).cast("long").alias(c) for c in TOTALS))
    return changes.where(" OR ".join(f"{c} <> 0" for c in TOTALS))


def start_standings_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                           pattern: str = "*.parquet", available_now: bool = True,
                           max_files_per_trigger: int | None = None, recursive: bool = False) -> StreamingQuery:
    """Keeps league standings current while match reports arrive.

    The stream's state holds the latest report of each match, however late it arrives. A
    micro-batch appends only the changes in the totals of the teams whose matches it touched, and
    reads and writes only the state entries that hold these matches. :func:`read_standings` adds
    the changes up. A replayed micro-batch starts from the same state and gives the same changes,
    of which one attempt counts.
    """
    reports = typed_matches(stream_files(spark, folder, MATCH_FEED_SCHEMA, pattern, max_files_per_trigger, recursive))
    goals = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("hg", "ag")}
    matches = reports.select(
        F.coalesce(F.col("match_id").cast("string"), F.lit("")).alias("match"),
        F.unix_micros("reported_at").alias("reported"), *GROUP, "home", "away",
        *(value.alias(c) for c, value in goals.items()), points_for("hg", "ag").cast("long").alias("home_points"),
        points_for("ag", "hg").cast("long").alias("away_points"))
    grouped = matches.withColumn("state_group", F.pmod(F.xxhash64("match"), F.lit(STATE_GROUPS)))
    signed = grouped.groupBy("state_group").applyInPandasWithState(
        _replace_reports, f"sign long, {MATCH_FIELDS}", "latest string", "update", GroupStateTimeout.NoTimeout)

    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = new_id()
        with persisted(_team_changes(batch)) as changes:
            changed = changes.count()
            if changed:
                append_attempt(changes.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{output}/changes",
                               "batch_id", attempt, one_batch=True)
                commit_attempt(spark, f"{output}/_commits", attempt, {batch_id: changed})

    writer = signed.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_standings(spark: SparkSession, output: str) -> DataFrame:
    """The standings that :func:`start_standings_stream` keeps: all committed changes added up and ranked."""
    schema = StructType.fromDDL("Div string, Season string, Team string, matches long, Goals long, "
                                "GoalsAgainst long, Points long, batch_id long, attempt string")
    changes = read_committed(spark, f"{output}/changes", f"{output}/_commits", "batch_id", schema)
    # A correction may have taken a team's only match away.
    totals = (changes.groupBy(*GROUP, "Team").agg(*(F.sum(c).alias(c) for c in TOTALS)).where("matches > 0")
              .withColumn("GoalDifference", F.col("Goals") - F.col("GoalsAgainst")))
    return rank_within(totals, list(GROUP), place_order(), "Place").select(
        *GROUP, "Team", "Goals", "GoalsAgainst", "Points", "GoalDifference", "Place")


def standings_stream(spark: SparkSession, source_dir: str, output_path: str | None = None,
                     checkpoint_path: str | None = None) -> DataFrame:
    """Streams the match feed of ``source_dir`` into current standings and returns them."""
    output = output_path or fresh_path(spark, "standings_stream")
    checkpoint = checkpoint_path or f"{output}/_checkpoint"
    folder, pattern, recursive = table_source(spark, source_dir, "match_results")
    _finish(start_standings_stream(spark, folder, output, checkpoint, pattern=pattern, recursive=recursive), True)
    return read_standings(spark, output)


def start_dedup_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                       pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                       recursive: bool = False) -> StreamingQuery:
    """Appends each distinct report (match_id, reported_at) once to a clean Parquet table.

    The file sink commits each batch exactly once through its metadata log, and the
    dedup state in the checkpoint remembers every report already written.
    """
    reports = stream_files(spark, folder, MATCH_FEED_SCHEMA, pattern, max_files_per_trigger, recursive)
    distinct = reports.dropDuplicates(["match_id", "reported_at"])
    return (distinct.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))


def match_feed_dedup_stream(spark: SparkSession, source_dir: str, output_path: str | None = None,
                            checkpoint_path: str | None = None) -> DataFrame:
    """Streams the match feed into a table without repeated reports and returns it."""
    output = output_path or fresh_path(spark, "match_feed_dedup")
    checkpoint = checkpoint_path or f"{output}_checkpoint"
    folder, pattern, recursive = table_source(spark, source_dir, "match_results")
    _finish(start_dedup_stream(spark, folder, output, checkpoint, pattern=pattern, recursive=recursive), True)
    return spark.read.schema(MATCH_FEED_SCHEMA).parquet(output)


HOURLY_SCHEMA = StructType([StructField("window_start", TimestampType()), StructField("Season", StringType()),
                            StructField("reports", LongType()), StructField("batch_id", LongType()),
                            StructField("attempt", StringType())])


def start_reports_per_hour_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                                  pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                                  recursive: bool = False) -> StreamingQuery:
    """Counts reports per season in tumbling UTC hours of arrival time.

    A stateful streaming aggregation in update mode: each batch emits the running
    totals of the windows it changed, appended as a committed attempt of its batch
    id; the current table is the latest committed total per window (see
    :func:`read_hourly_counts`). No watermark, so late reports still count.
    """
    reports = stream_files(spark, folder, MATCH_FEED_SCHEMA, pattern, max_files_per_trigger, recursive)
    counts = reports.groupBy(F.window("reported_at", "1 hour"), "Season").agg(F.count("*").alias("reports"))

    def save(batch: DataFrame, batch_id: int) -> None:
        attempt = new_id()
        rows = batch.select(F.col("window.start").alias("window_start"), "Season", "reports",
                            F.lit(batch_id).cast("long").alias("batch_id"))
        append_attempt(rows, f"{output}/counts", "batch_id", attempt)
        commit_attempt(spark, f"{output}/_commits", attempt, {batch_id: 0})

    return (counts.writeStream.outputMode("update").foreachBatch(save)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current hourly counts: the most recent committed running total of every (hour, season)."""
    updates = read_committed(spark, f"{output}/counts", f"{output}/_commits", "batch_id", HOURLY_SCHEMA,
                             keep_batch=True)
    return updates.groupBy("window_start", "Season").agg(F.max_by("reports", "batch_id").alias("reports"))


def reports_per_hour_stream(spark: SparkSession, source_dir: str, output_path: str | None = None,
                            checkpoint_path: str | None = None) -> DataFrame:
    """Streams the match feed into hourly report counts per season and returns them."""
    output = output_path or fresh_path(spark, "reports_per_hour")
    checkpoint = checkpoint_path or f"{output}_checkpoint"
    folder, pattern, recursive = table_source(spark, source_dir, "match_results")
    _finish(start_reports_per_hour_stream(spark, folder, output, checkpoint, pattern=pattern, recursive=recursive),
            True)
    return read_hourly_counts(spark, output)


def start_usage_ingest(spark: SparkSession, folder: str, output: str, checkpoint: str, pattern: str = "*.parquet",
                       max_files_per_trigger: int | None = None, recursive: bool = False) -> StreamingQuery:
    """Ingests usage files: distinct rows with all measures present go to ``<output>/clean``,
    rows with a null or NaN measure to ``<output>/quarantine``, each once.

    Rows with equal ``customer_id`` are identical, so the dedup state is keyed by id.
    Each batch appends both tables as one committed attempt (see :func:`read_usage_tables`).
    """
    usage = stream_files(spark, folder, USAGE_SCHEMA, pattern, max_files_per_trigger, recursive)
    distinct = usage.dropDuplicates(["customer_id"])
    present = F.lit(True)
    for m in MEASURES:
        present = present & F.col(m).isNotNull() & ~F.isnan(m)

    def route(batch: DataFrame, batch_id: int) -> None:
        attempt = new_id()
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            append_attempt(tagged.where(present), f"{output}/clean", "batch_id", attempt, one_batch=True)
            append_attempt(tagged.where(~present), f"{output}/quarantine", "batch_id", attempt, one_batch=True)
            commit_attempt(spark, f"{output}/_commits", attempt, {batch_id: tagged.count()})
        finally:
            tagged.unpersist()

    return (distinct.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def usage_stream_ingest(spark: SparkSession, source_dir: str, output_path: str | None = None,
                        checkpoint_path: str | None = None) -> DataFrame:
    """Streams the usage table's files into clean and quarantine tables; returns the clean table."""
    output = output_path or fresh_path(spark, "usage_ingest")
    checkpoint = checkpoint_path or f"{output}/_checkpoint"
    folder, pattern, recursive = table_source(spark, source_dir, "customer_usage")
    _finish(start_usage_ingest(spark, folder, output, checkpoint, pattern=pattern, recursive=recursive), True)
    return read_usage_tables(spark, output)[0]


def read_usage_tables(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """The clean and quarantine tables of :func:`start_usage_ingest` (committed attempts only)."""
    schema = StructType(USAGE_SCHEMA.fields + [StructField("batch_id", LongType()), StructField("attempt", StringType())])
    return tuple(read_committed(spark, f"{output}/{name}", f"{output}/_commits", "batch_id", schema)
                 for name in ("clean", "quarantine"))


def start_incentives_stream(spark: SparkSession, folder: str, master_df: DataFrame, demographics_df: DataFrame,
                            model: PipelineModel, output: str, checkpoint: str, pattern: str = "*.parquet",
                            max_files_per_trigger: int | None = None, recursive: bool = False) -> StreamingQuery:
    """Scores customers as their usage rows arrive and appends ``customer_id, proba, incentive``.

    Usage is the stream. Master and postal areas are joined once, before it starts, and
    stored spread by customer as the stream's rows are. A customer's repeated usage rows are
    dropped by the dedup state, so each customer is scored once. The model is loaded
    by the caller, once, before the query starts.
    """
    usage = stream_files(spark, folder, USAGE_SCHEMA, pattern, max_files_per_trigger, recursive)
    ensure_checkpoint_dir(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    customers = customer_regions(master_df, demographics_df).repartition(tasks, KEY).checkpoint()
    features = with_usage(customers, usage).where(features_present())
    scored = score_incentives(model, features)
    return (scored.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))


def incentives_stream(spark: SparkSession, source_dir: str, model_path: str | None = None,
                      output_path: str | None = None, checkpoint_path: str | None = None) -> DataFrame:
    """Streams the usage table through the saved churn model; returns the incentive rows."""
    model = churn_model(spark, source_dir, model_path)
    output = output_path or fresh_path(spark, "incentives_stream")
    checkpoint = checkpoint_path or f"{output}_checkpoint"
    folder, pattern, recursive = table_source(spark, source_dir, "customer_usage")
    query = start_incentives_stream(spark, folder, read_table(spark, source_dir, "customer_master"),
                                    read_table(spark, source_dir, "demographics"), model, output, checkpoint,
                                    pattern=pattern, recursive=recursive)
    _finish(query, True)
    return spark.read.parquet(output)


# Expected-result SQL (DuckDB dialect): what each stream's output equals once all input has arrived.
MATCH_FEED_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM match_results"

REPORTS_PER_HOUR_STREAM_SQL = """
SELECT date_trunc('hour', reported_at) AS window_start, Season, CAST(count(*) AS BIGINT) AS reports
FROM match_results GROUP BY ALL
"""

USAGE_STREAM_INGEST_SQL = """
SELECT DISTINCT * FROM customer_usage
WHERE n1 IS NOT NULL AND n2 IS NOT NULL AND n3 IS NOT NULL AND NOT isnan(n1) AND NOT isnan(n2) AND NOT isnan(n3)
"""
