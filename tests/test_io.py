"""Sources and sinks: CSV round trips with awkward text, typed reads, file layout, JDBC, batch uploads."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from ledgerframe.plans import prep, usage
from ledgerframe.sources import files
from ledgerframe.sources.versions import current_version, read_committed

# Made-up text values for the round trip: spaces, quotes, commas, line breaks, accents, empty text.
AWKWARD = [
    ("D1", " Lead Space", "Trail Space ", "O'Neil's XI", "3"),
    ("D1", 'Quote "Q" FC', "Comma, United", "Ærø Bøldklub", "NA"),
    ("D1", "Line\nBreak", "", None, None),
]


def test_csv_strings_round_trip_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "Div string, HomeTeam string, AwayTeam string, Note string, FTHG string")
    path = f"{scratch}/awkward_{uuid.uuid4().hex}"
    (df.write.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                      nullValue="", emptyValue='""', escape='"').csv(path))
    back = files.read_csv_strings(spark, path)
    assert back.columns == df.columns
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_typed_keeps_leading_zeros_and_long_ids(spark, scratch):
    rows = [(9_223_372_036_854_775_000, "0139", 1), (5, "139", None), (7, None, 0)]
    df = spark.createDataFrame(rows, "customer_id long, postal_code string, target int")
    path = f"{scratch}/typed_{uuid.uuid4().hex}"
    df.write.options(header="true").csv(path)
    back = files.read_csv_typed(spark, path, overrides={"postal_code": "string"})
    assert dict(back.dtypes) == {"customer_id": "bigint", "postal_code": "string", "target": "int"}
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_compact_write_bounds_file_count(spark, sf_small, scratch):
    for n in (1, 3):
        path = f"{scratch}/compact_{n}"
        out = usage.write_parquet_compact(spark, sf_small, files=n, output_path=path)
        folder = current_version(spark, path).replace("file:", "")
        data_files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert 1 <= len(data_files) <= n
        assert_same(out, sf_small, usage.WRITE_PARQUET_COMPACT_SQL)
    first = current_version(spark, f"{scratch}/compact_1")
    with pytest.raises(Exception):
        usage.write_parquet_compact(spark, sf_small, files=1, output_path=f"{scratch}/compact_1")
    again = usage.write_parquet_compact(spark, sf_small, files=2, output_path=f"{scratch}/compact_1", replace=True)
    second = current_version(spark, f"{scratch}/compact_1")
    assert second != first and os.path.isdir(first) and again.count() == out.count()


def test_versions_never_remove_earlier_ones(spark, scratch):
    path = f"{scratch}/versioned"
    v1 = files.publish_parquet(spark, spark.range(3), path)
    with pytest.raises(FileExistsError):
        files.publish_parquet(spark, spark.range(5), path)
    v2 = files.publish_parquet(spark, spark.range(5), path, replace=True)
    assert files.read_current(spark, path).count() == 5
    assert spark.read.parquet(v1).count() == 3 and v1 != v2


def test_multi_path_read_is_the_union(spark, sf_small, scratch):
    base = f"{scratch}/multi"
    table = spark.read.parquet(files.table_path(sf_small, "customer_usage"))
    table.where("customer_id % 2 = 0").write.parquet(f"{base}/a")
    table.where("customer_id % 2 <> 0 OR customer_id IS NULL").write.parquet(f"{base}/b")
    both = usage.read_parquet_multi(spark, sf_small, paths=[f"{base}/a", f"{base}/b"])
    assert_same(both, sf_small, usage.READ_PARQUET_MULTI_SQL)
    one = files.read_parquet_multi(spark, f"{base}/a")
    assert one.count() == files.read_parquet_multi(spark, [f"{base}/a"]).count()


def test_partitioned_write_prunes_on_read(spark, sf_small, scratch):
    out = prep.parquet_transform_job(spark, sf_small, output_path=f"{scratch}/by_season")
    assert_same(out, sf_small, prep.PARQUET_TRANSFORM_JOB_SQL)
    seasons = [d for d in os.listdir(f"{scratch}/by_season") if d.startswith("Season=")]
    assert len(seasons) == out.select("Season").distinct().count()
    pruned = spark.read.parquet(f"{scratch}/by_season").where(F.col("Season") == "2021/22")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Season" in plan


def test_run_snapshots_never_overwrite(spark, scratch):
    df = spark.range(3)
    base = f"{scratch}/snapshots"
    p1 = files.write_run_snapshot(df, base, run="fixed")
    with pytest.raises(Exception):
        files.write_run_snapshot(df, base, run="fixed")
    p2 = files.write_run_snapshot(df, base)
    assert p1 != p2 and os.path.basename(p2).startswith("run_")


def test_csv_to_parquet_converts_types(spark, scratch):
    from ledgerframe.plans.league import MATCH_FEED_SCHEMA
    from pyspark.sql.types import StringType, StructField, StructType

    text_schema = StructType([StructField(f.name, StringType()) for f in MATCH_FEED_SCHEMA.fields])
    rows = [("1", "D1", "2023/24", "01/01/2024", "15:30", "A", "B", " 2", "x", "2024-01-01 18:00:00")]
    src = f"{scratch}/feed_csv_{uuid.uuid4().hex}"
    spark.createDataFrame(rows, text_schema).write.options(header="true").csv(src)
    out = f"{scratch}/feed_parquet_{uuid.uuid4().hex}"
    files.csv_to_parquet(spark, src, out, text_schema, casts={"match_id": "bigint", "FTHG": "int", "FTAG": "int"},
                         renames={"Div": "Division"})
    back = spark.read.parquet(out).first()
    assert back.match_id == 1 and back.FTHG == 2 and back.FTAG is None and back.Division == "D1"


def test_jdbc_slices_do_not_change_rows(spark, sf_small):
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    demo = spark.read.parquet(files.table_path(sf_small, "demographics"))
    demo.write.jdbc(url, "areas")
    one = files.read_jdbc_table(spark, url, "areas", '"postal_code"', partitions=1)
    seven = files.read_jdbc_table(spark, url, "areas", '"postal_code"', partitions=7)
    assert seven.rdd.getNumPartitions() == 7
    assert sorted(one.collect(), key=str) == sorted(seven.collect(), key=str) == sorted(demo.collect(), key=str)


def test_batch_upload_takes_every_delivery(spark, odd_dir, scratch):
    target = f"{scratch}/two_deliveries"
    wide = spark.read.parquet(f"{odd_dir}/customer_wide.parquet")
    half = F.crc32(F.col("customer_id").cast("string")) % 2 == 0
    for part in (wide.where(half), wide.where(~half)):
        prep.upload_in_batches(spark, part, target, batch_rows=500)
    for name in prep.UPLOAD_TABLES:
        assert prep.read_uploaded(spark, target, name).count() == wide.count()


def test_batch_upload_of_a_computed_table_is_whole(spark, scratch):
    # Adaptive execution chooses the partitions of an aggregate anew in each run.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    rows = spark.range(0, 120_000, 1, 8).groupBy((F.col("id") % 60_000).alias("customer_id")).agg(
        F.lit("0001").alias("postal_code"), F.lit(0).alias("target"), F.avg("id").alias("n1"), F.rand().alias("n2"),
        F.lit(0.0).alias("n3"))
    prep.upload_in_batches(spark, rows, f"{scratch}/computed", batch_rows=20_000)
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    for name in prep.UPLOAD_TABLES:
        ids = prep.read_uploaded(spark, f"{scratch}/computed", name).select("customer_id")
        assert ids.count() == ids.distinct().count() == 60_000


def test_large_partition_value_is_split(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    rows = spark.range(0, 400_000, 1, 8).withColumn("day", F.lit("monday")).withColumn("r", F.rand(1))
    path = files.write_parquet_partitioned(rows, f"{scratch}/one_hot_day", ["day"])
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(spark.read.parquet(path).inputFiles()) > 3


def test_own_csv_keeps_text(spark, scratch):
    rows = [(" bay ", 1.5), ("", None), (None, 2.0), ('a "b", c', 3.0), ("two\nlines", 4.0), ("tab\t", 5.0)]
    df = spark.createDataFrame(rows, "place string, value double")
    path = files.write_csv(df, f"{scratch}/own_csv")
    assert sorted(map(str, files.read_csv(spark, path, df.schema).collect())) == sorted(map(str, df.collect()))
    out = files.csv_to_parquet(spark, path, f"{scratch}/own_parquet", df.schema)
    assert sorted(map(str, spark.read.parquet(out).collect())) == sorted(map(str, df.collect()))


def test_batch_upload_resumes_without_repeats(spark, odd_dir, scratch):
    target = f"{scratch}/upload"
    wide = spark.read.parquet(files.table_path(odd_dir, "customer_wide"))
    # The first run stops after two batches; the next one resumes; a third finds nothing to do.
    prep.upload_in_batches(spark, wide, target, batch_rows=500, max_batches=2, delivery="monday")
    assert prep.read_uploaded(spark, target, "master").count() == 1000
    prep.upload_in_batches(spark, wide, target, batch_rows=500, delivery="monday")
    prep.upload_in_batches(spark, wide, target, batch_rows=500, delivery="monday")
    master = prep.read_uploaded(spark, target, "master")
    unlabelled = prep.read_uploaded(spark, target, "master_unlabelled")
    usage_table = prep.read_uploaded(spark, target, "usage")
    assert master.count() == unlabelled.count() == usage_table.count() == wide.count()
    assert sorted(master.collect(), key=str) == sorted(wide.select("customer_id", "postal_code", "target").collect(),
                                                        key=str)
    per_batch = read_committed(spark, f"{target}/master", f"{target}/_commits", "batch", keep_batch=True)
    sizes = [r["count"] for r in per_batch.groupBy("batch").count().collect()]
    assert len(sizes) == -(-wide.count() // 500) and max(sizes) <= 500
