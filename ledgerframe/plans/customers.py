"""Customer table jobs: cleaning, joining, validation, profiling and sampling.

Inputs are ``customer_master`` (id, postal code, churn label), ``customer_usage``
(three usage measures per id) and ``demographics`` (postal code to region). Ids may
repeat as identical copies, postal codes may have lost leading zeros, and one postal
code holds a large share of all customers.

Scale notes: master and usage are deduplicated by ``customer_id`` with a hash
aggregate, which leaves both hash-partitioned by the id, so their join needs no
further shuffle. The postal-area table is broadcast after a size check, so the hot
postal code never concentrates in one task; above the limit the join falls back to a
shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.columns import hash_uniform, normalize_postal_code, one_hot_fixed, row_content_key
from ledgerframe.operators import profile
from ledgerframe.operators.relational import top_n_per_group, union_aligned
from ledgerframe.session import broadcast_if_small, fresh_path
from ledgerframe.plans.upsert import merge_delivery
from ledgerframe.sources.files import read_table, write_parquet

FEATURES = ["n1", "n2", "n3", "n4_1", "n4_2", "n4_3"]
KEY = "customer_id"


def master(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer_master")


def usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer_usage")


def demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "demographics")


def distinct_by_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are identical copies."""
    return df.dropDuplicates([key])


def customer_regions(master_df: DataFrame, demographics_df: DataFrame) -> DataFrame:
    """One row per customer with a known postal area, the region encoded as three 0/1 columns."""
    m = distinct_by_key(master_df).withColumn("postal_code", normalize_postal_code("postal_code"))
    areas = broadcast_if_small(demographics_df.dropDuplicates(["postal_code"]).select("postal_code", "region"))
    return m.join(areas, "postal_code").withColumns(one_hot_fixed("region"))


def with_usage(customers: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Feature rows: :func:`customer_regions` rows joined with their usage measures, each once."""
    u = distinct_by_key(usage_df).select(KEY, "n1", "n2", "n3")
    return customers.join(u, KEY).select(KEY, "postal_code", "target", "n1", "n2", "n3", "region",
                                         "n4_1", "n4_2", "n4_3")


def build_customer_features(master_df: DataFrame, usage_df: DataFrame, demographics_df: DataFrame) -> DataFrame:
    """Joins master, usage and postal areas and encodes the region as three 0/1 columns.

    Repeated rows count once, postal codes are normalized before the lookup, and the
    joins are inner: customers without usage or without a known postal area drop out.
    """
    return with_usage(customer_regions(master_df, demographics_df), usage_df)


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer feature rows: master ⋈ usage ⋈ postal areas, region one-hot encoded."""
    return build_customer_features(master(spark, source_dir), usage(spark, source_dir),
                                   demographics(spark, source_dir))


def join_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master ⋈ usage on ``customer_id`` as delivered (repeats multiply, unmatched drop)."""
    return master(spark, source_dir).join(usage(spark, source_dir), KEY).select(
        KEY, "postal_code", "target", "n1", "n2", "n3")


def join_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each master row's region by exact postal code; the lookup side is broadcast after a size check."""
    areas = broadcast_if_small(demographics(spark, source_dir))
    return master(spark, source_dir).join(areas, "postal_code").select("postal_code", KEY, "target", "region")


def normalize_postal_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master rows with postal codes as zero-padded four-character text."""
    return master(spark, source_dir).withColumn("postal_code", normalize_postal_code("postal_code"))


def one_hot_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """The postal-area table with three fixed region indicator columns."""
    return demographics(spark, source_dir).withColumns(one_hot_fixed("region")).select(
        "postal_code", "region", "n4_1", "n4_2", "n4_3")


def region_churn_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per stored region value among labelled, joinable customers."""
    rows = customer_features(spark, source_dir).where(F.col("target").isNotNull())
    return rows.groupBy("region").agg(
        F.count("*").alias("customers"), F.count_if(F.col("target") == 1).alias("churned")
    ).withColumn("churn_rate", F.col("churned") / F.col("customers"))


def postal_churn_top(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` postal areas with the most churned customers."""
    m = distinct_by_key(master(spark, source_dir)).withColumn("postal_code", normalize_postal_code("postal_code"))
    per_code = m.where(F.col("postal_code").isNotNull()).groupBy("postal_code").agg(
        F.count("*").alias("customers"), F.count_if(F.col("target") == 1).alias("churned"))
    top = top_n_per_group(per_code, [], [F.col("churned").desc(), F.col("postal_code").asc()], n, "rank")
    return top.select("rank", "postal_code", "customers", "churned",
                      (F.col("churned") / F.col("customers")).alias("churn_rate"))


def customers_without_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct master customers with no usage row (they drop out of scoring)."""
    u = usage(spark, source_dir).select(KEY)
    return distinct_by_key(master(spark, source_dir)).join(u, KEY, "left_anti")


def orphan_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct usage rows whose customer is missing from the master table."""
    m = master(spark, source_dir).select(KEY)
    return distinct_by_key(usage(spark, source_dir)).join(m, KEY, "left_anti")


def validate_master(master_df: DataFrame, demographics_df: DataFrame) -> DataFrame:
    """Distinct master rows with normalized code, ``reason`` (first failing check) and ``valid``."""
    m = distinct_by_key(master_df).withColumn("postal_code", normalize_postal_code("postal_code"))
    known = broadcast_if_small(demographics_df.select(F.col("postal_code").alias("_known")).distinct())
    checked = m.join(known, m["postal_code"] == known["_known"], "left")
    reason = (F.when(F.col("postal_code").isNull(), "null_code")
              .when(F.length("postal_code") > 4, "long_code")
              .when(F.col("_known").isNull(), "unknown_code")
              .when(F.col("target").isNull(), "null_label"))
    return checked.withColumn("reason", reason).drop("_known").withColumn("valid", F.col("reason").isNull())


def customer_master_validation(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Routes distinct master rows to a clean table or, with a reason, to a quarantine.

    One write partitioned by route: ``<output>/route=clean`` and ``<output>/route=quarantine``.
    """
    checked = validate_master(master(spark, source_dir), demographics(spark, source_dir))
    routed = checked.withColumn("route", F.when(F.col("valid"), "clean").otherwise("quarantine")).drop("valid")
    base = output_path or fresh_path(spark, "customer_master_validation")
    write_parquet(routed, base, partition_by=["route"])
    written = spark.read.parquet(base)
    return written.select(KEY, "postal_code", F.col("reason").isNull().alias("valid"), "reason")


def customer_master_upsert(spark: SparkSession, source_dir: str, target_path: str | None = None,
                           delivery: str | None = None) -> DataFrame:
    """Merges a delivery of master rows into a current master keyed by ``customer_id``."""
    target = target_path or fresh_path(spark, "customer_master_upsert")
    return merge_delivery(spark, master(spark, source_dir), target, KEY, delivery=delivery)


def approx_distinct_customers(spark: SparkSession, source_dir: str, lg_size: int = 14) -> DataFrame:
    """Approximate distinct customers per normalized postal code (null codes grouped).

    HyperLogLog sketches stay small for small groups and are all but exact there. They merge
    before the shuffle, so the hot postal code costs no more than any other group.
    """
    m = master(spark, source_dir).withColumn("postal_code", normalize_postal_code("postal_code"))
    return m.groupBy("postal_code").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(KEY, lg_size)), F.lit(0)).alias("customers"))


def sample_customers(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible sample of distinct master customers, decided by seed and id alone.

    The keep decision depends only on the id, so the filter runs before deduplication
    and only the sample is shuffled.
    """
    m = master(spark, source_dir)
    return distinct_by_key(m.where(hash_uniform(seed, F.col(KEY)) < fraction))


def union_master_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master rows stacked with the master part of the wide table, with their source."""
    m = master(spark, source_dir).select(KEY, "postal_code", "target").withColumn("source", F.lit("master"))
    w = (read_table(spark, source_dir, "customer_wide").select("target", "postal_code", KEY)
         .withColumn("source", F.lit("wide")))
    return union_aligned([m, w])


def table_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null, NaN, distinct and repeated-row counts per column of the three customer tables."""
    return union_aligned([profile.table_quality(read_table(spark, source_dir, t), t)
                          for t in ("customer_master", "customer_usage", "demographics")])


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric-value count, mean and sample deviation of every column of the wide table."""
    return profile.column_profile(read_table(spark, source_dir, "customer_wide"))


def column_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and sample deviation of every column of the wide table, one row per statistic."""
    return profile.column_statistics(read_table(spark, source_dir, "customer_wide"))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlations between the churn features and the label (49 ordered pairs)."""
    return profile.correlation_matrix(read_table(spark, source_dir, "customer_wide"), FEATURES + ["target"])


CONTENT_COLUMNS = ["postal_code", "n1", "n2", "n3", "n4"]


def with_surrogate_keys(df: DataFrame, cols=CONTENT_COLUMNS, name: str = "row_key",
                        check_collisions: bool = True) -> DataFrame:
    """Adds a non-negative 63-bit key derived from the values of ``cols``.

    Equal contents get equal keys on any run or machine. With ``check_collisions``,
    one aggregation keyed by the new key verifies that no two distinct contents share
    a key, and raises if they do.
    """
    keyed = df.withColumn(name, row_content_key(cols))
    if check_collisions:
        clashes = (keyed.groupBy(name).agg(F.count_distinct(F.struct(*cols)).alias("_contents"))
                   .where(F.col("_contents") > 1).limit(1).count())
        if clashes:
            raise ValueError(f"surrogate key collision among distinct contents of {list(cols)}")
    return keyed


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every wide-table row keyed by a 63-bit integer derived from its content."""
    return with_surrogate_keys(read_table(spark, source_dir, "customer_wide"))


# Expected-result SQL (DuckDB dialect) for the jobs above.
_WIDE_NUMBERS_SQL = ", ".join(
    [f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
     f"THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}" for c in ("postal_code", "n4")]
    + [f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS {c}"
       for c in ("customer_id", "n1", "n2", "n3", "n4_1", "n4_2", "n4_3", "target")])
_WIDE_COLUMNS = ("customer_id", "postal_code", "n1", "n2", "n3", "n4", "n4_1", "n4_2", "n4_3", "target")
COLUMN_MEANS_SQL = f"WITH v AS (SELECT {_WIDE_NUMBERS_SQL} FROM customer_wide) " + " UNION ALL ".join(
    f"SELECT '{name}' AS statistic, " + ", ".join(f"{fn}({c}) AS {c}" for c in _WIDE_COLUMNS) + " FROM v"
    for name, fn in (("mean", "avg"), ("stddev", "stddev_samp")))

_NORM_SQL = ("CASE WHEN length(trim(postal_code)) < 4 THEN lpad(trim(postal_code), 4, '0') "
             "ELSE trim(postal_code) END")

CUSTOMER_FEATURES_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, {_NORM_SQL} AS postal_code, target FROM customer_master),
u AS (SELECT DISTINCT customer_id, n1, n2, n3 FROM customer_usage)
SELECT m.customer_id, m.postal_code, m.target, u.n1, u.n2, u.n3, d.region,
       CASE WHEN d.region = 'City' THEN 1 ELSE 0 END AS n4_1,
       CASE WHEN d.region = 'Country' THEN 1 ELSE 0 END AS n4_2,
       CASE WHEN d.region = 'Intermediate Area' THEN 1 ELSE 0 END AS n4_3
FROM m JOIN u ON m.customer_id = u.customer_id JOIN demographics d ON m.postal_code = d.postal_code
"""

JOIN_USAGE_SQL = """
SELECT m.customer_id, m.postal_code, m.target, u.n1, u.n2, u.n3
FROM customer_master m JOIN customer_usage u ON m.customer_id = u.customer_id
"""

JOIN_LOOKUP_SQL = """
SELECT m.postal_code, m.customer_id, m.target, d.region
FROM customer_master m JOIN demographics d ON m.postal_code = d.postal_code
"""

NORMALIZE_POSTAL_CODES_SQL = f"SELECT customer_id, {_NORM_SQL} AS postal_code, target FROM customer_master"

ONE_HOT_REGION_SQL = """
SELECT postal_code, region, CASE WHEN region = 'City' THEN 1 ELSE 0 END AS n4_1,
       CASE WHEN region = 'Country' THEN 1 ELSE 0 END AS n4_2,
       CASE WHEN region = 'Intermediate Area' THEN 1 ELSE 0 END AS n4_3
FROM demographics
"""

REGION_CHURN_RATES_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL})
SELECT region, CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS churned,
       count(*) FILTER (WHERE target = 1) / count(*) AS churn_rate
FROM f WHERE target IS NOT NULL GROUP BY region
"""

POSTAL_CHURN_TOP_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, {_NORM_SQL} AS postal_code, target FROM customer_master),
c AS (SELECT postal_code, CAST(count(*) AS BIGINT) AS customers,
             CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS churned
      FROM m WHERE postal_code IS NOT NULL GROUP BY postal_code)
SELECT CAST(row_number() OVER (ORDER BY churned DESC, postal_code) AS INTEGER) AS rank, postal_code, customers,
       churned, churned / customers AS churn_rate
FROM c ORDER BY churned DESC, postal_code LIMIT 20
"""

CUSTOMERS_WITHOUT_USAGE_SQL = """
SELECT DISTINCT * FROM customer_master m
WHERE NOT EXISTS (SELECT 1 FROM customer_usage u WHERE u.customer_id = m.customer_id)
"""

ORPHAN_USAGE_SQL = """
SELECT DISTINCT * FROM customer_usage u
WHERE NOT EXISTS (SELECT 1 FROM customer_master m WHERE m.customer_id = u.customer_id)
"""

CUSTOMER_MASTER_VALIDATION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, {_NORM_SQL} AS postal_code, target FROM customer_master),
r AS (SELECT customer_id, postal_code,
             CASE WHEN postal_code IS NULL THEN 'null_code' WHEN length(postal_code) > 4 THEN 'long_code'
                  WHEN postal_code NOT IN (SELECT postal_code FROM demographics) THEN 'unknown_code'
                  WHEN target IS NULL THEN 'null_label' END AS reason FROM m)
SELECT customer_id, postal_code, reason IS NULL AS valid, reason FROM r
"""

CUSTOMER_MASTER_UPSERT_SQL = "SELECT DISTINCT customer_id, postal_code, target FROM customer_master"

SAMPLE_CUSTOMERS_SQL = """
SELECT DISTINCT * FROM customer_master
WHERE (CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 15)) AS BIGINT) + 0.5) / 1152921504606846976e0 < 1e-2
"""

UNION_MASTER_SOURCES_SQL = """
SELECT customer_id, postal_code, target, 'master' AS source FROM customer_master
UNION ALL SELECT customer_id, postal_code, target, 'wide' FROM customer_wide
"""

COLUMN_PROFILE_SQL = """
WITH v AS (
  SELECT * FROM (SELECT CAST(customer_id AS DOUBLE) AS customer_id, TRY_CAST(trim(postal_code) AS DOUBLE) AS postal_code,
                  n1, n2, n3, TRY_CAST(trim(n4) AS DOUBLE) AS n4, CAST(n4_1 AS DOUBLE) AS n4_1,
                  CAST(n4_2 AS DOUBLE) AS n4_2, CAST(n4_3 AS DOUBLE) AS n4_3, CAST(target AS DOUBLE) AS target
           FROM customer_wide)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (customer_id, postal_code, n1, n2, n3, n4, n4_1, n4_2, n4_3, target))
)
SELECT column_name, CAST(count(v) FILTER (WHERE NOT isnan(v)) AS BIGINT) AS n_values,
       avg(v) FILTER (WHERE NOT isnan(v)) AS mean, stddev_samp(v) FILTER (WHERE NOT isnan(v)) AS stddev
FROM v GROUP BY column_name
"""

TABLE_QUALITY_REPORT_SQL = """
WITH m AS (SELECT 'customer_master' AS t, (SELECT count(*) FROM customer_master) AS n,
                  (SELECT count(*) FROM customer_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_master)) AS rep),
u AS (SELECT 'customer_usage' AS t, (SELECT count(*) FROM customer_usage) AS n,
                  (SELECT count(*) FROM customer_usage) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_usage)) AS rep),
d AS (SELECT 'demographics' AS t, (SELECT count(*) FROM demographics) AS n,
                  (SELECT count(*) FROM demographics) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demographics)) AS rep)
SELECT 'customer_master' AS table_name, 'customer_id' AS column_name, n, count(*) FILTER (WHERE customer_id IS NULL), 0, count(DISTINCT customer_id), rep FROM customer_master, m GROUP BY n, rep
UNION ALL SELECT 'customer_master', 'postal_code', n, count(*) FILTER (WHERE postal_code IS NULL), 0, count(DISTINCT postal_code), rep FROM customer_master, m GROUP BY n, rep
UNION ALL SELECT 'customer_master', 'target', n, count(*) FILTER (WHERE target IS NULL), 0, count(DISTINCT target), rep FROM customer_master, m GROUP BY n, rep
UNION ALL SELECT 'customer_usage', 'customer_id', n, count(*) FILTER (WHERE customer_id IS NULL), 0, count(DISTINCT customer_id), rep FROM customer_usage, u GROUP BY n, rep
UNION ALL SELECT 'customer_usage', 'n1', n, count(*) FILTER (WHERE n1 IS NULL), count(*) FILTER (WHERE isnan(n1)), count(DISTINCT n1), rep FROM customer_usage, u GROUP BY n, rep
UNION ALL SELECT 'customer_usage', 'n2', n, count(*) FILTER (WHERE n2 IS NULL), count(*) FILTER (WHERE isnan(n2)), count(DISTINCT n2), rep FROM customer_usage, u GROUP BY n, rep
UNION ALL SELECT 'customer_usage', 'n3', n, count(*) FILTER (WHERE n3 IS NULL), count(*) FILTER (WHERE isnan(n3)), count(DISTINCT n3), rep FROM customer_usage, u GROUP BY n, rep
UNION ALL SELECT 'demographics', 'postal_code', n, count(*) FILTER (WHERE postal_code IS NULL), 0, count(DISTINCT postal_code), rep FROM demographics, d GROUP BY n, rep
UNION ALL SELECT 'demographics', 'region', n, count(*) FILTER (WHERE region IS NULL), 0, count(DISTINCT region), rep FROM demographics, d GROUP BY n, rep
"""
