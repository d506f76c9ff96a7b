"""Customer jobs: hand-worked encodings and joins, profiles, keys, and DuckDB statements of results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from ledgerframe.functions.columns import normalize_postal_code, one_hot_fixed, row_content_key
from ledgerframe.operators import profile
from ledgerframe.plans import customers


def test_one_hot_is_exact(spark):
    df = spark.createDataFrame([("City",), ("Country",), ("Intermediate Area",), ("city",), ("Country ",), (None,)],
                               "region string")
    rows = df.withColumns(one_hot_fixed("region")).collect()
    assert [(r.n4_1, r.n4_2, r.n4_3) for r in rows] == [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0),
                                                         (0, 0, 0)]


def test_postal_codes_pad_but_never_cut(spark):
    df = spark.createDataFrame([("5",), ("139",), ("4013",), ("12345",), (None,), (" 77 ",)], "c string")
    once = df.select(normalize_postal_code("c").alias("c"))
    assert [r.c for r in once.collect()] == ["0005", "0139", "4013", "12345", None, "0077"]
    assert once.select(normalize_postal_code("c")).collect() == once.collect()


def test_inner_join_drops_unmatched_and_null_keys(spark):
    master = spark.createDataFrame([(1, "0001", 1), (2, "0002", 0), (None, "0003", 1)],
                                   "customer_id long, postal_code string, target int")
    usage = spark.createDataFrame([(1, 0.1, 0.2, 0.3), (1, 0.1, 0.2, 0.3), (3, 1.0, 1.0, 1.0), (None, 0.0, 0.0, 0.0)],
                                  "customer_id long, n1 double, n2 double, n3 double")
    joined = master.join(usage, "customer_id")
    assert [r.customer_id for r in joined.collect()] == [1, 1]


def test_correlation_hand_case(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (9.0, None, 5.0)],
                               "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")] == pytest.approx(0.5) and got[("b", "a")] == pytest.approx(0.5)
    assert got[("a", "a")] == 1.0 and got[("a", "c")] is None and got[("c", "c")] is None


def test_correlation_of_empty_and_offset_columns(spark):
    nothing = spark.createDataFrame([], "a double, b double")
    assert [r["corr"] for r in profile.correlation_matrix(nothing, ["a", "b"]).collect()] == [None] * 4
    # b never occurs with a; c is constant where d is present; e and f vary little around a large value.
    rows = [(1.0, None, 0.1, 1.0, 1e9, 1e9 + 3), (2.0, None, 0.1, 2.0, 1e9 + 1, 1e9 + 2),
            (None, 5.0, 0.1, 4.0, 1e9 + 2, 1e9 + 1), (None, 6.0, 7.0, None, 1e9 + 3, 1e9)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, f double")
    got = {(r.col_a, r.col_b): r["corr"] for r in profile.correlation_matrix(df, df.columns).collect()}
    assert got[("a", "b")] is None and got[("c", "d")] is None and got[("c", "c")] == 1.0
    assert got[("e", "f")] == pytest.approx(-1.0)


def test_correlation_matches_pandas(spark, sf_small):
    wide = spark.read.parquet(f"{sf_small}/customer_wide.parquet")
    cols = ["n1", "n2", "n3", "n4_1", "target"]
    got = {(r.col_a, r.col_b): r.corr for r in profile.correlation_matrix(wide, cols).collect()}
    pdf = wide.select(*[F.col(c).cast("double") for c in cols]).toPandas().corr()
    for a in cols:
        for b in cols:
            want = pdf.loc[a, b]
            if math.isnan(want):
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(want, abs=1e-9)


def test_column_profile_reads_text_as_numbers_only_when_numeric(spark):
    df = spark.createDataFrame([("0139", "City", 1.0), (" 7 ", "x", float("nan")), (None, None, 3.0)],
                               "code string, region string, v double")
    got = {r.column_name: (r.n_values, r.mean, r.stddev) for r in profile.column_profile(df).collect()}
    assert got["code"][0] == 2 and got["code"][1] == pytest.approx(73.0)
    assert got["region"] == (0, None, None)
    assert got["v"][0] == 2 and got["v"][1] == pytest.approx(2.0)


def test_surrogate_keys_respect_boundaries_and_nulls(spark):
    df = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "x"), ("", "x"), ("a", "bc")], "p string, q string")
    keys = [r.k for r in df.select(row_content_key(["p", "q"]).alias("k")).collect()]
    assert len(set(keys[:4])) == 4 and keys[0] == keys[4]
    assert all(k >= 0 for k in keys)


def test_surrogate_keys_do_not_depend_on_partitioning(spark, sf_small):
    a = customers.surrogate_keys(spark, sf_small).select("customer_id", "row_key")
    wide = spark.read.parquet(f"{sf_small}/customer_wide.parquet").repartition(7)
    b = customers.with_surrogate_keys(wide).select("customer_id", "row_key")
    assert sorted(a.collect()) == sorted(b.collect())


def test_hot_postal_code_lookup_is_broadcast(spark, sf_small):
    plan = customers.join_lookup(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_approx_distinct_within_bounds(spark, sf_mid):
    approx = {r.postal_code: r.customers for r in customers.approx_distinct_customers(spark, sf_mid).collect()}
    master = spark.read.parquet(f"{sf_mid}/customer_master.parquet").withColumn(
        "postal_code", normalize_postal_code("postal_code"))
    exact = {r.postal_code: r.n for r in master.groupBy("postal_code").agg(
        F.countDistinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for code, n in exact.items():
        if n <= 100:
            assert abs(approx[code] - n) <= 1, code
        else:
            assert abs(approx[code] - n) <= 0.05 * n, code


def test_sample_is_reproducible_and_sized(spark, sf_mid):
    a = customers.sample_customers(spark, sf_mid)
    b = customers.sample_customers(spark, sf_mid)
    n = spark.read.parquet(f"{sf_mid}/customer_master.parquet").select("customer_id").distinct().count()
    k = a.count()
    assert sorted(a.collect()) == sorted(b.collect())
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def test_quality_report_counts(spark, odd_dir):
    report = {(r.table_name, r.column_name): r for r in customers.table_quality_report(spark, odd_dir).collect()}
    usage = spark.read.parquet(f"{odd_dir}/customer_usage.parquet")
    row = report[("customer_usage", "n1")]
    assert row.n_rows == usage.count()
    assert row.n_nan == usage.where(F.isnan("n1")).count()
    assert row.repeated_rows == usage.count() - usage.distinct().count()


def test_quality_counts_do_not_depend_on_tasks(spark, sf_small, monkeypatch):
    usage = customers.usage(spark, sf_small)
    whole = profile.table_quality(usage, "usage").collect()
    monkeypatch.setattr(profile, "QUALITY_ROWS", usage.count() // 5)
    dealt = profile.table_quality(usage, "usage")
    assert "RepartitionByExpression" in dealt._jdf.queryExecution().analyzed().toString()
    assert sorted(dealt.collect()) == sorted(whole)


def test_changed_customers_replace_known_ones(spark, scratch):
    deliveries = [[(1, "0001", 0), (2, "0002", 1)], [(2, "0009", 0), (3, "0003", 1), (3, "0003", 1)]]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, "customer_id long, postal_code string, target int").write.parquet(
            f"{scratch}/master{i}/customer_master.parquet")
        now = customers.customer_master_upsert(spark, f"{scratch}/master{i}", f"{scratch}/cm", delivery=str(i))
    replay = customers.customer_master_upsert(spark, f"{scratch}/master0", f"{scratch}/cm", delivery="0")
    for table in (now, replay):
        assert sorted(map(tuple, table.collect())) == [(1, "0001", 0), (2, "0009", 0), (3, "0003", 1)]


def test_small_groups_are_counted_almost_exactly(spark, scratch):
    rows = spark.range(180_000).select(
        F.xxhash64("id").bitwiseAND(2**62 - 1).alias("customer_id"),
        F.lpad((F.col("id") % 2_000).cast("string"), 4, "0").alias("postal_code"), F.lit(1).alias("target"))
    rows.write.parquet(f"{scratch}/groups/customer_master.parquet")
    counts = customers.approx_distinct_customers(spark, f"{scratch}/groups").where("abs(customers - 90) > 1")
    assert counts.count() == 0


EXPECTED = [
    (customers.customer_features, customers.CUSTOMER_FEATURES_SQL),
    (customers.join_usage, customers.JOIN_USAGE_SQL),
    (customers.join_lookup, customers.JOIN_LOOKUP_SQL),
    (customers.normalize_postal_codes, customers.NORMALIZE_POSTAL_CODES_SQL),
    (customers.one_hot_region, customers.ONE_HOT_REGION_SQL),
    (customers.region_churn_rates, customers.REGION_CHURN_RATES_SQL),
    (customers.postal_churn_top, customers.POSTAL_CHURN_TOP_SQL),
    (customers.customers_without_usage, customers.CUSTOMERS_WITHOUT_USAGE_SQL),
    (customers.orphan_usage, customers.ORPHAN_USAGE_SQL),
    (customers.customer_master_validation, customers.CUSTOMER_MASTER_VALIDATION_SQL),
    (customers.customer_master_upsert, customers.CUSTOMER_MASTER_UPSERT_SQL),
    (customers.sample_customers, customers.SAMPLE_CUSTOMERS_SQL),
    (customers.union_master_sources, customers.UNION_MASTER_SOURCES_SQL),
    (customers.table_quality_report, customers.TABLE_QUALITY_REPORT_SQL),
    (customers.column_profile, customers.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", EXPECTED, ids=[j.__name__ for j, _ in EXPECTED])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), source, sql, approx=1e-9)


def test_master_validation_writes_clean_and_quarantine_tables(spark, odd_dir, scratch):
    out = f"{scratch}/master_validation"
    result = customers.customer_master_validation(spark, odd_dir, output_path=out)
    clean = spark.read.parquet(f"{out}/route=clean")
    quarantine = spark.read.parquet(f"{out}/route=quarantine")
    assert clean.count() == result.where("valid").count()
    assert quarantine.count() == result.where("NOT valid").count() > 0
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_code", "long_code", "unknown_code", "null_label"}


def test_column_means_equal_sql(spark, odd_dir, sf_small):
    for source in (odd_dir, sf_small):
        assert_same(customers.column_means(spark, source), source, customers.COLUMN_MEANS_SQL, approx=1e-9)
