"""Splits, samples and generated tables: exact sizes, partition independence and planted signals."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from ledgerframe.operators import generate
from ledgerframe.operators.sampling import exact_split, expected_test_rows, random_split
from ledgerframe.plans import housing, prep


@pytest.mark.parametrize("n", [0, 1, 2, 10, 11, 997])
def test_exact_split_has_exact_test_size(spark, n):
    df = spark.range(n).withColumnRenamed("id", "house_id")
    out = exact_split(df, "house_id", 42, 0.3)
    assert out.where(F.col("split") == "test").count() == expected_test_rows(n, 0.3)
    assert out.count() == n


def test_exact_split_ignores_partitioning_and_looks_random(spark, sf_mid):
    a = housing.exact_split_housing(spark, sf_mid)
    ids = spark.read.parquet(f"{sf_mid}/housing.parquet").select("house_id").distinct().repartition(13)
    b = exact_split(ids, "house_id", 42, 0.3)
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    assert a.where("split = 'test'").count() == math.ceil(0.3 * n - 1e-9)
    # Test rows are spread over the id range, not a prefix of it.
    lo, hi = a.agg(F.min("house_id"), F.max("house_id")).first()
    mid = (lo + hi) / 2
    low_share = a.where((F.col("split") == "test") & (F.col("house_id") < mid)).count() / max(
        1, a.where("split = 'test'").count())
    assert 0.35 < low_share < 0.65


def test_random_split_bounds_and_stability(spark, sf_mid):
    out = prep.random_split(spark, sf_mid)
    n = out.count()
    k = out.where("split = 'test'").count()
    assert abs(k - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    ids = spark.read.parquet(f"{sf_mid}/customer_wide.parquet").select("customer_id").distinct().repartition(3)
    assert sorted(out.collect()) == sorted(random_split(ids, "customer_id", 42, 0.2).collect())
    assert_same(out, sf_mid, prep.RANDOM_SPLIT_SQL)


def test_generated_integers_cover_range(spark):
    df = generate.generate_integers(spark, 20000, seed=1)
    counts = {r.random: r["count"] for r in df.groupBy("random").count().collect()}
    assert set(counts) == set(range(11))
    assert all(abs(c - 20000 / 11) < 250 for c in counts.values())


def test_generated_demographics(spark):
    df = generate.generate_demographics(spark)
    assert df.count() == 9998 and df.select("postal_code").distinct().count() == 9998
    assert {r.region for r in df.select("region").distinct().collect()} == set(generate.REGIONS)
    assert df.agg(F.min("postal_code"), F.max("postal_code")).first() == ("0001", "9998")


def test_synthetic_customers_plant_the_signal(spark, sf_small):
    demo = generate.generate_demographics(spark, seed=3)
    df = generate.synthetic_customers(spark, 200_000, demo, seed=11)
    stats = df.agg(*[F.avg(c).alias(f"m{c}") for c in ("n1", "n2", "n3")],
                   *[F.stddev(c).alias(f"s{c}") for c in ("n1", "n2", "n3")],
                   F.avg(F.when(F.col("n4_1") == 1, F.col("target"))).alias("city"),
                   F.avg(F.when(F.col("n4_1") == 0, F.col("target"))).alias("rest"),
                   F.countDistinct("customer_id").alias("ids"), F.count("*").alias("n")).first()
    for c in ("n1", "n2", "n3"):
        assert abs(stats[f"m{c}"]) < 0.02 and abs(stats[f"s{c}"] - 1) < 0.02
    assert abs(stats.city - 0.322) < 0.02 and abs(stats.rest - 0.177) < 0.015
    assert stats.ids == stats.n == 200_000


def test_synthetic_customers_do_not_depend_on_partitioning(spark, sf_small):
    a = prep.synthetic_customers(spark, sf_small, n=500)
    b = prep.synthetic_customers(spark, sf_small, n=500).repartition(9)
    assert sorted(a.collect()) == sorted(b.collect())


def test_threshold_label_exact_without_noise(spark, sf_small):
    out = prep.threshold_label(spark, sf_small, noise_scale=0.0)
    bad = out.where(F.col("new_target") != F.when(F.col("score") > 0.6, 1).otherwise(0)).count()
    assert bad == 0 and out.count() > 0


def test_threshold_label_noise_matches_normal_tail(spark):
    from statistics import NormalDist

    rows = spark.range(200_000).select(
        F.col("id").alias("customer_id"), (F.col("id") % 2001 / 1000.0 - 1.0).alias("n3"),
        F.lit(0.0).alias("n1"), F.lit(0.0).alias("n2"), F.lit(0).alias("n4_1"))
    out = generate.threshold_label(rows, seed=5)
    binned = out.groupBy(F.floor(F.col("score") * 10).alias("b")).agg(
        F.count("*").alias("n"), F.avg("new_target").alias("rate"), F.avg("score").alias("s")).collect()
    for r in binned:
        if r.n >= 2000:
            expected = 1 - NormalDist().cdf((0.6 - r.s) / 0.5)
            assert abs(r.rate - expected) < 0.05


def test_generated_integers_do_not_depend_on_partitioning(spark):
    a = generate.generate_integers(spark, 5000, seed=9).collect()
    b = generate.generate_integers(spark, 5000, seed=9).repartition(3).collect()
    assert sorted(a) == sorted(b)


def test_synthetic_overall_churn_rate(spark):
    demo = generate.generate_demographics(spark, seed=4)
    rate = generate.synthetic_customers(spark, 200_000, demo, seed=21).agg(F.avg("target")).first()[0]
    assert abs(rate - 0.225) < 0.015


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_exact_split_matches_expected_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same(housing.exact_split_housing(spark, source), source, housing.EXACT_SPLIT_SQL)
