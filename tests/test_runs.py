"""Comparing scoring runs, erasing customers, reasons for churn and house value estimates."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import erasure, housing, models, runs
from ledgerframe.session import fresh_path
from ledgerframe.sources import files
from ledgerframe.sources.models import load_model
from ledgerframe.sources.versions import current_version


def run(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, incentive string")


def test_two_newest_runs_are_compared(spark):
    base = fresh_path(spark, "runs")
    with pytest.raises(ValueError):
        runs.incentive_run_changes(spark, base)
    files.write_run_snapshot(run(spark, [(9, "v05")]), base, "20240101")
    files.write_run_snapshot(run(spark, [(1, "v01"), (2, "v02"), (3, "fallback"), (4, "v05")]), base, "20240102")
    files.write_run_snapshot(run(spark, [(1, "v01"), (2, "fallback"), (3, "v01"), (5, "v03")]), base, "20240103")
    got = sorted(map(tuple, runs.incentive_run_changes(spark, base).collect()))
    assert got == [(2, "v02", "fallback", "lowered"), (3, "fallback", "v01", "raised"), (4, "v05", None, "gone"),
                   (5, None, "v03", "new")]
    newest = spark.read.parquet(runs.stored_runs(spark, base)[-1])
    assert runs.compare_runs(newest, newest).count() == 0


def test_erasure_goes_on_after_a_stop(spark):
    base = fresh_path(spark, "erase")
    tables = {"a": f"{base}/a", "b": f"{base}/b", "c": f"{base}/c"}
    rows = [(1, 1.0), (1, 1.0), (2, float("nan")), (None, 3.0), (3, None)]
    for name, path in tables.items():
        files.publish_parquet(spark, spark.createDataFrame(rows if name != "c" else rows[2:4], "customer_id long, v double"), path)
    request = spark.createDataFrame([(1,), (3,), (3,), (77,), (None,)], "customer_id long")
    # A run that was stopped after the first table.
    erasure.erase_customers(spark, {"a": tables["a"]}, request, "r1")
    first, untouched = current_version(spark, tables["a"]), current_version(spark, tables["c"])
    got = erasure.erase_customers(spark, tables, request, "r1").collect()
    assert [tuple(r) for r in got] == [("a", 5, 2, 2), ("b", 5, 2, 2), ("c", 2, 2, 0)]
    assert current_version(spark, tables["a"]) == first and current_version(spark, tables["c"]) == untouched
    left = files.read_current(spark, tables["b"]).collect()
    assert sorted((r.customer_id or 0, str(r.v)) for r in left) == [(0, "3.0"), (2, "nan")]
    again = erasure.erase_customers(spark, tables, request, "r2").collect()
    assert [tuple(r) for r in again] == [("a", 2, 2, 0), ("b", 2, 2, 0), ("c", 2, 2, 0)]
    assert current_version(spark, tables["a"]) == first


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_churn_reasons_add_up_to_the_fitted_odds(spark, request, which):
    source = request.getfixturevalue(which)
    reasons = models.churn_reasons(spark, source)
    names = ["n1", "n2", "n3", "region"]
    assert reasons.columns == ["customer_id", *(f"{n}_effect" for n in names), "main_reason"]
    fitted = {r.customer_id: r.proba for r in models.logistic_regression_fit(spark, source).collect()}
    rows = reasons.collect()
    assert len(rows) == len(fitted)
    effects = np.array([r[1:5] for r in rows])
    rest = [math.log(fitted[r.customer_id] / (1 - fitted[r.customer_id])) for r in rows] - effects.sum(axis=1)
    assert np.ptp(rest) < 1e-6 and np.abs(effects.mean(axis=0)).max() < 1e-9
    for r, own in zip(rows, effects):
        assert r.main_reason == (names[int(own.argmax())] if own.max() > 0 else None)


def prepared(learning, rows):
    """Features as plain Python prepares them."""
    finite = lambda v: v is not None and math.isfinite(v)
    means = {c: np.mean([r[c] for r in learning if finite(r[c])]) for c in housing.ESTIMATE_FEATURES}
    categories = sorted({r.proximity for r in learning})[1:]
    return np.array([[1.0, *(r[c] if finite(r[c]) else means[c] for c in means),
                      *(float(r.proximity == name) for name in categories)] for r in rows])


def test_house_value_estimates_match_least_squares(spark, odd_dir):
    path = fresh_path(spark, "all_blocks")
    got = {r.house_id: r for r in housing.house_value_estimates(spark, odd_dir, path).collect()}
    rows = housing.housing(spark, odd_dir).dropDuplicates(["house_id"]).collect()
    assert got.keys() == {r.house_id for r in rows}
    for fold in range(5):
        own = [r for r in rows if r.house_id % 5 == fold]
        others = [r for r in rows if r.house_id % 5 != fold]
        weights = np.linalg.lstsq(prepared(others, others), [r.median_house_value for r in others], rcond=None)[0]
        for r, want in zip(own, prepared(others, own) @ weights):
            assert got[r.house_id].fold == fold and got[r.house_id].estimate == pytest.approx(want, rel=1e-6)
    # The saved model values raw rows, also of a category that it has not met and with missing features.
    strange = housing.housing(spark, odd_dir).limit(2).withColumns(
        {"proximity": F.lit("moon's \\ edge"), "rooms": F.lit(float("inf"))})
    assert load_model(spark, path).transform(strange).where("estimate BETWEEN -1e7 AND 1e7").count() == 2
