"""Plan shape: single scans, pushed filters, pruned columns, no cartesian products, Python only where asked."""

from __future__ import annotations

import re

import pytest

from ledgerframe.plans import customers, housing, league, scores, usage


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = [
    league.match_outcomes, league.unpivot_sides, league.row_count_gate, league.standings_by_matchday,
    league.team_form_last5, league.head_to_head, league.feed_latency_report, league.scoreline_distribution,
    league.top_scoring_teams, league.season_matches_sql,
    customers.customer_features, customers.join_usage, customers.join_lookup, customers.region_churn_rates,
    customers.postal_churn_top, customers.customers_without_usage, customers.orphan_usage,
    customers.approx_distinct_customers, customers.sample_customers, customers.union_master_sources,
    customers.table_quality_report, customers.column_profile, customers.correlation_matrix,
    scores.accuracy, scores.weighted_f1, scores.roc_auc, scores.roc_auc_binned, scores.confusion_matrix,
    scores.calibration_table, scores.regression_metrics, scores.incentive_value_counts,
    scores.incentive_budget_by_region, scores.top_churn_risk,
    usage.approx_usage_quantiles, housing.exact_split_housing, housing.housing_value_by_proximity,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_cartesian_products_or_python(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|PythonUDF", plan)


def test_python_runs_only_in_the_udf_jobs(spark, sf_small):
    assert "ArrowEvalPython" in plan_of(usage.square_udf(spark, sf_small))
    assert "MapInPandas" in plan_of(usage.map_rows_usage(spark, sf_small))


def test_unpivot_scans_the_feed_once(spark, sf_small):
    plan = plan_of(league.unpivot_sides(spark, sf_small))
    assert plan.count("FileScan parquet") == 1
    assert "Generate inline" in plan or "Generate" in plan


def test_season_filter_reaches_the_scan(spark, sf_small):
    plan = plan_of(league.season_matches_sql(spark, sf_small))
    assert re.search(r"PushedFilters: \[IsNotNull\(Season\), EqualTo\(Season,2021/22\)\]", plan)


def test_unused_columns_are_not_read(spark, sf_small):
    plan = plan_of(customers.join_lookup(spark, sf_small))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert any(s == "customer_id:bigint,postal_code:string,target:int" for s in scans)
    plan = plan_of(scores.incentive_value_counts(spark, sf_small))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans == ["model:string,proba:double"]


def test_latest_report_uses_a_group_limit(spark, sf_small):
    plan = plan_of(league.head_to_head(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_customer_join_reuses_the_dedup_partitioning(spark, sf_small):
    plan = plan_of(customers.customer_features(spark, sf_small))
    # Two deduplications by customer_id feed the id join directly: one shuffle per side, none extra.
    assert plan.count("Exchange hashpartitioning(customer_id") <= 2
