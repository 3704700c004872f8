"""Physical plans: pruned scans, no row-at-a-time Python, no unpartitioned window over the feed."""

from __future__ import annotations

import re

import pytest

from ledgerlens.plans import jobs

REPORTS = ["revenue_by_category", "monthly_revenue", "top_customers", "payment_method_performance",
           "zscore_outliers", "revenue_by_country", "merchant_performance", "tier_breakdown",
           "weekday_patterns", "unsuccessful_transactions", "customer_baselines", "rfm_features",
           "volume_over_time", "revenue_by_category_country", "late_arrival_summary", "same_day_bursts"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def feed_scans(plan: str) -> list[str]:
    """Each scan of the transaction feed, from 'FileScan' through its read schema."""
    found = re.findall(r"FileScan parquet .*?ReadSchema: struct<[^>\n]*", plan, flags=re.S)
    return [s for s in found if "payment_txns" in s]


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans(spark, tiny, name):
    plan = plan_of(getattr(jobs, name)(spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window [" not in plan or "partitionBy" in plan
    scans = feed_scans(plan)
    assert scans
    for scan in scans:
        schema = scan[scan.index("ReadSchema"):]
        assert "ingested_at" not in schema or name == "late_arrival_summary"
        assert "anomaly_injected" not in schema


def test_monthly_revenue_reads_four_columns(spark, tiny):
    plan = plan_of(jobs.monthly_revenue(spark, tiny))
    scan = feed_scans(plan)[0]
    assert scan.endswith("ReadSchema: struct<transaction_id:string,transaction_date:date,status:string,total_amount:double")


def test_baseline_join_salts_the_house_account(spark, tiny):
    from ledgerlens.operators.features import anomaly_features
    from ledgerlens.sources.tables import load_tables

    plan = plan_of(anomaly_features(load_tables(spark, tiny).txns))
    assert "_salt" in plan  # the dominant buyer is spread over several partitions
