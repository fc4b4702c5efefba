"""Dashboard, feature and audit jobs against their reference SQL."""

from __future__ import annotations

import pytest
from conftest import data_root

from tillstar.plans import dashboard as db
from tillstar.plans import dashboard_sql as sql

DATASETS = ["sf0.01", "odd"]


def test_analysis_rows_are_named_without_shuffling_them(spark, no_small_tables):
    plan = db.dashboard_load_analysis(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_kpi_text_formats(spark):
    data_dir = f"{data_root()}/sf0.01"
    kpis = db.dashboard_overview_kpis(spark, data_dir).first()
    text = db.kpi_report_formatted(spark, data_dir).first()
    assert text["total_sales"] == f"${kpis['total_sales']:,.2f}"
    assert text["avg_order_value"] == f"${kpis['avg_order_value']:,.2f}"
    assert text["total_orders"] == str(kpis["total_orders"])


def test_prediction_report_formula(spark):
    data_dir = f"{data_root()}/sf0.01"
    r = db.dashboard_sales_prediction(spark, data_dir).first()
    assert r["formula"] == f"y = {r['slope']:.2f}x + {r['intercept']:.2f} (R² = {r['r2']:.2f})"
    assert r["explained_pct"] == pytest.approx(100 * r["r2"])
    n = db.filtered_analysis(spark, data_dir).count()
    assert r["test_rows"] == (n + 4) // 5 and r["train_rows"] + r["test_rows"] == n
