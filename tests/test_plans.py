"""Physical-plan guards: no Cartesian products, no row-at-a-time Python, window bounds reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from voltaic.plans import catalog

NO_PYTHON = [
    "network_kpis", "station_rankings", "rolling_demand", "battery_revenue_top", "station_demand_trend",
    "demand_heatmap", "station_daily_performance", "hourly_demand_pattern", "swap_features", "lifecycle_report",
    "transfer_candidates", "station_balance", "degradation_trend", "lag_rolling_features", "ewm_features",
    "expansion_impact", "demand_shock_impact", "find_orphans", "audit_constraints",
]
WINDOWED = ["network_kpis", "station_rankings", "rolling_demand", "battery_revenue_top", "demand_heatmap",
            "hourly_demand_pattern", "swap_counts"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_cartesian_product_or_python(spark, sf0001, name):
    text = plan_text(getattr(catalog, name)(spark, sf0001))
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", WINDOWED)
def test_window_start_reaches_the_scan(spark, sf0001, name):
    text = plan_text(getattr(catalog, name)(spark, sf0001))
    assert "GreaterThanOrEqual(timestamp," in text


def test_orphan_check_shuffles_counted_values_only(spark, sf0001):
    """A join would be moved below the counting and then sort every event."""
    assert "Join" not in plan_text(catalog.find_orphans(spark, sf0001))


def test_report_reads_only_the_events_of_its_indicators(spark, sf0001, monkeypatch):
    monkeypatch.setattr(catalog.report, "report_tables", lambda spark, swaps, *others: swaps)
    swaps = catalog.report_tables(spark, sf0001)
    assert "GreaterThanOrEqual(timestamp," in plan_text(swaps)
    assert swaps.columns == ["event_id", "timestamp", "outcome", "revenue_inr"]
