"""Rates jobs against their expected-result SQL on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import rates
from tests.compare import assert_same, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = {
    "yields_as_known": (rates.yields_as_known, rates.YIELDS_AS_KNOWN_SQL),
    "yield_curve": (rates.yield_curve, rates.YIELD_CURVE_SQL),
    "clean_observations": (rates.clean_observations, rates.CLEAN_OBSERVATIONS_SQL),
    "forward_fill_series": (rates.forward_fill_series, rates.FORWARD_FILL_SERIES_SQL),
    "missing_series": (rates.missing_series, rates.MISSING_SERIES_SQL),
    "series_high_water_marks": (rates.series_high_water_marks, rates.SERIES_HIGH_WATER_MARKS_SQL),
    "latest_vintage_observations": (rates.latest_vintage_observations, rates.LATEST_VINTAGE_OBSERVATIONS_SQL),
    "observation_quality_report": (rates.observation_quality_report, rates.OBSERVATION_QUALITY_REPORT_SQL),
    "series_revision_history": (rates.series_revision_history, rates.SERIES_REVISION_HISTORY_SQL),
    "series_window_scan": (rates.series_window_scan, rates.SERIES_WINDOW_SCAN_SQL),
    "reverse_repo_history": (rates.reverse_repo_history, rates.REVERSE_REPO_HISTORY_SQL),
    "daily_series_changes": (rates.daily_series_changes, rates.DAILY_SERIES_CHANGES_SQL),
    "monthly_series_means": (rates.monthly_series_means, rates.MONTHLY_SERIES_MEANS_SQL),
    "series_gap_report": (rates.series_gap_report, rates.SERIES_GAP_REPORT_SQL),
    "rolling_spread_stats": (rates.rolling_spread_stats, rates.ROLLING_SPREAD_STATS_SQL),
    "seeded_incremental_fill": (rates.seeded_incremental_fill, rates.SEEDED_INCREMENTAL_FILL_SQL),
    "spread_inversion_spells": (rates.spread_inversion_spells, rates.SPREAD_INVERSION_SPELLS_SQL),
    "incremental_yield_load": (rates.incremental_yield_load, rates.YIELD_CURVE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql))
