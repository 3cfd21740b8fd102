"""Flow jobs against their expected-result SQL on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import flows
from tests.compare import assert_same, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = {
    "transfer_window_scan": (flows.transfer_window_scan, flows.TRANSFER_WINDOW_SCAN_SQL),
    "label_transfers": (flows.label_transfers, flows.LABEL_TRANSFERS_SQL),
    "normalize_flows": (flows.normalize_flows, flows.NORMALIZE_FLOWS_SQL),
    "flow_slice_counts": (flows.flow_slice_counts, flows.FLOW_SLICE_COUNTS_SQL),
    "transfer_dedup": (flows.transfer_dedup, flows.TRANSFER_DEDUP_SQL),
    "transfer_validation": (flows.transfer_validation, flows.TRANSFER_VALIDATION_SQL),
    "stablecoin_flows": (flows.stablecoin_flows, flows.STABLECOIN_FLOWS_SQL),
    "stablecoin_flows_daily": (flows.stablecoin_flows_daily, flows.STABLECOIN_FLOWS_DAILY_SQL),
    "flow_table_load": (flows.flow_table_load, flows.STABLECOIN_FLOWS_SQL),
    "daily_entity_netflows": (flows.daily_entity_netflows, flows.DAILY_ENTITY_NETFLOWS_SQL),
    "exchange_deposits_daily": (flows.exchange_deposits_daily, flows.EXCHANGE_DEPOSITS_DAILY_SQL),
    "top_exchange_depositors": (flows.top_exchange_depositors, flows.TOP_EXCHANGE_DEPOSITORS_SQL),
    "token_volume_hourly": (flows.token_volume_hourly, flows.TOKEN_VOLUME_HOURLY_SQL),
    "unlabelled_heavy_receivers": (flows.unlabelled_heavy_receivers, flows.UNLABELLED_HEAVY_RECEIVERS_SQL),
    "late_arrival_report": (flows.late_arrival_report, flows.LATE_ARRIVAL_REPORT_SQL),
    "deposit_sweeps_daily": (flows.deposit_sweeps_daily, flows.DEPOSIT_SWEEPS_DAILY_SQL),
    "address_activity_summary": (flows.address_activity_summary, flows.ADDRESS_ACTIVITY_SUMMARY_SQL),
    "exchange_upstream_hops": (flows.exchange_upstream_hops, flows.EXCHANGE_UPSTREAM_HOPS_SQL),
    "deposit_wallet_attribution": (flows.deposit_wallet_attribution, flows.DEPOSIT_WALLET_ATTRIBUTION_SQL),
    "kyc_wallet_counterparties": (flows.kyc_wallet_counterparties, flows.KYC_WALLET_COUNTERPARTIES_SQL),
    "entity_cumulative_netflow": (flows.entity_cumulative_netflow, flows.ENTITY_CUMULATIVE_NETFLOW_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql))
