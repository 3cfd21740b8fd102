"""Wallet and market jobs against their expected-result SQL on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import markets, wallets
from tests.compare import assert_same, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = {
    "exchange_label_filter": (wallets.exchange_label_filter, wallets.EXCHANGE_LABEL_FILTER_SQL),
    "active_wallets": (wallets.active_wallets, wallets.ACTIVE_WALLETS_SQL),
    "new_wallets": (wallets.new_wallets, wallets.NEW_WALLETS_SQL),
    "wallet_numbering": (wallets.wallet_numbering, wallets.WALLET_NUMBERING_SQL),
    "wallet_pages": (wallets.wallet_pages, wallets.WALLET_PAGES_SQL),
    "registry_canonical": (wallets.registry_canonical, wallets.REGISTRY_CANONICAL_SQL),
    "wallet_activity_span": (wallets.wallet_activity_span, wallets.WALLET_ACTIVITY_SPAN_SQL),
    "registry_staleness_report": (wallets.registry_staleness_report, wallets.REGISTRY_STALENESS_REPORT_SQL),
    "fiat_pair_listing": (markets.fiat_pair_listing, markets.FIAT_PAIR_LISTING_SQL),
    "resolve_pairs": (markets.resolve_pairs, markets.RESOLVE_PAIRS_SQL),
    "trade_window_scan": (markets.trade_window_scan, markets.TRADE_WINDOW_SCAN_SQL),
    "hourly_candles": (markets.hourly_candles, markets.HOURLY_CANDLES_SQL),
    "trades_or_candles": (markets.trades_or_candles, markets.TRADES_OR_CANDLES_SQL),
    "market_summary": (markets.market_summary, markets.MARKET_SUMMARY_SQL),
    "market_summary_by_totals": (markets.market_summary_by_totals, markets.MARKET_SUMMARY_SQL),
    "fiat_market_batch_report": (markets.fiat_market_batch_report, markets.FIAT_MARKET_BATCH_REPORT_SQL),
    "recent_trades": (markets.recent_trades, markets.RECENT_TRADES_SQL),
    "daily_market_vwap": (markets.daily_market_vwap, markets.DAILY_MARKET_VWAP_SQL),
    "cross_exchange_rate_gaps": (markets.cross_exchange_rate_gaps, markets.CROSS_EXCHANGE_RATE_GAPS_SQL),
    "candle_volume_anomalies": (markets.candle_volume_anomalies, markets.CANDLE_VOLUME_ANOMALIES_SQL),
    "candle_coverage_report": (markets.candle_coverage_report, markets.CANDLE_COVERAGE_REPORT_SQL),
    "stablecoin_share_by_fiat": (markets.stablecoin_share_by_fiat, markets.STABLECOIN_SHARE_BY_FIAT_SQL),
    "request_tags": (markets.request_tags, markets.REQUEST_TAGS_SQL),
    "trade_time_fields": (markets.trade_time_fields, markets.TRADE_TIME_FIELDS_SQL),
    "request_bar_coverage": (markets.request_bar_coverage, markets.REQUEST_BAR_COVERAGE_SQL),
    "implied_fx_rates": (markets.implied_fx_rates, markets.IMPLIED_FX_RATES_SQL),
    "trade_refetch_plan": (markets.trade_refetch_plan, markets.TRADE_REFETCH_PLAN_SQL),
    "stablecoin_peg_deviation": (markets.stablecoin_peg_deviation, markets.STABLECOIN_PEG_DEVIATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql))
