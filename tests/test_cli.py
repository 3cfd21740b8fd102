"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest

from ledgerline import cli
from ledgerline.operators.flows import stablecoin_flows
from ledgerline.plans import flows, rates, wallets
from ledgerline.sources import tables
from tests.compare import assert_same, rows_of_spark


def test_every_listed_job_exists():
    names = cli.jobs()
    assert "yield_curve" in names and "stablecoin_peg_deviation" in names
    assert all(callable(fn) for fn in names.values())


def test_runs_a_job_to_parquet(spark, sf001):
    out = f"{tempfile.mkdtemp()}/curve"
    assert cli.main(["yield_curve", "--tables", sf001, "--output", out]) == 0
    assert_same(rows_of_spark(spark.read.parquet(out)), rows_of_spark(rates.yield_curve(spark, sf001)))


def test_a_second_yield_load_appends_only_new_dates(spark, sf001):
    folder = tempfile.mkdtemp()

    def load(today: str, run: str) -> set:
        assert cli.main(["incremental_yield_load", "--tables", sf001, "--output", f"{folder}/{run}", "--set",
                         f"target={folder}/yields", "--set", f"today={today}"]) == 0
        return {r["date"] for r in spark.read.parquet(f"{folder}/{run}").select("date").collect()}

    first, second = load("2024-12-31", "first"), load("2025-04-08", "second")
    assert first and second and max(first) < min(second)
    stored = [r["date"] for r in spark.read.parquet(f"{folder}/yields").select("date").collect()]
    assert len(stored) == len(set(stored)) and set(stored) == first | second


def test_registry_load_inserts_once(spark, sf001):
    folder = tempfile.mkdtemp()
    spark.read.parquet(f"{sf001}/wallet_registry.parquet").write.parquet(f"{folder}/registry")
    counts = []
    for run in ("first", "second"):
        assert cli.main(["registry_load", "--tables", sf001, "--output", f"{folder}/{run}", "--set",
                         f"registry={folder}/registry"]) == 0
        counts.append(spark.read.parquet(f"{folder}/{run}").count())
    assert counts == [wallets.new_wallets(spark, sf001).count(), 0]


def test_parameters_take_their_declared_types():
    given = ["start=2024-01-05T12:00", "tag=2024", "single_file=true"]
    assert cli.job_parameters(flows.stablecoin_flows, given) == {
        "start": datetime(2024, 1, 5, 12), "tag": "2024", "single_file": True}
    assert cli.job_parameters(rates.incremental_yield_load, ["today=2024-01-05", "series=DGS2,DGS10"]) == {
        "today": date(2024, 1, 5), "series": ["DGS2", "DGS10"]}
    for job, wrong in ((flows.stablecoin_flows, ["colour=red"]), (flows.stablecoin_flows, ["single_file=perhaps"]),
                       (rates.incremental_yield_load, ["spreads=1"]), (wallets.registry_load, [])):
        with pytest.raises(ValueError):
            cli.job_parameters(job, wrong)


def test_an_existing_output_stays(spark, sf001):
    out = tempfile.mkdtemp()
    with pytest.raises(Exception, match="(?i)already exists"):
        cli.main(["missing_series", "--tables", sf001, "--output", out])


def test_archived_flows_are_reloaded_from_the_command_line(spark, sf001):
    folder = tempfile.mkdtemp()
    stored = stablecoin_flows(tables.transfers(spark, sf001), tables.address_labels(spark, sf001), "archived").limit(500)
    stored.write.parquet(f"{folder}/flows")
    stored = spark.read.parquet(f"{folder}/flows")
    flows.export_months(stored, f"{folder}/archive", "archived")
    assert cli.main(["reload_exports", "--tables", f"{folder}/archive", "--output", f"{folder}/out", "--set", "tag=archived",
                     "--set", f"table={folder}/table"]) == 0
    assert spark.read.parquet(f"{folder}/out").count() == 500


def test_yields_are_repaired_from_the_command_line(spark, sf001):
    folder = tempfile.mkdtemp()
    rates.yield_curve(spark, sf001).write.parquet(f"{folder}/stored")
    given = [x for name in ("stored", "repaired", "audit") for x in ("--set", f"{name}={folder}/{name}")]
    assert cli.main(["repair_yields", "--tables", sf001, "--output", f"{folder}/changes", *given]) == 0
    assert spark.read.parquet(f"{folder}/repaired").count() >= spark.read.parquet(f"{folder}/stored").count()
