"""Loads and exports that stop midway: what was there stays, and a rerun completes them once."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from ledgerline import schemas
from ledgerline.plans import flows
from ledgerline.sinks import loads
from ledgerline.sinks.tables import export_folder

END = dt.datetime(2024, 1, 12)


class Stopped(Exception):
    """A stop that a test brings about."""


def stop_after(monkeypatch, module, name, calls=0):
    """Let a function work for some calls and then fail."""
    work, done = getattr(module, name), []

    def run(*args, **kwargs):
        done.append(1)
        if len(done) > calls:
            raise Stopped
        return work(*args, **kwargs)

    monkeypatch.setattr(module, name, run)


def hashes(rows):
    return sorted((r["label"], r["tx_hash"]) for r in rows.select("label", "tx_hash").collect())


def test_a_stopped_load_leaves_the_old_rows(spark, sf001, monkeypatch):
    table = f"{tempfile.mkdtemp()}/flows"
    flows.flow_table_load(spark, sf001, end=END, tag="b", table=table)
    old = hashes(flows.flow_table_load(spark, sf001, end=END, tag="a", table=table))
    before = hashes(flows.read_flow_table(spark, table))
    with monkeypatch.context() as patch:
        # The new rows are written, but the load stops before it is recorded.
        stop_after(patch, loads, "_stored")
        with pytest.raises(Stopped):
            flows.flow_table_load(spark, sf001, start=END, tag="a", table=table)
    assert hashes(flows.read_flow_table(spark, table)) == before
    new = hashes(flows.flow_table_load(spark, sf001, start=END, tag="a", table=table))
    assert new and new != old
    assert hashes(flows.read_flow_table(spark, table)) == sorted(new + [row for row in before if row[0] == "b"])
    assert flows.flow_table_load(spark, sf001, start=dt.datetime(2031, 1, 1), tag="a", table=table).count() == 0
    assert {row[0] for row in hashes(flows.read_flow_table(spark, table))} == {"b"}


def test_a_stopped_daily_export_goes_on(spark, sf001, monkeypatch):
    folder, table = tempfile.mkdtemp(), f"{tempfile.mkdtemp()}/flows"
    period = {"start": dt.datetime(2024, 1, 1), "end": END, "export_dir": folder}
    monkeypatch.setattr(loads, "SLICES_AT_A_TIME", 3)
    with monkeypatch.context() as patch:
        stop_after(patch, loads, "write_csv", calls=2)
        with pytest.raises(Stopped):
            flows.stablecoin_flows_daily(spark, sf001, **period, table=table)
    finished = {p: p.stat().st_mtime_ns for p in Path(folder).rglob("part-*.csv")}
    rows = flows.stablecoin_flows_daily(spark, sf001, **period, table=table)
    assert finished and all(p.stat().st_mtime_ns == at for p, at in finished.items())
    back = loads.read_finished(spark, export_folder(folder, flows.DEFAULT_TAG, period["start"], END), schemas.FLOW_TABLE) \
        .drop("slice_date")
    assert hashes(back) == hashes(rows) == hashes(flows.read_flow_table(spark, table))
    record = flows.flow_export_resume(spark, sf001, **period).collect()
    assert len(record) == 11 and not any(r["resumed"] for r in record) and sum(r["rows"] for r in record) == rows.count()


def test_a_stop_between_export_and_load_is_made_good(spark, sf001, monkeypatch):
    folder = tempfile.mkdtemp()
    job = {"end": END, "export_dir": folder, "table": f"{folder}/table"}
    with monkeypatch.context() as patch:
        stop_after(patch, flows, "append_flow_table")
        with pytest.raises(Stopped):
            flows.stablecoin_flows(spark, sf001, **job)
    for _ in range(2):
        rows = flows.stablecoin_flows(spark, sf001, **job)
        assert hashes(flows.read_flow_table(spark, job["table"])) == hashes(rows)
    assert len(list(Path(folder).rglob("load=*/part-*.csv"))) == len(list(Path(folder).rglob("part-*.csv")))
