"""Replaying quarantined lines on small tables that the tests build."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from lakeload.operators.ledger import Ledger
from lakeload.plans.ingest import read_target
from lakeload.plans.quarantine import landing_line_fault, replay, set_aside

FIXES = "fix_id long, file_id long, bad_fields array<string>, fixed_fields array<string>, hour int"


def at(hour: int) -> datetime:
    return datetime(2024, 4, 1, hour, tzinfo=timezone.utc)


def fixes(spark, *rows):
    return spark.createDataFrame(rows, FIXES).selectExpr("*", f"timestamp_seconds({int(at(0).timestamp())} + hour * 3600) as fixed_at")


@pytest.fixture
def zone(spark, tmp_path):
    lines = [
        ("a", 1, ["id", " V "], ["1"]),
        ("a", 1, ["id", " V "], ["1"]),  # a repeated line
        ("a", 1, ["id", " V "], ["2", None, ""]),
        ("a", 2, ["v", "id"], ["1"]),  # equal fields in another file
        ("pmt_txn", 3, ["id", "amount"], ["3", "1,000"]),
        ("pmt_txn", 3, ["id", "amount"], ["4", "N/A"]),
    ]
    quarantine, ledger = f"file:{tmp_path}/quarantine", Ledger(f"file:{tmp_path}/ledger", spark=spark)
    set_aside(spark.createDataFrame(lines, "source_table string, file_id long, columns array<string>, fields array<string>"), quarantine)
    targets = {name: f"file:{tmp_path}/out/{name}" for name in ("a", "pmt_txn")}

    def run(table, hour):
        done = replay(spark, quarantine, table, landing_line_fault(["a", "pmt_txn"]), targets, ledger, at(hour))
        return sorted(((r.source_table, r.file_id, r.outcome, r.fields) for r in done.collect()), key=str)

    def rows(name):
        return sorted((tuple(r) for r in read_target(spark, targets[name], ledger).select("id", *(["v"] if name == "a" else ["amount"])).collect()), key=str)

    return run, rows


def test_corrected_lines_are_reloaded_once(spark, zone):
    run, rows = zone
    first = fixes(
        spark,
        (1, 1, ["1"], ["1", "late"], 2),
        (2, 1, ["1"], ["1", "old"], 1),
        (3, 1, ["1"], ["1", ""], 2),  # the same time: the larger id counts
        (4, 1, ["2", None, ""], None, 1),
        (5, 3, ["3", "1,000"], ["3", "1 000"], 1),
        (6, 3, ["4", "N/A "], ["4", "0"], 1),  # not the same text
    )
    assert run(first, 5) == [
        ("a", 1, "dropped", None),
        ("a", 1, "reloaded", ["1", ""]),
        ("a", 1, "reloaded", ["1", ""]),
        ("a", 2, "waiting", None),
        ("pmt_txn", 3, "rejected", None),
        ("pmt_txn", 3, "waiting", None),
    ]
    assert rows("a") == [("1", None), ("1", None)]
    assert [outcome for _, _, outcome, _ in run(first, 6)] == ["waiting", "rejected", "waiting"]
    assert rows("a") == [("1", None), ("1", None)]
    more = first.unionByName(fixes(spark, (7, 2, ["1"], ["x", "5"], 7), (8, 3, ["3", "1,000"], ["3", "1000"], 7)))
    assert [outcome for _, _, outcome, _ in run(more, 8)] == ["reloaded", "reloaded", "waiting"]
    assert rows("a") == [("1", None), ("1", None), ("5", "x")]
    assert rows("pmt_txn") == [("3", "1000")]


def test_a_broken_replay_changes_nothing(spark, zone, monkeypatch):
    run, rows = zone
    table = fixes(spark, (1, 2, ["1"], ["x", "5"], 1))
    with monkeypatch.context() as patch:
        patch.setattr("lakeload.plans.quarantine.read_partitions", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(table, 5)
    assert [outcome for _, _, outcome, _ in run(table, 6)].count("reloaded") == 1
    assert rows("a") == [("5", "x")]
