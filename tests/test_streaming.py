"""Streaming jobs over small made-up landings, stopped and restarted midway."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import data_dir, rows_of

from fleetrecon.plans.advisories import device_advisory_counts
from fleetrecon.plans.lookups import CONTRACT_COLUMNS, first_contracts
from fleetrecon.plans.reports import bridged_report, full_report
from fleetrecon.sources.tables import FEEDS, read_table
from fleetrecon.streaming import jobs as S
from fleetrecon.streaming.sinks import KeyedTable

COVERAGE = ("customerId bigint, seq bigint, fetchedAt timestamp, neInstanceId bigint, "
            "serialNumber string, contractNumber string, coverageEndDate string, "
            "coverageStatus string, serviceLevel string, serviceProgram string")
ADVISORIES = ("customerId bigint, seq bigint, fetchedAt timestamp, neInstanceId bigint, "
              "securityAdvisoryInstanceId bigint, vulnerabilityStatus string")
BULLETINS = "securityAdvisoryInstanceId bigint, seq bigint, securityImpactRating string"


def _t(day):
    return dt.datetime(2026, 1, day)


def _run(spark, batches, start, scratch):
    """Land each batch of rows as a file; run the query after each landing."""
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for rows, schema in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream, out, ckpt).awaitTermination()
    return out


def test_first_contract_keeps_lowest_seq_across_restarts(spark, scratch):
    # contract lines made up for the test; seq 1 lands last and must win
    first = [(1, 5, _t(1), 10, "S1", "C5", None, "ACTIVE", None, None),
             (1, 6, _t(1), 11, None, "C6", None, None, None, None),
             (1, 7, _t(2), 12, "S2", "C7", None, "EXPIRED", None, None)]
    second = [(1, 1, _t(3), 10, "S1", "C1", None, "SIGNED", None, None),
              (1, 7, _t(2), 12, "S2", "C7", None, "EXPIRED", None, None),
              (2, 2, _t(3), 10, "S1", "C2", None, None, None, None),
              (1, 3, _t(4), 13, None, "C3", None, None, None, None)]
    out = _run(spark, [(first, COVERAGE), (second, COVERAGE)], S.start_first_contract, scratch)
    got = S.read_first_contract(spark, out)
    everything = spark.createDataFrame(first + second, COVERAGE)
    want = first_contracts(everything).select("customerId", "serialNumber", "seq",
                                              *CONTRACT_COLUMNS)
    assert rows_of(got) == rows_of(want)


def test_advisory_rollup_counts_each_row_once(spark, scratch):
    bulletins = spark.createDataFrame([(100, 1, "Critical"), (100, 2, "Critical"),
                                       (101, 3, "High")], BULLETINS)
    a = [(1, 1, _t(1), 10, 100, "VUL"), (1, 2, _t(1), 10, 101, "VUL"),
         (1, 3, _t(1), None, 100, "VUL")]
    b = [(1, 4, _t(2), 10, 999, "VUL"), (1, 4, _t(2), 10, 999, "VUL"),
         (2, 1, _t(2), 10, None, "POTVUL")]
    out = _run(spark, [(a, ADVISORIES), (b, ADVISORIES)],
               lambda s, o, c: S.start_advisory_rollup(s, bulletins, o, c), scratch)
    got = S.read_advisory_rollup(spark, out)
    want = device_advisory_counts(spark.createDataFrame(a + b, ADVISORIES), bulletins)
    assert rows_of(got) == rows_of(want)
    assert {(r["customerId"], r["advisories"], r["critical"]) for r in got.collect()} == \
        {(1, 5, 2), (2, 1, 0)}


def test_critical_alerts_once_per_pair(spark, scratch):
    bulletins = spark.createDataFrame([(100, 1, "Critical"), (100, 2, "critical"),
                                       (101, 3, "Critical ")], BULLETINS)
    a = [(1, 1, _t(1), 10, 100, "VUL"), (1, 2, _t(1), 11, 101, "VUL")]
    b = [(1, 3, _t(2), None, 100, "VUL")]
    out = _run(spark, [(a, ADVISORIES), (b, ADVISORIES)],
               lambda s, o, c: S.start_critical_findings(s, bulletins, o, c), scratch)
    got = S.read_critical_findings(spark, out).select("customerId", "seq", "bulletinSeq")
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1), (1, 3, 1)]


PAGES = "customerId bigint, feed string, page int, fetchedAt timestamp, body string"


def _page(number, pages=3, data=("a", "b")):
    records = ", ".join(f'{{"hwInstanceId": {number}, "name": "{x}"}}' for x in data)
    return f'{{"data": [{records}], "pagination": {{"pages": {pages}}}}}'


def _page_batches():
    """Pages made up for the test: late, torn and then fetched again, beyond the end, and landed twice."""
    return [
        [(1, "hardware", 2, _t(1), _page(2)), (1, "hardware", 3, _t(1), _page(3)), (1, "coverage", 1, _t(1), '{"data": [{'),
         (2, "hardware", 1, _t(1), _page(1, pages=1)), (2, "hardware", 2, _t(1), _page(2))],
        [(1, "hardware", 1, _t(2), _page(1)), (1, "hardware", 4, _t(2), _page(4)), (2, "hardware", 1, _t(2), _page(1, pages=1))],
        [(1, "coverage", 2, _t(3), _page(2, pages=2)), (3, "hardware", 1, _t(3), _page(1, data=()))],
        [(1, "coverage", 1, _t(4), _page(1, pages=2)), (1, "coverage", 1, _t(4), '{"data"')],
    ]


def test_landing_counts_take_the_best_copy_and_the_latest_time(spark, scratch):
    out = _run(spark, [(b, PAGES) for b in _page_batches()], S.start_landing_counts, scratch)
    got = {tuple(r)[:5]: r.last_fetched.day for r in S.read_landing_counts(spark, out).collect()}
    assert got == {(1, "hardware", 4, 0, 8): 2, (1, "coverage", 2, 0, 4): 4, (2, "hardware", 2, 0, 4): 2,
                   (3, "hardware", 1, 0, 0): 3}


def test_keyed_table_reads_one_base_and_the_changes_since(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ["k"], "k int, v string, gone boolean")
    want = {}
    for batch in range(12):
        rows = [(None if k == 9 else k, f"{batch}-{k}", batch % 5 == 4) for k in range(10) if batch == 0 or (k * 7 + batch) % 6 == 0]
        rows += rows[:1]  # a key may have several rows
        frame = spark.createDataFrame(rows, table.schema)
        table.write(frame, batch)
        if batch == 7:
            table.write(frame, batch)  # a replay changes nothing
        for k, *_ in rows:
            want.pop(k, None)
        for k, v, gone in rows:
            if not gone:
                want.setdefault(k, []).append(v)
        got = {}
        for r in table.rows(spark).collect():
            got.setdefault(r.k, []).append(r.v)
        assert got == want, batch
    base, changes = table._parts(spark, None, None)
    assert 2 * changes.count() <= max(base.count(), 1)


@pytest.mark.parametrize("refresh, report, feeds", [
    (S.FullReportRefresh, full_report, FEEDS), (S.BridgedReportRefresh, bridged_report, ("hardware", "network_elements", "coverage"))])
def test_large_batches_make_the_report_anew_and_small_ones_change_it(spark, scratch, refresh, report, feeds):
    tables = {f: read_table(spark, data_dir("sf0.001"), f) for f in feeds}
    job = refresh(f"{scratch}/out", S._schemas(tables))
    for batch, part in enumerate(("< 10", "BETWEEN 10 AND 18", "= 19")):  # a twentieth of the rows lands last
        job.process(S.feed_rows_stream({f: t.where(f"seq % 20 {part}") for f, t in tables.items()}), batch)
        assert job.report.changes.exists(spark) == (batch == 2)
    want = report(spark, data_dir("sf0.001"))
    assert rows_of(job.read(spark).select(want.columns)) == rows_of(want)
