"""Reports from stored pages against reports from landed tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from compare import data_dir, duckdb_rows, rows_of
from page_reader import load_pages, read_feed
from test_page_reports import _tables, expected_full

from fleetrecon.plans.changes import run_cutover_check
from fleetrecon.plans.report import REPORT_COLUMNS
from fleetrecon.plans.reports import FULL_REPORT_SQL


def first_items(rows, ids):
    """{(customer, item id): report values as text}, the lowest seq of each item."""
    found = {}
    for customer, seq, *values in sorted(rows, key=lambda r: r[:2]):
        item = ids.get((customer, seq))
        if item:
            found.setdefault((customer, item), ["" if v is None else str(v) for v in values])
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_differences_match_plain_python(spark, scratch, folder):
    base = data_dir(folder)
    feeds = load_pages(os.path.join(base, "tenant_pages.parquet"))
    customers = {c for c, _ in feeds}
    records, _ = _tables(folder, "tenant_pages")
    ids = {(c, r["seq"]): r.get("hwInstanceId") for c, rows in records["hardware"].items() for r in rows}
    pages = first_items(expected_full(folder, "tenant_pages"), ids)
    hardware = pq.read_table(os.path.join(base, "hardware.parquet")).to_pylist()
    ids = {(r["customerId"], r["seq"]): str(r["hwInstanceId"]) for r in hardware if r["customerId"] in customers}
    tables = first_items(duckdb_rows(FULL_REPORT_SQL, base, ["customerId", "seq", *REPORT_COLUMNS]), ids)

    want = {(*k, "pages only", None, None, None) for k in pages.keys() - tables.keys()}
    want |= {(*k, "tables only", None, None, None) for k in tables.keys() - pages.keys()}
    for k in pages.keys() & tables.keys():
        want |= {(*k, "value", name, a or None, b or None)
                 for name, a, b in zip(REPORT_COLUMNS, pages[k], tables[k], strict=True) if a != b}
    got = rows_of(run_cutover_check(spark, base, scratch))
    assert want and set(got) == want and sum(got.values()) == len(want)
    cut = {(r.customerId, r.feed) for r in spark.read.parquet(f"{scratch}/cut_short").collect()}
    assert cut == {k for k, p in feeds.items() if read_feed(p)[1]}
