"""The agreement check against both reports computed by their DuckDB SQL."""

from __future__ import annotations

from collections import Counter

import pytest
from compare import data_dir, duckdb_rows, rows_of

from fleetrecon.plans import reports

COLUMNS = ["customerId", "seq", "Serial_Number", "bridgedElementId", "differs", "full_name",
           "bridged_name", "full_ip", "bridged_ip", "full_contract", "bridged_contract"]

AGREEMENT_FROM_REPORTS = f"""
WITH f AS (SELECT DISTINCT * FROM ({reports.FULL_REPORT_SQL})),
b AS (SELECT DISTINCT * FROM ({reports.BRIDGED_REPORT_SQL})),
j AS (
  SELECT f.customerId, f.seq, f.Serial_Number, b.bridgedElementId,
         concat_ws(',',
           CASE WHEN f.Name IS DISTINCT FROM b.Name THEN 'name' END,
           CASE WHEN f.IP_Address IS DISTINCT FROM b.IP_Address THEN 'ip_address' END,
           CASE WHEN f.Contract_Number IS DISTINCT FROM b.Contract_Number THEN 'contract' END)
           AS differs,
         f.Name AS full_name, b.Name AS bridged_name, f.IP_Address AS full_ip,
         b.IP_Address AS bridged_ip, f.Contract_Number AS full_contract,
         b.Contract_Number AS bridged_contract
  FROM f JOIN b ON f.customerId = b.customerId AND f.seq = b.seq)
SELECT * FROM j WHERE differs <> ''
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_agreement_matches_both_reports(spark, folder):
    base = data_dir(folder)
    got = reports.report_agreement(spark, base)
    assert got.columns == COLUMNS
    want = duckdb_rows(AGREEMENT_FROM_REPORTS, base, COLUMNS)
    assert rows_of(got) == want
    assert sum(want.values()) > 0
    assert all(n == 1 for n in Counter(rows_of(got)).values())
