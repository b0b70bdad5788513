"""Reports from page envelopes against a plain-Python reading of the same pages."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from compare import data_dir, rows_of
from page_reader import accepted_records, load_pages, text_of

from fleetrecon.plans import page_reports
from fleetrecon.plans.report import REPORT_COLUMNS

FOLDERS = ["sf0.001", "odd"]


def _tables(folder, pages="feed_pages"):
    recs = accepted_records(load_pages(os.path.join(data_dir(folder), f"{pages}.parquet")))
    t = defaultdict(lambda: defaultdict(list))
    keys = defaultdict(lambda: defaultdict(set))
    for cust, feed, _, _, seq, rec in recs:
        row = {k: text_of(v) for k, v in rec.items()}
        row["seq"] = seq
        t[feed][cust].append(row)
        keys[feed][cust].update(rec)
    return t, keys


def _first(rows, key):
    out = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        out.setdefault(r.get(key), r)
    return out


def _name(dev):
    h = dev.get("hostname")
    return h if h is not None and h != "" else dev.get("sysName")


def expected_full(folder, pages="feed_pages"):
    t, keys = _tables(folder, pages)
    out = Counter()
    for cust, hw_rows in t["hardware"].items():
        if "serialNumber" not in keys["hardware"][cust]:
            continue
        devs = _first(t["network_elements"][cust], "neInstanceId")
        cons = _first(t["coverage"][cust], "serialNumber")
        nb, nc = Counter(), Counter()
        for b in t["advisory_bulletins"][cust]:
            nb[b.get("securityAdvisoryInstanceId")] += 1
            nc[b.get("securityAdvisoryInstanceId")] += b.get("securityImpactRating") == "Critical"
        tot, crit = Counter(), Counter()
        for a in t["advisories"][cust]:
            ne, aid = a.get("neInstanceId"), a.get("securityAdvisoryInstanceId")
            if ne is None:
                continue
            tot[ne] += max(nb[aid], 1) if aid is not None else 1
            crit[ne] += nc[aid] if aid is not None else 0
        notices = _first(t["eol_notices"][cust], "hwInstanceId")
        bulls = _first(t["eol_bulletins"][cust], "hwEolInstanceId")
        use_pid = "productId" in keys["hardware"][cust]
        for h in hw_rows:
            d = devs.get(h.get("neInstanceId"), {})
            c = cons.get(h.get("serialNumber"), {})
            ne = h.get("neInstanceId")
            n = notices.get(h.get("hwInstanceId"))
            eid = n.get("hwEolInstanceId") if n else None
            b = bulls.get(eid, {}) if eid is not None else {}
            vals = {
                "Telemetry": "Connected", "Name": _name(d) if d else None,
                "Product_ID": h.get("productId") if use_pid else h.get("basePid"),
                "Product_Description": h.get("productDescription"),
                "Advisories": tot[ne] if ne is not None and ne in tot else None,
                "Critical_Security_Advisories": crit[ne] if ne is not None and ne in tot else None,
                "Location": d.get("sysLocation"), "Coverage_Status": c.get("coverageStatus"),
                "Software_Type": d.get("swType"), "Software_Release": d.get("swVersion"),
                "IP_Address": d.get("ipAddress"), "Contract_Number": c.get("contractNumber"),
                "Managed_By": d.get("collectorId"), "Coverage_End_Date": c.get("coverageEndDate"),
                "Support_Coverage": c.get("serviceLevel"), "CX_Level": c.get("serviceProgram"),
                "Last_Date_of_Support": b.get("lastDateOfSupport"),
                "End_of_Software_maintenance": b.get("eoSwMaintenanceReleasesDate"),
                "Product_Family": h.get("productFamily"), "Product_Type": h.get("productType"),
                "Serial_Number": h.get("serialNumber"), "Asset_Type": "Hardware"}
            out[(cust, h["seq"], *[vals.get(col) for col in REPORT_COLUMNS])] += 1
    return out


def expected_bridged(folder):
    t, keys = _tables(folder)
    out = Counter()
    for cust, hw_rows in t["hardware"].items():
        if "serialNumber" not in keys["hardware"][cust]:
            continue
        cand = []
        for rank, feed in enumerate(("hardware", "coverage")):
            for r in t[feed][cust]:
                if r.get("neInstanceId") is not None and r.get("serialNumber") is not None:
                    cand.append((rank, r["seq"], r["neInstanceId"], r["serialNumber"]))
        bridge = {}
        for _, _, ne, sn in sorted(cand):
            bridge.setdefault(ne, sn)
        devs = _first([r for r in t["network_elements"][cust]
                       if r.get("neInstanceId") is not None], "neInstanceId")
        by_serial = defaultdict(list)
        for ne, d in devs.items():
            if ne in bridge:
                by_serial[bridge[ne]].append((ne, d))
        cons = _first(t["coverage"][cust], "serialNumber")
        use_base = "basePid" in keys["hardware"][cust]
        for h in hw_rows:
            c = cons.get(h.get("serialNumber"), {})
            matches = by_serial.get(h.get("serialNumber"), []) or [(None, {})]
            for ne, d in matches:
                vals = {
                    "Telemetry": "Connected", "Name": _name(d) if d else None,
                    "Product_ID": h.get("basePid") if use_base else h.get("productId"),
                    "Product_Description": h.get("itemDescription"),
                    "Coverage_Status": c.get("coverageStatus"), "Software_Type": d.get("swType"),
                    "Software_Release": d.get("swVersion"), "IP_Address": d.get("ipAddress"),
                    "Contract_Number": c.get("contractNumber"),
                    "Coverage_End_Date": c.get("coverageEndDate"),
                    "Support_Coverage": c.get("serviceLevel"),
                    "Last_Date_of_Support": h.get("ldosDate"),
                    "End_of_Software_maintenance": h.get("eosmDate"),
                    "Product_Family": h.get("productFamily"), "Product_Type": h.get("productType"),
                    "Serial_Number": h.get("serialNumber"), "Asset_Type": "Hardware"}
                out[(cust, h["seq"], ne, *[vals.get(col) for col in REPORT_COLUMNS])] += 1
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_full_report_from_pages(spark, folder):
    got = page_reports.full_report_from_pages(spark, data_dir(folder))
    assert got.columns == ["customerId", "seq", *REPORT_COLUMNS]
    assert rows_of(got) == expected_full(folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bridged_report_from_pages(spark, folder):
    got = page_reports.bridged_report_from_pages(spark, data_dir(folder))
    assert got.columns == ["customerId", "seq", "bridgedElementId", *REPORT_COLUMNS]
    assert rows_of(got) == expected_bridged(folder)
