"""A plain-Python sequential page reader, the brute-force reference for page jobs."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq

SEQ_STRIDE = 1000


def _obj(body):
    try:
        v = json.loads(body)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def status_of(body) -> str:
    env = _obj(body)
    if env is None:
        return "unparsable"
    data = env.get("data")
    if not isinstance(data, list):
        return "no_data"
    if not data:
        return "empty_data"
    return "ok"


def declared_pages(env) -> int:
    pag = env.get("pagination")
    if isinstance(pag, dict) and pag.get("pages") is not None:
        try:
            return int(str(pag["pages"]))
        except ValueError:
            return 1
    return 1


def load_pages(path):
    """{(customerId, feed): {page: (fetchedAt, body)}} with copies removed."""
    t = pq.read_table(path).to_pylist()
    feeds = defaultdict(dict)
    for r in t:
        feeds[(r["customerId"], r["feed"])][r["page"]] = (r["fetchedAt"], r["body"])
    return feeds


def read_feed(pages: dict):
    """(accepted page numbers, truncated) for one feed's landed pages."""
    accepted = []
    k = 1
    while True:
        if k not in pages:
            return accepted, True
        body = pages[k][1]
        st = status_of(body)
        if st != "ok":
            return accepted, st == "unparsable"
        accepted.append(k)
        if k >= declared_pages(_obj(body)):
            return accepted, False
        k += 1


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def accepted_records(feeds):
    """[(customerId, feed, page, position, seq, record dict)] of accepted pages."""
    out = []
    for (cust, feed), pages in feeds.items():
        accepted, _ = read_feed(pages)
        for k in accepted:
            data = _obj(pages[k][1])["data"]
            for pos, rec in enumerate(data):
                out.append((cust, feed, k, pos, k * SEQ_STRIDE + pos, rec))
    return out
