"""Plain-Python statements of the page-chain rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _text(item, k):
    v = item.get(k)
    return v if isinstance(v, str) else None


def _int(item, k):
    v = item.get(k)
    if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63:
        return v
    return None


def _bool(item, k):
    v = item.get(k)
    return v if isinstance(v, bool) else None


def _date(item, k):
    v = _text(item, k)
    if v is None or not _ISO.match(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


EPISODE_FIELDS = [
    ("id", _text),
    ("name", _text),
    ("description", _text),
    ("release_date", _date),
    ("duration_ms", _int),
    ("language", _text),
    ("explicit", _bool),
    ("type", _text),
]


def _load(body):
    try:
        return json.loads(body)
    except (ValueError, TypeError):
        return None


def walk(pages: pd.DataFrame):
    """(report rows, item rows) following the documented chain rules."""
    report, items = [], []
    pages = pages.sort_values(["fetched_at", "page_no"], kind="stable")
    by_show: dict[str, dict] = {}
    for r in pages.itertuples(index=False):
        by_show.setdefault(r.show_id, {}).setdefault(r.page_url, r)
    for show, pm in by_show.items():
        starts = [r for r in pm.values() if r.page_no == 0]
        if not starts:
            report.append((show, "no_first_page", 0, len(pm)))
            continue
        url, seen, order, status = starts[0].page_url, set(), [], None
        while status is None:
            if url in seen:
                status = "cycle"
                break
            seen.add(url)
            body = _load(pm[url].body)
            if body is None:
                status = "bad_json"
            elif not isinstance(body, dict) or not isinstance(body.get("items"), list):
                status = "missing_items"
            elif "next" not in body:
                status = "missing_next"
            else:
                order.append((url, body))
                nxt = body["next"]
                if nxt is None:
                    status = "ok"
                else:
                    nxt = nxt if isinstance(nxt, str) else json.dumps(nxt)
                    if nxt not in pm:
                        status = "broken_link"
                    else:
                        url = nxt
        report.append((show, status, len(seen), len(pm)))
        if status == "ok":
            for pos, (_, body) in enumerate(order):
                for ipos, item in enumerate(body["items"]):
                    if isinstance(item, dict) and item:
                        items.append((show, pos, ipos, *[fn(item, k) for k, fn in EPISODE_FIELDS]))
    return report, items
