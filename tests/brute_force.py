"""Pricing on small tables in plain Python, with exact fractions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

PREFIXES = ("AT", "BT", "AA")
POSITIONS = {"left", "feed", "right", "bottom", "gallery", "top", "partnership", "right1", "header", "belly", "map", "mid", "bot", "img"}


class Row(NamedTuple):
    log_id: int
    date: dt.date
    adunit: str
    context: tuple
    features: tuple
    upr: float
    cost: int
    placement: tuple


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def placement(adunit: str) -> tuple | None:
    parts = adunit.split("/")
    n, last = len(parts) - 1, parts[-2:]
    if n == 5:
        return tuple(last)
    if not 2 <= n <= 4:
        return None
    return (last[0] if last[0][:2] in PREFIXES else "not_available", last[1] if last[1].lower() in POSITIONS else "not_available")


def holidays(folder: str) -> set:
    return {r["date"] for r in table(folder, "public_holidays")}


def calendar(date: dt.date, free: set, day: int | None = None) -> tuple:
    day = date.weekday() if day is None else day
    return day, "yes" if date in free else "no", "yes" if day > 5 else "no"


def usable_rows(folder: str, exported_day: bool = False) -> list[Row]:
    """Distinct usable rows of the log; the placement is None where it doesn't parse."""
    free, out = holidays(folder), {}
    for r in table(folder, "feedback_log"):
        values = [r[c] for c in ("date", "hour", "adunit", "upr", "yield", "fill_rate")]
        if None in values or any(v != v for v in values) or exported_day and r["day"] is None:
            continue
        day, holiday, weekend = calendar(r["date"], free, r["day"] if exported_day else None)
        where = placement(r["adunit"])
        cost = -int(np.rint(r["yield"] * r["fill_rate"] * 1e4))
        out[r["log_id"]] = Row(r["log_id"], r["date"], r["adunit"], (r["adunit"], r["hour"], day, holiday, weekend), (day, r["hour"], holiday, weekend, *(where or (None, None))), r["upr"], cost, where)
    return list(out.values())


def costs(rows: list[Row], group, weight=lambda r: 1, counted: list[Row] | None = None) -> dict:
    """(group, upr) to (exact cost, rows); propensities are counted on ``counted``, by default on ``rows``."""
    of_price, of_context = Counter(), Counter()
    for r in counted or rows:
        of_price[r.context, r.upr] += weight(r)
        of_context[r.context] += weight(r)
    amount, total, n = defaultdict(Fraction), defaultdict(Fraction), Counter()
    for r in rows:
        inverse = Fraction(of_context[r.context], of_price[r.context, r.upr]) * weight(r)
        key = group(r), r.upr
        amount[key] += r.cost * inverse
        total[key] += inverse
        n[key] += 1
    return {k: (amount[k] / total[k] / 10000, n[k]) for k in amount}


def cheapest(cost: dict) -> dict:
    """Group to (cost, upr, rows) of its cheapest price, ties to the lower one."""
    best = {}
    for (group, upr), (value, n) in cost.items():
        best[group] = min(best.get(group, (value, upr, n)), (value, upr, n))
    return best


def policy(rows: list[Row], weight=lambda r: 1) -> tuple[dict, tuple]:
    """Choices per feature combination, and the fallback, over rows whose placement parses."""
    rows = [r for r in rows if r.placement]
    return cheapest(costs(rows, lambda r: r.features, weight)), cheapest(costs(rows, lambda r: None, weight))[None]


def contexts(folder: str) -> dict:
    """Distinct complete (date, adunit, hour) with their features."""
    free, out = holidays(folder), {}
    for r in table(folder, "scoring_contexts"):
        if None not in (r["date"], r["adunit"], r["hour"]):
            day, holiday, weekend = calendar(r["date"], free)
            out[r["date"], r["adunit"], r["hour"]] = (day, r["hour"], holiday, weekend, *(placement(r["adunit"]) or (None, None)))
    return out


def slots(priced: dict) -> dict:
    """(date, adunit, hour, day) to price, reduced to (adunit, day, hour) to (date, price) of the earliest date."""
    out = {}
    for (date, adunit, hour, day), upr in sorted(priced.items(), key=lambda x: x[0][0]):
        out.setdefault((adunit, day, hour), (date, upr))
    return out
