"""Comparing DataFrames with expected rows, independent of order."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


def bag(rows, columns=None):
    out = Counter()
    for r in rows:
        vals = [r[c] for c in columns] if columns else list(r)
        out[tuple(norm(v) for v in vals)] += 1
    return out


def diff(actual: Counter, expected: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    return f"missing={missing} extra={extra}"
