"""Row-set comparison helpers for tests (order-insensitive, float-tolerant)."""

from __future__ import annotations

import math


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _key(row):
    return repr(tuple(("" if v is None else type(v).__name__, repr(v) if not isinstance(v, float) else f"{v:.9g}") for v in row))


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}; first extra: {sorted(set(a) ^ set(e), key=repr)[:3]}"
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not bad, f"{label}: {len(bad)} differing rows, e.g. {bad[:3]}"
