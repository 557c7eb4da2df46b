"""Rule shortlists, random-walk suggestions and monthly refreshes against brute force on made-up baskets."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from basketry.operators.mining import mine
from basketry.operators.rules import association_rules
from basketry.operators.shortlist import rule_shortlist
from basketry.operators.walks import walk_scores, walk_suggestions
from basketry.plans.monthly import baskets_by_loading, refresh_month, refresh_months
from tests.compare import assert_same_rows

RULES = "antecedent array<int>, consequent int, confidence double"


def test_shortlist_picks_greedily(spark):
    rng = random.Random(3)
    users = [(n, [i for i in range(1, 13) if rng.random() < 0.4]) for n in range(150)]
    users += [(200 + n, [1, 2, 3]) for n in range(9)] + [(300, [])]
    rules = {(tuple(sorted(rng.sample(range(1, 13), rng.choice([1, 2, 2, 3])))), rng.randint(1, 12)) for _ in range(60)}
    # Few different confidences, so that ties occur.
    rules = [(list(x), y, rng.choice([0.8, 0.9])) for x, y in sorted(rules) if y not in x]
    open_users, expected = {n: set(held) for n, held in users}, []
    while True:
        serves = lambda x, y: [n for n, held in open_users.items() if set(x) <= held and y not in held]
        x, y, c = min(rules, key=lambda r: (-len(serves(r[0], r[1])), -r[2], str(r[1]), r[0]))
        if not (found := serves(x, y)):
            break
        expected.append((len(expected), x, y, c, len(found)))
        for n in found:
            del open_users[n]
    assert len(expected) > 3
    table = spark.createDataFrame(users, "user_no long, items array<int>")
    got = rule_shortlist(table, spark.createDataFrame(rules, RULES), "user_no").collect()
    assert_same_rows([tuple(r) for r in got], expected)
    assert rule_shortlist(table, spark.createDataFrame([], RULES), "user_no").count() == 0
    assert rule_shortlist(table.limit(0), spark.createDataFrame(rules, RULES), "user_no").count() == 0


def test_walks_match_the_solved_equations(spark):
    rng = random.Random(8)
    training = [[f"p{i}" for i in range(12) if rng.random() < 0.6 / (1 + i / 3)] for _ in range(40)]
    # A chain that leads far from the popular items, and items that no popular one is connected to.
    training = [b for b in training if b] + [["p1", "c1"], ["c1", "c2"], ["c2", "c3"], ["lone", "other"]]
    items = sorted({i for b in training for i in b})
    at = {item: n for n, item in enumerate(items)}
    step = np.zeros((len(items), len(items)))
    for item in items:
        holding = [b for b in training if item in b]
        for b in holding:
            for other in b:
                step[at[item], at[other]] += 1 / len(holding) / len(b)
    share = 0.15 * np.linalg.inv(np.eye(len(items)) - 0.85 * step)

    popular = ["p0", "p1", "p2"]
    table = spark.createDataFrame(list(enumerate(training)), "id long, items array<string>")
    scores = walk_scores(table, "id", popular)
    found = {r["item"]: r["scores"] for r in scores.collect()}
    assert set(found) == set(items)
    for item in items:
        assert found[item] == pytest.approx([share[at[item], at[p]] for p in popular], rel=1e-3)
    assert found["lone"] == [0, 0, 0]
    # Room to broadcast five items only, and none at all.
    for limit in (15, 0):
        few = {r["item"]: r["scores"] for r in walk_scores(table, "id", popular, broadcast_limit=limit).collect()}
        assert set(few) == set(items)
        assert all(few[item] == pytest.approx(found[item], rel=1e-6) for item in items)

    test = [["p0", "p1", "p5"], ["p5", "p0", "p1", "new"], ["p0", "p1", "p2"], ["p2"], ["p2", "new"], ["p1", "lone"], ["c3", "p0"], ["new"]]
    rows = walk_suggestions(spark.createDataFrame(list(enumerate(test)), "id long, items array<string>"), "id", popular, scores).collect()
    assert len(rows) == sum(p in b for b in test for p in popular)
    by_rest = {}
    for r in rows:
        rest = frozenset(i for i in test[r["id"]] if i != r["hidden"] and i in at)
        expected = {p: np.mean([share[at[i], at[p]] for i in rest]) for p in popular if p not in rest} if rest else {}
        if max(expected.values(), default=0) < 1e-12:
            assert (r["suggested"], r["score"]) == (None, None)
            continue
        assert expected[r["suggested"]] >= 0.999 * max(expected.values())
        assert r["score"] == pytest.approx(expected[r["suggested"]], rel=1e-3)
        assert by_rest.setdefault(rest, r["score"]) == r["score"]


SUPPORT, CONFIDENCE = 0.2, 0.6
ROWS = "basket_id long, item_code string, ts timestamp_ntz, loaded_at timestamp_ntz"


def _item_rows():
    """Rows of made-up baskets over three months; some load late, have no time or no code."""
    rng, rows = random.Random(4), []
    for basket in range(150):
        time = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(89 * 24 * 60))
        for code in [c for c in "abcdef" if rng.random() < 0.55] or [None]:
            late = dt.timedelta(days=rng.choice([0, 0, 0, 10, 25]), hours=1)
            ts = None if rng.random() < 0.1 else time + dt.timedelta(seconds=rng.randrange(90))
            rows.append((basket, code, ts, time + late))
    # At the edges of a month: timed in January, known just too late and just in time.
    edge = dt.datetime(2026, 2, 1)
    tick = dt.timedelta(microseconds=1)
    return rows + [(900, "a", edge - tick, edge), (901, "b", edge - tick, edge - tick), (902, "a", edge, edge)]


def _suggestions(spark, rows):
    """Brute force: each basket's best rule among those its month began with."""
    def baskets(rows):
        held, times = {}, {}
        for basket, code, ts, _ in rows:
            held.setdefault(basket, set()).update({code} - {None})
            times.setdefault(basket, []).extend([ts] if ts else [])
        return {b: (held[b], min(times[b]).date().replace(day=1)) for b in held if held[b] and times[b]}

    every, rules = baskets(rows), {}
    for month in sorted({m for _, m in every.values()}):
        before = (month - dt.timedelta(days=1)).replace(day=1)
        start = dt.datetime.combine(month, dt.time())
        training = [(b, sorted(h)) for b, (h, m) in baskets([r for r in rows if r[3] < start]).items() if m == before]
        itemsets = mine(spark.createDataFrame(training, "id long, items array<string>"), SUPPORT).itemsets
        rules[month] = association_rules(itemsets, CONFIDENCE).collect()
    best = lambda held, month: min(((-c, y) for x, y, c in rules[month] if set(x) <= held and y not in held), default=(0, None))[1]
    return [(b, month, best(held, month)) for b, (held, month) in every.items()]


def test_monthly_refresh(spark, tmp_path):
    rows, store = _item_rows(), str(tmp_path)
    expected = _suggestions(spark, rows)
    got = refresh_months(spark.createDataFrame(rows, ROWS), store, SUPPORT, CONFIDENCE).collect()
    assert_same_rows([tuple(r) for r in got], expected)
    assert len({item for _, _, item in expected}) > 2
    assert all(item is None for _, month, item in expected if month == dt.date(2026, 1, 1))

    # A rerun of February with fewer rows replaces its own rules and suggestions alone.
    kept = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet") if "month=2026-02-01" not in str(p)}
    fewer = [r for r in rows if r[0] % 2 or r[0] >= 900]
    refresh_month(baskets_by_loading(spark.createDataFrame(fewer, ROWS)), dt.date(2026, 2, 1), store, SUPPORT, CONFIDENCE)
    february = [tuple(r) for r in spark.read.parquet(f"{store}/suggestions/month=2026-02-01").collect()]
    assert_same_rows(february, [(b, item) for b, month, item in _suggestions(spark, fewer) if month == dt.date(2026, 2, 1)])
    assert kept == {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet") if "month=2026-02-01" not in str(p)}


def test_monthly_refresh_without_baskets(spark, tmp_path):
    found = refresh_months(spark.createDataFrame([], ROWS), str(tmp_path), SUPPORT, CONFIDENCE)
    assert found.columns == ["basket_id", "month", "item_code"] and found.count() == 0
