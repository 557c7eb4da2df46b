"""URL rules, spelling variants and whitening against plain Python versions, odd rows included."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import spelling, url_filter, whitening
from basketry.llm.url_filter import UrlRule

PAGES = "page_id long, url string, host string, verdict int"


def plain_verdict(url, rules):
    """Host, path and first fitting rule by regular expressions, one rule after another."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    for rule in rules:
        rule_host, slash, rule_path = rule.address.partition("/")
        host_form, path_form = (
            "".join({"*": "(?s:.)*", "?": "(?s:.)"}.get(c, re.escape(c)) for c in part) for part in (rule_host, slash + rule_path)
        )
        if re.fullmatch(rf"(?s:.*)\.{host_form}", f".{host}") and re.match(path_form, path):
            return host, path, rule
    return host, path, None


def test_url_rules_match_one_by_one_search(spark):
    rng = random.Random(3)
    parts = ["a", "b", "ab", ".", "-", "/", "é", "A", "x" * 30]
    rules = url_filter.CRAWL_RULES + url_filter.UNWANTED_SITES + [
        UrlRule(rng.choice(["allow", "block"]), "".join(rng.choices([*parts, "*", "?"], k=rng.randint(1, 9)))) for _ in range(60)
    ]
    urls = ["http://" + "".join(rng.choices([*parts, "?", "#", "\n", "org", "example.org/es/"], k=rng.randint(0, 12))) for _ in range(1500)]
    urls += [None, "", "no scheme", "://", "http://EXAMPLE.org/en/1?x", "s://t://example.org/es/", "http://a.org", "http://my-casino.net/",
             "http://x/" + "b" * 20_000, "http://notorg/", "http://a.b/x.example.org/es/"] * 2
    pages = spark.createDataFrame([(i, u, "extra", 1) for i, u in enumerate(urls)], PAGES)
    rows = url_filter.judged_urls(pages, rules).collect()
    assert len(rows) == len(urls)
    ranked = url_filter.ranked(rules)
    for row in rows:
        host, path, rule = plain_verdict(urls[row["page_id"]], ranked)
        assert (row["host"], row["path"], row["rule"] or row["pattern"]) == (host, path, rule and rule.address)
        assert row["verdict"] == (rule.verdict if rule else "allow")
        assert row["rule"] is None or not set("*?") & set(row["rule"])
    assert url_filter.judged_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_filter.judged_urls(pages, [], "block").collect()} == {"block"}


def one_change(word, letters):
    """All texts that one inserted, deleted or replaced letter makes of ``word``."""
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def plain_variants(counts, commoner):
    rows = {}
    letters = {c for word in counts for c in word}
    for word, n in counts.items():
        near = {w for w in one_change(word, letters) if w in counts and w != word}
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        rows[word] = (n, len(near), best if best and counts[best] >= commoner * n else None)
    found = []
    for word, (n, near, form) in rows.items():
        root = word
        while rows[root][2]:
            root = rows[root][2]
        found.append((word, form, root, n, near, counts[form] if form else None))
    return sorted(found)


@pytest.mark.parametrize("tile_letters", [400, spelling.TILE_LETTERS])
def test_variants_match_brute_force(spark, tile_letters):
    rng = random.Random(5)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(700)}
    words |= {"same" + "".join(rng.choices("abc", k=4)) for _ in range(60)} | {"x" * 3000, "x" * 3001, "😀bc", "bc"}
    counts = {w: rng.choice([5, 5, 6, 30, 200, 1500]) for w in words}
    rows = [*counts.items(), (None, 9), ("", 9)]
    table = spark.createDataFrame([(w, n, "extra") for w, n in rows], "word string, n long, form string")
    found = spelling.spelling_variants(table, 5, tile_letters).collect()
    assert sorted(map(tuple, found)) == plain_variants(counts, 5)


def test_word_counts_match_brute_force(spark):
    rng = random.Random(6)
    vocabulary = ["Häuser", "größte", "window", "WINDOW", "windows", "short", "ÄRGERN", "a×b÷cde", "x" * 9000]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 80))) for _ in range(400)] + [None, "", "12 !"]
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 19 == 0 else run] += 1
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = spelling.word_counts(docs, 19).collect()
    assert sorted(map(tuple, found)) == sorted((w, n) for w, n in counts.items() if len(w) >= 6 and n >= 5)
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


def test_whitening_matches_a_local_one(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", 3)
    rng = np.random.default_rng(7)
    data = rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) + 1e5
    data[500:] = data[0]  # A vector that many rows share.
    odd = [None, [], [1.0] * 11, [None] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11]
    rows = [(i % 600, v.tolist(), 1) for i, v in enumerate(data)] + [(-1, v, 1) for v in odd]
    table = spark.createDataFrame(rows, "id long, v array<double>, block int")
    fit = whitening.whiten(table, "v", 5)
    centred = data - data.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(data))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    wanted = {tuple(v): w for v, w in zip(data.tolist(), centred @ vectors / np.sqrt(values))}
    found = fit.rows.collect()
    assert fit.n == len(found) == 700 and fit.rows.columns == ["id", "v", "block", "whitened"]
    got = np.array([r["whitened"] for r in found])
    want = np.array([wanted[tuple(r["v"])] for r in found])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-7)
    assert np.allclose(fit.explained, values / np.trace(centred.T @ centred / len(data)))
    assert whitening.identity_error(fit.rows, 5) < 1e-9


def test_whitening_of_flat_and_empty_tables(spark):
    schema = "id long, v array<double>"
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(5)], schema)
    fit = whitening.whiten(line, "v")
    assert all(r["whitened"][0] is not None and r["whitened"][1:] == [None, None] for r in fit.rows.collect())
    one = whitening.whiten(line.limit(1), "v")
    assert [r["whitened"] for r in one.rows.collect()] == [[None] * 3] and one.explained == [None] * 3
    assert whitening.whiten(line.limit(0), "v").rows.count() == 0


def test_embedding_deviations_are_exact(spark, odd):
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect() if r["embedding"]}
    whole = {i: [int(np.floor(1024 * float(c))) + 100_000 for c in v] for i, v in vectors.items()}
    sums = [sum(c) for c in zip(*whole.values())]
    rows = whitening.embeddings_whitened(spark, odd)
    found = {r["vec_id"]: r["deviation"] for r in rows.where("component = 8").collect()}
    assert found == {i: sum((len(whole) * c - s) ** 2 for c, s in zip(x, sums)) for i, x in whole.items()}
    assert rows.count() == 8 * len(whole) and rows.agg(F.max("identity_error")).first()[0] < 1e-9
