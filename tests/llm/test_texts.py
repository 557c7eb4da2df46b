"""Text operators against brute force, round trips and held-out rows, odd rows included."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from basketry.llm import bpe, components, decontaminate, licenses, quality, simhash, toxicity
from basketry.llm.labelled import labelled_texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id long, text string, score int, fp string"


def docs_of(spark, texts):
    """Rows with ids 0, 1, ... and extra columns named like columns that operators make."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS)


def rare_rows(spark):
    """Nulls, empty, blank and very long texts, repeated rows and ids."""
    texts = [(1, None), (1, None), (None, "a b c d"), (2, ""), (3, " \n\t "), (4, "word " * 60_000), (5, "x" * 300_000)]
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], DOCS)


def test_token_ids_equal_those_of_a_known_encoder():
    ranks = bpe.read_ranks(bpe.ranks_path())
    known = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder, vocabulary = bpe.Encoder(ranks), bpe.Vocabulary(ranks)
    rng = random.Random(1)
    letters = " '  \n\t'strevmld!a9é 　²😀日́-"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += [None, "", "ab" * 3000 + "!" * 999, " " * 5000, "<|endoftext|>"]
    for text, ids in zip(texts, bpe.encode_texts(texts, encoder)):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text or "")
        assert vocabulary.decode(ids, vocabulary.offsets(ids)) == (text or "").encode()


def test_token_digests_of_rare_rows(spark):
    rows = bpe.token_digests(rare_rows(spark), bpe.ranks_path())
    assert rows.count() == 7
    same = rows.join(rare_rows(spark).select("doc_id", "text"), "doc_id").where(
        F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    )
    assert same.select("doc_id").distinct().count() == 5


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", "one", "ONE", "two words"]
    for _ in range(30):
        base = rng.choices(vocabulary, k=rng.randint(3, 300))
        for _ in range(5):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == group


def test_crowded_cells_are_cut_without_losing_links(spark):
    # All values lie within two bits of zero, so every one is linked to it.
    values = [0] + [1 << a | 1 << b for a in range(24) for b in range(a + 1)]
    signed = spark.createDataFrame([(v,) for v in values], "fp long")
    links = simhash.close_pairs(signed, chunk_members=7).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= 4 for r in links)
    reached, border = {0}, [0]
    while border:
        one = border.pop()
        new = {r["a"] ^ r["b"] ^ one for r in links if one in (r["a"], r["b"])} - reached
        reached |= new
        border += new
    assert reached == set(values)


def test_cell_rows_are_not_broadcast(spark):
    # A fingerprint has 70 cell rows, which Spark takes for as small as the fingerprint itself.
    links = simhash.close_pairs(spark.range(50).select(F.col("id").alias("fp")))
    assert links.count() == len({(r["a"], r["b"]) for r in links.collect()})
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_no_table_that_grows_with_the_documents_is_broadcast(spark):
    docs = spark.createDataFrame([(i, f"some words of text number {i % 7}") for i in range(20)], "doc_id long, text string")
    links = spark.createDataFrame([(2, 1), (3, 2), (4, 3)], "u long, v long")
    for table in (simhash.near_duplicates(docs), components._large_star(links), components._small_star(links)):
        assert table.count()
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()


def test_models_rank_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = toxicity.documents_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    # A few labels contradict the text, so not every toxic row can be found.
    right = toxic.agg(F.avg(F.when(F.col("predicted") == 1, F.col("toxic"))), F.avg(F.when(F.col("toxic") == 1, F.col("predicted")))).first()
    assert right[0] > 0.9 and right[1] > 0.55
    kept = quality.documents_quality(spark, folder).join(labels, "doc_id").where("quality = 1")
    assert kept.where("score >= 0.5").count() > 0.98 * kept.count()


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    places: dict = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_brute_force():
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab \n#é\0\t", k=rng.randint(0, 400))) for _ in range(500)]
    texts += [None, "", "a b " * 50, "Same line here\n" * 9]
    assert [quality.counts(t) for t in texts] == [plain_counts(t) for t in texts]


def test_reordered_benchmark_passages_are_found(spark):
    words = [f"token{i}" for i in range(60)]
    item = " ".join(words)
    moved = "intro " + " ".join(words[30:]) + " between " + " ".join(words[:30]).upper() + ", end"
    texts = [moved, " ".join(words[:20]), item + " " + item, None, "", "nothing shared at all here"]
    items = spark.createDataFrame([(7, item), (8, None), (9, "a, b")], "item_id long, text string")
    found = decontaminate.contaminated(docs_of(spark, texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["matched_words"], r["tiles"]) for r in found) == [(0, 7, 60, 2), (2, 7, 60, 1)]
    # The same answer when each item is a block of its own.
    blocks = decontaminate.contaminated(docs_of(spark, texts), items, block_chars=1).collect()
    assert sorted(map(tuple, blocks)) == sorted(map(tuple, found))


def plain_tiles(text, item, least):
    """Sizes of greedy tiles by comparing all places, longest first, then first in text and item."""
    a, b, sizes = list(text), list(item), []
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] is not None and a[i + k] == b[j + k]:
                    k += 1
                if k > best[0]:
                    best = (k, i, j)
        size, i, j = best
        if size < least:
            return sizes
        sizes.append(size)
        a[i : i + size] = b[j : j + size] = [None] * size


def test_tiles_of_repetitive_texts_match_brute_force():
    rng = random.Random(8)
    for _ in range(60):
        text, item = (rng.choices("ab", [9, 1], k=rng.randint(3, n)) for n in (60, 25))
        sizes = plain_tiles(text, item, 3)
        wanted = [(1, sum(sizes), len(item), len(sizes))] if sizes else []
        index = decontaminate.SeedIndex([(1, " ".join(item))], 3)
        assert list(index.matches(" ".join(text))) == wanted
        assert list(index.matches(" ".join(text), pairs_at_once=5)) == wanted
    # 20 million pairs of equal seeds, held part by part.
    index = decontaminate.SeedIndex([(1, "no " * 200)], 5)
    assert list(index.matches("no " * 100_000)) == [(1, 200, 200, 1)]


def test_training_takes_one_row_of_an_id_that_many_rows_share(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, "c"), (3, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (4, 1)], "doc_id long, toxic int")
    rows = labelled_texts(docs, labels, "toxic").collect()
    assert sorted(map(tuple, rows)) == [("a", 1), ("c", 0)]


def test_license_names_match_brute_force(spark):
    rng = random.Random(6)
    parts = ["MIT", "License", "apache", "CC", "BY", "gnu", "general", "public", "license", "x", "é", "4.0", "-"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)] + [None, ""]
    for row in licenses.license_scan(docs_of(spark, texts)).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        at = [(i, label) for name, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
        places = [i for i, _ in at]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (
            len(words), len(at), min(places, default=None), max(places, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in at}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))


def test_changed_license_notice_is_recognised(spark):
    text = "Permission is hereby freely granted free of charge to any person obtaining a copy of this software and " \
           "associated documentation files to deal in the Software without restriction"
    row = licenses.license_scan(docs_of(spark, [text])).first()
    assert (row["labels"], row["base_labels"]) == ("mit", "") and 0.8 <= row["score"] < 1


@pytest.mark.parametrize("empty", [False, True])
def test_rare_rows_and_empty_tables(spark, empty):
    docs = rare_rows(spark).where(F.lit(not empty))
    labels = spark.createDataFrame([(1, 0, 1), (None, 1, None)], "doc_id long, quality int, toxic int").where(F.lit(not empty))
    rows = 0 if empty else 7
    assert simhash.near_duplicates(docs).count() == rows
    assert toxicity.toxicity(docs, labels).count() == rows
    assert quality.quality(docs, labels).count() == rows
    assert licenses.license_scan(docs).count() == rows
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contaminated(docs, items).count() == 0
