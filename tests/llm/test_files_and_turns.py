"""Archives, token files, chat windows and shards: exact round trips and stated laws."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketry.llm import batches, bpe, chat, native_counts, sharding, shared_files, token_counts, warc


def test_pages_come_back_from_archives(spark, tmp_path):
    shared, short = "<p>é</p>" * 200, "tiny"
    rows = [(1, "http://a", shared), (5, "http://b\r\nX: y", shared), (3, None, shared), (None, "http://n", shared),
            (7, "http://c", short), (8, "http://d", short), (9, "http://e", None), (10, "http://f", "a\r\n\r\nb"), (5, "http://b", shared)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    index = warc.write_archives(pages, f"{tmp_path}/archives")
    assert index.count() == len(rows)
    payloads = {bytes(r["payload"]) for r in warc.read_records(index).where("record_type = 'response'").collect()}
    assert payloads == {(h or "").encode() for _, _, h in rows}
    found = sorted(map(tuple, warc.stored_payloads(warc.read_records(index)).collect()), key=str)
    digest = lambda h: hashlib.sha1((h or "").encode()).hexdigest()
    refers = lambda i, h: 5 if h == shared and i in (1, 3) else None
    wanted = [(i, len((h or "").encode()), digest(h), "revisit" if refers(i, h) else "response", refers(i, h)) for i, _, h in rows]
    assert found == sorted(wanted, key=str)
    one = warc.read_records(index.where("page_id = 10")).collect()
    assert [bytes(r["payload"]) for r in one] == [b"a\r\n\r\nb"]
    assert warc.write_archives(pages.limit(0), f"{tmp_path}/none").count() == 0


def test_revisits_take_the_payload_they_name_where_ids_repeat(spark, tmp_path):
    rows = [(5, "u", "a" * 1500), (5, "u", "b" * 2500), (1, "u", "a" * 1500), (2, "u", "b" * 2500)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archives")
    found = warc.stored_payloads(warc.read_records(index)).collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["refers_to"] or 0) for r in found) == [(1, 1500, 5), (2, 2500, 5), (5, 1500, 0), (5, 2500, 0)]
    digests = {r["payload_bytes"]: r["payload_digest"] for r in found}
    assert digests == {n: hashlib.sha1(c * n).hexdigest() for c, n in ((b"a", 1500), (b"b", 2500))}


def test_storages_are_named_as_tasks_know_them(spark):
    same = ["/a/b:c", "file:/a", "hdfs://host:1/a", "s3://b/a"]
    assert [shared_files.storage_uri(u) for u in same] == same
    assert shared_files.storage_uri("s3a://bucket/a") == "s3://bucket/a"
    with pytest.raises(ValueError, match="dbfs"):
        warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), "dbfs:/archives")
    with pytest.raises(ValueError, match="wasbs"):
        token_counts.token_counts(spark, "wasbs://c@host/tokens", separator=0)


def test_slices_are_bounded_in_rows_and_bytes(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    monkeypatch.setattr(batches, "SLICE_ROWS", 3)
    texts = ["aaaa", "bbbbbb", "c", "d" * 50, None, "", "é", "x", "y" * 11, "y" * 11]
    cut = [s.column("t").to_pylist() for s in batches.slices(pa.record_batch({"t": texts, "n": list(range(10))}), ["t", "n"])]
    assert cut == [["aaaa", "bbbbbb"], ["c"], ["d" * 50], [None, "", "é"], ["x"], ["y" * 11], ["y" * 11]]
    assert list(batches.slices(pa.record_batch({"t": pa.array([], pa.string())}), ["t"])) == []


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_counts_do_not_depend_on_blocks(spark, tmp_path, block):
    files = {"a": [[1, 2, 3], [], [4]], "b": [[5] * 10], "c": [], "d": [[], []]}
    for name, docs in files.items():
        ids = [t for doc in docs for t in (*doc, 9)] + ([7, 7] if name == "b" else [])
        (tmp_path / f"{name}.bin").write_bytes(np.array(ids, "<u2").tobytes())
    rows = token_counts.token_counts(spark, str(tmp_path), separator=9, block_tokens=block).collect()
    got = sorted((r["path"][-5], r["place"], r["n_tokens"], r["closed"]) for r in rows)
    wanted = [(name, i, len(doc), True) for name, docs in files.items() for i, doc in enumerate(docs)]
    assert got == sorted([*wanted, ("b", 1, 2, False)])


# Made-up turns whose texts are full of template markers.
MARKERS = ["<", "|", ">", "~", "[", "/", "s>", "INST]", "SYS>>", "<|im_end|>\n", "<|im_start|>", "\n", "x " * 30, "é😀", "$1", "\\"]


def test_windows_keep_all_turns_and_mask_each_answer_once(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "a<|b", None]
    rows = [(i // 6, i % 6, rng.choice(roles), "".join(rng.choices(MARKERS, k=rng.randint(0, 60)))) for i in range(900)]
    rows += [(None, None, None, None), (1000, 0, "user", "same"), (1000, 0, "user", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, budget=300).persist()
    alone = windows.where(F.col("n_tokens") > 300)
    assert chat.read_windows(alone).where(F.size("turns") > 1).count() == 0
    read = chat.read_windows(windows).orderBy("conv_id", "window").collect()
    told, loss = {}, {}
    for r in read:
        told.setdefault(r["conv_id"], []).extend(tuple(t) for t in r["turns"])
        loss[r["conv_id"]] = loss.get(r["conv_id"], "") + r["loss_text"]
    wanted = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1] or 0)):
        wanted.setdefault(conv, []).append((role or "", text or ""))
    assert told == wanted
    assert loss == {c: "".join(t for r, t in turns if r == "assistant") for c, turns in wanted.items()}
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_windows_fit_the_budget_in_counted_tokens(spark):
    rng = random.Random(5)
    # Made-up syllables: their words are no tokens, so that they need more than a token per four bytes.
    word = lambda: "".join(rng.choices(["wh", "tion", "éq", "th", "ou", "ntt", "7", "'s", "!?", "漢字", "\n ", "\u00a0"], k=rng.randint(1, 6)))
    rows = [(i // 8, i % 8, ["user", "assistant"][i % 2], " ".join(word() for _ in range(rng.randint(0, 60)))) for i in range(400)]
    rows += [(90, 0, "user", None), (90, 1, None, "x" * 500), (90, 2, "assistant", "</s> <|im_end|>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(chat.counted_turns(turns, bpe.ranks_path()), budget=700, tokens=F.col("n_tokens")).collect()
    encoder = bpe.Encoder(bpe.read_ranks(bpe.ranks_path()))
    counts = [len(ids) // 4 for ids in bpe.encode_texts([w["text"] for w in windows], encoder)]
    assert max(counts) <= 700
    assert [w["n_tokens"] for w in windows if w["conv_id"] != 90] == [n for n, w in zip(counts, windows) if w["conv_id"] != 90]
    plain = [w["text"] for w in chat.format_windows(turns, budget=700).where("n_tokens <= 700").collect()]
    assert max(len(ids) // 4 for ids in bpe.encode_texts(plain, encoder)) <= 700


@pytest.mark.parametrize("system", [10, 400, 600, 1500])
def test_a_long_system_turn_overfills_no_window(spark, system):
    rng = random.Random(system)
    # Made-up turns that state their own token counts.
    sizes = [system] + [rng.choice([5, 50, 300, 700, 990]) for _ in range(60)]
    rows = [(1, i, "system" if i == 0 else "assistant", f"turn {i}", n) for i, n in enumerate(sizes)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, size long")
    windows = chat.read_windows(chat.format_windows(turns, budget=1000, tokens=F.col("size"))).orderBy("window").collect()
    assert [t["text"] for w in windows for t in w["turns"]] == [f"turn {i}" for i in range(61)]
    assert all(w["n_tokens"] <= 1000 or w["turns"][0]["text"] == "turn 0" and len(w["turns"]) == 1 for w in windows)
    # A system turn that fits beside the new turns is repeated.
    assert any("turn 0<" in w["text"] for w in windows[1:]) == (system <= 500)


def test_token_counts_keep_columns_with_their_names(spark):
    turns = spark.createDataFrame([("user", "hi", "a", "b", 9)], "role string, text string, digest string, written string, n_tokens long")
    found = chat.counted_turns(turns, bpe.ranks_path())
    assert found.columns == ["role", "text", "digest", "written", "n_tokens"]
    assert tuple(found.first())[2:4] == ("a", "b") and found.first()["n_tokens"] != 9


def test_column_functions_count_tokens_of_long_pieces(spark):
    texts = [None, "", " ", *(("whtionntt" * 9)[:n] for n in range(55, 70))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "id long, text string")
    encoder = bpe.Encoder(bpe.read_ranks(bpe.ranks_path()))
    wanted = [len(ids) // 4 for ids in bpe.encode_texts(texts, encoder)]
    rows = native_counts.with_token_counts(df, "text", bpe.ranks_path()).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        long = len(r["text"] or "") > native_counts.MOST_BYTES
        assert r["n_tokens"] == (len(r["text"]) if long else wanted[r["id"]])


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(20)]
    before = sharding.lookup_table(names, 10_007)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    after = sharding.lookup_table(names[:-1], 10_007)
    moved = sum(names[a] != names[b] for a, b in zip(before, after))
    assert moved < 3 * 10_007 / 20
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "doc_id long, shard string")
    placed = sharding.assign_shards(rows, "doc_id", names, 10_007).collect()
    assert len(placed) == 3 and len({r["shard"] for r in placed if r["doc_id"] == 1}) == 1


def test_shards_hold_whole_rows_in_more_files_for_more_rows(spark, tmp_path):
    names, files = ["1", "2"], {}
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "100k")
    try:
        for n in (100, 20_000):
            docs = spark.range(0, n, 1, 16).selectExpr("nullif(id, 5) AS doc_id", "sha2(string(id), 512) AS text", "'x' AS shard")
            sharding.write_shards(docs, "doc_id", f"{tmp_path}/{n}", names)
            back = sharding.read_shards(spark, f"{tmp_path}/{n}", docs.schema)
            wanted = sharding.assign_shards(docs, "doc_id", names).select(back.columns)
            assert back.count() == n and back.exceptAll(wanted).count() == 0
            files[n] = len(list((tmp_path / str(n)).glob("shard=*/*.parquet")))
    finally:
        spark.conf.unset(size)
    assert files[20_000] > 2 * files[100]


def test_document_shards_are_written(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    placed = sharding.documents_shards(spark, sf0001)
    assert placed.exceptAll(sharding.assign_shards(docs.select("doc_id"), "doc_id")).count() == 0
    assert placed.count() == docs.count()
    stored = {f.rpartition("/")[0] for f in placed.inputFiles()}
    assert len(stored) == placed.select("shard").distinct().count()
