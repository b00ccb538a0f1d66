"""Token counts, packing, archives and neighbours against the libraries and brute force; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from market_pulse.llm import packing, token_counts, warc
from market_pulse.llm.neighbours import nearest_neighbours

TEXTS = [(1, "Hello, world!  Twice  spaced\n\nlines\t"), (2, None), (3, ""), (4, "é ﬁ 🙂 ▁x <s> <|endoftext|> y"), (5, "a" * 5000), (None, "no id"), (6, "word " * 3000), (6, "again")]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, n_tokens int")


def test_counts_at_every_prefix(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    counts = token_counts.prefix_token_counts(table(spark), vocabulary("piece_bpe_32k.model"))
    rows = counts.select("*", token_counts.tokens_in_prefix(F.col("prefix_steps"), F.lit(7)).alias("seven"),
                         token_counts.longest_prefix(F.col("prefix_steps"), F.lit(3)).alias("fits")).collect()
    texts = {hashlib.md5(np.int64(len(model.encode(t or ""))).tobytes() + str(i).encode()).digest(): t or "" for i, t in TEXTS}
    for r in rows:
        text = texts[hashlib.md5(np.int64(r["n_tokens"]).tobytes() + str(r["doc_id"]).encode()).digest()]
        ends = range(0, len(text) + 1, max(1, len(text) // 60))
        running = np.concatenate(([0], np.cumsum(np.frombuffer(r["prefix_steps"], np.int8), dtype=int)))
        assert [running[e] for e in ends] == [len(model.encode(text[:e])) for e in ends]
        assert r["n_bytes"] == len(text.encode()) and r["seven"] == len(model.encode(text[:7]))
        assert r["fits"] == max(e for e in range(min(len(text), 60) + 1) if len(model.encode(text[:e])) <= 3)


def test_packed_pieces_rebuild_every_document(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = [*TEXTS, (7, "far" + " " * 1_000_000 + "apart\n")]
    files = vocabulary("byte_bpe_50k.tiktoken"), vocabulary("byte_bpe_50k.json")
    rows = packing.packed_sequences(spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, length int"), *files).toPandas()
    ids = [(i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")) for i, t in texts]
    wanted = sorted((str(i), a, min(1024, len(x) - a), zlib.crc32(x[a : a + 1024].tobytes()), len(x)) for i, x in ids for a in range(0, len(x), 1024))
    got = zip(["None" if np.isnan(i) else str(int(i)) for i in rows["doc_id"].astype(float)], rows["start"], rows["length"], rows["ids_crc32"], rows["doc_tokens"])
    assert sorted(got) == wanted
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == [0, *part["length"].cumsum()[:-1]] and part["length"].sum() <= 1024


def test_empty_tables(spark):
    documents = table(spark).limit(0)
    assert packing.packed_sequences(documents, vocabulary("byte_bpe_50k.tiktoken"), vocabulary("byte_bpe_50k.json")).count() == 0
    assert token_counts.prefix_token_counts(documents, vocabulary("piece_bpe_32k.model")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).count() == 0


def test_neighbours_of_rare_lengths(spark):
    random = np.random.default_rng(6)
    vectors = [(i, random.normal(size=16).tolist()) for i in range(3000)] + [(10_000 + i, random.normal(size=8).tolist()) for i in range(30)] + [(20_000, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    rows = nearest_neighbours(frame, F.col("vec_id") >= 10_000).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    ids, unit = np.arange(10_000, 10_030), np.array([v for i, v in vectors if 10_000 <= i < 20_000])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scores = unit @ unit.T - 2 * np.eye(30)
    assert found == {int(i): ids[np.argsort(-scores[k])[:5]].tolist() for k, i in enumerate(ids)}


def test_packing_wastes_little():
    lengths = np.random.default_rng(3).integers(1, 1025, 20_000)
    sequence, _ = packing.pack(lengths, 1024)
    filled = np.bincount(sequence, lengths)
    fewest = max(lengths.sum() / 1024, (lengths > 512).sum())  # no two of the longer half fit in one sequence
    assert filled.max() <= 1024 and len(filled) < 1.02 * fewest


def test_archive_round_trip(spark, tmp_root):
    long = "<p>ü</p>\r\n\r\n" * 200
    pages = [(1, "http://a.example/ü", long), (2, None, long), (3, "http://b.example", "short"), (4, "http://c.example", "short"), (5, "x\r\ny", None), (None, "http://d.example", "no id")]
    index = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), tmp_root)
    rows = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in warc.read_archive(index, tmp_root).collect()}
    sha = lambda t: (len(t.encode()), hashlib.sha1(t.encode()).hexdigest())
    assert rows == {1: (*sha(long), "revisit", 2), 2: (*sha(long), "response", None), 3: (*sha("short"), "response", None),
                    4: (*sha("short"), "response", None), 5: (*sha(""), "response", None), None: (*sha("no id"), "response", None)}
    place = index.where("page_id = 2").first()
    assert warc.read_payload(tmp_root, *place[1:]).decode() == long


def test_neighbours_of_odd_and_equal_vectors(spark):
    random = np.random.default_rng(2)
    good = [(i, random.normal(size=16).astype(float).tolist()) for i in range(300)]
    good += [(1000 + i, good[0][1]) for i in range(20)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (2004, [float("inf")] * 16), (2005, [])]
    frame = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>")
    rows = nearest_neighbours(frame, F.col("vec_id") % 50 == 0, curves=48, window=0.05).collect()
    ids, unit = np.array([i for i, _ in good]), np.array([v for _, v in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query in ids[ids % 50 == 0]:
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        scores = (unit @ unit[ids == query][0]).round(12)
        best = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:5]
        assert [f[0] for f in found] == [1, 2, 3, 4, 5]
        hits += len(set(best) & {f[1] for f in found})
    assert hits >= 0.9 * 5 * (ids % 50 == 0).sum()
    assert [r["vec_id"] for r in rows if r["query_id"] == 1000] == [0, 1001, 1002, 1003, 1004]
