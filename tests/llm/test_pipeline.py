"""The whole pipeline on small made-up documents."""

from __future__ import annotations

import glob
import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, `crawl.date` string, component int, label int"  # the last ones clash with inner names


def prose(i, n=80):
    draw = random.Random(i)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(n)) + "."


def write_tables(spark, folder, rows, labels):
    documents = [(i, text, "en", source, len(text or ""), "2026-01-01", 1, 1) for i, text, source in rows]
    spark.createDataFrame(documents, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_decides_and_keeps_the_columns(spark, tmp_root):
    poor = lambda i: " | ".join([prose(i, 1)] * 60)
    rows = [(i, prose(i) if i % 3 else poor(i), f"s{i % 3}") for i in range(300)]
    copied, passage = prose(1000, 200), prose(1001, 60)
    rows += [(400, copied, "s1"), (401, copied.replace("a", "A", 1), "s1"), (402, f"{prose(3000)} {passage} {prose(3001)}", "s1"), (403, f"{prose(3002)} {passage} {prose(3003)}", "s2"),
             (404, None, None), (405, "", "s1"), (None, prose(3004), "s1"), (406, prose(3005, 6000), "s2"), (407, prose(3006), "s1"), (407, prose(3006), "s1")]
    write_tables(spark, tmp_root, rows, [(i, int(i % 3 > 0)) for i in range(300)])
    docs = corpus_pipeline.read_table(spark, tmp_root, "documents")
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    before, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, tmp_root)
        assert after.columns == docs.columns and after.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
        seen[name] = ids(before) - ids(after)
        before = after.checkpoint()
    assert len(seen["quality classifier"] & set(range(0, 300, 3))) >= 98 and len(seen["quality classifier"] & {i for i in range(300) if i % 3}) <= 2
    assert {400, 401} & (seen["line dedup"] | seen["near dedup"]) == {401} and None not in set().union(*seen.values())
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in before.collect()}
    assert all(len(text) == n for text, n in texts.values() if text)
    if {402, 403} <= set(texts):
        assert passage in texts[402][0] and passage not in texts[403][0]
    packed = corpus_pipeline.STAGES[-1][1](spark, before, tmp_root)
    assert ids(packed) == set(texts) and packed.agg({"length": "sum"}).first()[0] > 0


def test_run_leaves_only_the_results_of_stages(spark, tmp_root):
    write_tables(spark, tmp_root, [(i, prose(i), "s") for i in range(40)], [(1, 1)])
    root = corpus_pipeline.staged.__globals__["scratch_dir"](spark, "x").rsplit("/", 1)[0].removeprefix("file:")
    before = set(glob.glob(f"{root}/*"))
    assert corpus_pipeline.run(spark, tmp_root).count() >= 30
    assert sorted(path.rsplit("/", 1)[1].rsplit("-", 1)[0] for path in set(glob.glob(f"{root}/*")) - before) == sorted(name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES)


def test_empty_tables(spark, tmp_root):
    write_tables(spark, tmp_root, [], [])
    assert corpus_pipeline.run(spark, tmp_root).count() == 0
