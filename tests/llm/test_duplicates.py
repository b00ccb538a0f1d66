"""Exact and near duplicates and repeated passages on small made-up texts."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from market_pulse.llm.exact_duplicates import exact_duplicate_groups
from market_pulse.llm.near_duplicates import near_duplicate_groups
from market_pulse.llm.repeated_lines import drop_repeated_passages

COLUMNS = "doc_id long, text string, kept string, component int"  # the last two clash with names that the operators use


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], COLUMNS)


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]


def edited(base, at):
    return [w if i not in at else f"new{i}" for i, w in enumerate(base)]


def test_exact_groups_with_odd_rows(spark):
    long = " ".join(words(1, 20_000)) + ". End"
    texts = [(1, long), (2, long), (3, long + "!"), (4, None), (5, ""), (6, " "), (None, long), (None, "alone"), (7, "Same"), (7, "Same"), (8, "same")]
    rows = exact_duplicate_groups(table(spark, texts)).collect()
    got = {(r["doc_id"], r["text_sha256"]): (r["keep_id"], r["group_size"], r["kept"]) for r in rows}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert len(rows) == len(texts)
    assert got[1, sha(long)] == (2, 3, False) and got[2, sha(long)] == (2, 3, True) and got[None, sha(long)] == (2, 3, False)
    assert got[3, sha(long + "!")] == (3, 1, True) and got[None, sha("alone")] == (None, 1, True)
    assert got[4, sha("")] == (5, 2, False) and got[5, sha("")] == (5, 2, True) and got[6, sha(" ")] == (6, 1, True)
    assert got[7, sha("Same")] == (7, 2, True) and got[8, sha("same")] == (8, 1, True)


def test_chunks_that_share_a_short_id_stay_apart(spark):
    texts = table(spark, [(1, "one"), (2, "two"), (3, "two"), (4, "six")])
    rows = exact_duplicate_groups(texts, short_id=lambda chunk: F.length(chunk).cast("long")).collect()
    assert {r["doc_id"]: r["keep_id"] for r in rows} == {1: 1, 2: 3, 3: 3, 4: 4}


def test_near_groups_equal_brute_force(spark):
    texts, draw = [], random.Random(5)
    for family in range(6):
        base = words(family, 150)
        for copy in range(12):
            texts.append((len(texts), " ".join(edited(base, draw.sample(range(150), draw.randint(0, 5))))))
    texts += [(100, None), (101, ""), (102, " \n"), (103, "two words"), (104, "Two  WORDS"), (105, "two wörds"), (None, texts[0][1])]
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    ids = sorted(i for i in sets if i is not None)
    component = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    rows = [r for r in near_duplicate_groups(table(spark, texts), 85).collect()]
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == component
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["component_id"] == r["doc_id"]) for r in rows if r["doc_id"] is not None)


def test_later_passages_are_cut(spark):
    texts = [(2, "intro\na\nb\n\nc\nd\nend"), (1, "a\nb\nc\nd"), (3, "a\nb"), (4, None), (5, "x\ny\nz\nx\ny\nz"), (None, "a\nb\nc"), (6, ""), (7, "p\r\n\r\n\r\n\r\nq"), (8, "r\r\n\r\n\r\n\r\ns")]
    rows = drop_repeated_passages(table(spark, texts)).collect()
    assert rows[0].__fields__ == ["doc_id", "text", "kept", "component", "cut_windows"]
    assert {r["doc_id"]: r["text"] for r in rows} == {1: "a\nb\nc\nd", 2: "intro\nend", 3: "a\nb", 4: None, 5: "x\ny\nz", None: "a\nb\nc", 6: "", 7: "p\r\n\r\n\r\n\r\nq", 8: "r\r\n\r\n\r\n\r\ns"}


def test_long_passages_are_cut_wherever_lines_end(spark):
    passage, own = words(50, 55), [words(60 + i, 40) for i in range(6)]
    join = " ".join
    texts = [
        (1, join(own[0] + passage + own[1])),
        (2, f"{join(own[2])}\n{join(own[3][:9] + passage + own[3][9:])}\nend"),  # in the middle of a line
        (3, f"{join(own[4])}\n{join(passage[:20])}\n{join(passage[20:])}\nend"),  # on two lines
        (4, join(own[5] + passage[:25])),  # too short
        (5, "\u6587" + "".join(map(chr, range(0x4E00, 0x4E40)))),
        (6, "\u5b57" + "".join(map(chr, range(0x4E00, 0x4E40)))),  # no spaces between words
        (7, join(["same"] * 120)),
    ]
    got = {r["doc_id"]: r["text"] for r in drop_repeated_passages(table(spark, texts)).collect()}
    assert all(got[i] == text for i, text in texts if i in (1, 4, 5))
    for i, before in ((2, own[2] + own[3][:9]), (3, own[4])):  # all own words stay, and at most 12 of the passage at either end
        left = got[i].split()
        rest = left[len(before) : -1 - len(own[3][9:]) if i == 2 else -1]
        assert left[: len(before)] == before and left[-1] == "end" and (i == 3 or left[-32:-1] == own[3][9:])
        cut = next(n for n in range(len(rest) + 1) if rest[:n] == passage[:n] and rest[n:] == passage[len(passage) - len(rest) + n :])
        assert cut <= 12 and len(rest) - cut <= 12
    assert got[6][0] == "\u5b57" and len(got[6]) <= 1 + 12 and 50 <= len(got[7].split()) <= 50 + 12


def test_no_fifty_words_are_left_in_two_documents(spark):
    draw, pool = random.Random(8), [words(200 + i, draw_length) for i, draw_length in enumerate((50, 51, 60, 90, 140))]
    texts = []
    for i in range(60):
        parts = [words(1000 + 9 * i + k, draw.randint(0, 40)) for k in range(4)]
        for k in range(3):
            shared = draw.choice(pool)
            cut = draw.randint(0, len(shared) - 50)
            parts[k] += shared[cut : cut + draw.randint(50, 140)]
        texts.append((i, "".join(word + draw.choice("   \n") for part in parts for word in part)))
    got = {r["doc_id"]: r["text"].split() for r in drop_repeated_passages(table(spark, texts)).collect()}
    owner = {}
    for i in sorted(got):
        for at in range(len(got[i]) - 49):
            assert owner.setdefault(tuple(got[i][at : at + 50]), i) == i
    own = {word for i in range(60) for k in range(4) for word in words(1000 + 9 * i + k, 40)} - {word for shared in pool for word in shared}
    for i, text in texts:  # nothing but shared words is cut
        assert [word for word in text.split() if word in own] == [word for word in got[i] if word in own]


def test_empty_tables(spark):
    empty = table(spark, [])
    assert exact_duplicate_groups(empty).count() == near_duplicate_groups(empty).count() == drop_repeated_passages(empty).count() == 0
