"""Each data-quality operator on a small table with planted violations (rows made up for the test)."""

from __future__ import annotations

from market_pulse.operators import quality
from market_pulse.operators.quality import Check, TableChecks

ROWS = [
    ("a", "2026-06-01", 1.0, "positive"),
    ("a", "2026-06-01", 2.0, "Positive"),      # repeated key, label in the wrong case
    (None, None, None, None),
    (None, None, -0.5, "neutral"),             # repeated null key
    ("b", "2026-06-02", 10_000_001.0, "mixed"),
    ("c", "2026-06-03", 0.0, "negative"),
]


def table(spark):
    return spark.createDataFrame(ROWS, "k string, d string, v double, label string")


def test_unique_combination_groups_nulls(spark):
    got = {(r["k"], r["d"]): r["n"] for r in quality.unique_combination(table(spark), ["k", "d"]).collect()}
    assert got == {("a", "2026-06-01"): 2, (None, None): 2}


def test_unique_ignores_nulls(spark):
    assert {(r["k"], r["n"]) for r in quality.unique(table(spark), "k").collect()} == {("a", 2)}


def test_value_between_is_inclusive_and_passes_nulls(spark):
    got = sorted(r["v"] for r in quality.value_between(table(spark), "v", 0, 10_000_000).collect())
    assert got == [-0.5, 10_000_001.0]


def test_not_null(spark):
    assert quality.not_null(table(spark), "label").count() == 1


def test_accepted_values_are_exact_and_pass_nulls(spark):
    got = sorted(r["label"] for r in quality.accepted_values(table(spark), "label", ["positive", "neutral", "negative"]).collect())
    assert got == ["Positive", "mixed"]


def test_relationship_passes_null_children(spark):
    parent = spark.createDataFrame([("a",), ("c",), (None,)], "k string")
    got = sorted(r["k"] for r in quality.relationship(table(spark), "k", parent, "k").collect())
    assert got == ["b"]


def test_evaluate_counts_each_kind(spark):
    parent = spark.createDataFrame([("a",), ("c",)], "k string")
    suite = [TableChecks("t", [
        Check("unique", ("k", "d")), Check("unique", ("k",)), Check("not_null", ("k",)),
        Check("range", ("v",), 0, 10_000_000), Check("accepted", ("label",), values=("positive", "neutral", "negative")),
        Check("relationship", ("k",), parent="p", parent_column="k"),
    ])]
    got = {r["check_name"]: r["failures"] for r in quality.evaluate(suite, {"t": table(spark), "p": parent}).collect()}
    assert got == {"unique:k+d": 2, "unique:k": 1, "not_null:k": 2, "range:v": 2, "accepted:label": 2,
                   "relationship:k": 1}
