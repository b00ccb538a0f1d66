"""Secrets in texts: candidates by pattern, false positives removed by a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_pulse.llm.storage import staged

#: A word that names a secret, with what stands between it and the value.
NAMED = r"(?i:(?<!\w)[\w.\-]{0,60}?(?:passw(?:or)?d|pwd|passphrase|passwort|kennwort|contrase[ñn]a|mot de passe|secret|token|credential|(?:api|access|secret|private)key|(?<![a-z])key)s?(?![\w\-])[\"']?(?:\s{0,3}(?:[:=]{1,2}>?|(?:is|ist|est|es)\s)\s{0,3}|\s{1,3}))"
#: What follows such a word: all between quotes, or all up to a space, the next field of an address or closing marks.
VALUE = r"""(?:"[^"\n]+(?=")|'[^'\n]+(?=')|(?:(?!&\w+=)[^\s"'])+(?<![,;.)\]}]))"""
#: Elsewhere, 16 or more letters, digits and marks of encoded values, with a digit or a capital after the first character.
ENCODED = r"(?<![A-Za-z0-9_+/\-])(?=[A-Za-z_+/\-]*+[0-9]|[A-Za-z0-9_+/\-]+?[A-Z])[A-Za-z0-9_+/\-]{16,}+={0,2}"
#: Also 8 or more characters up to a space that mix small letters, capitals, digits and marks, as chosen passwords do.
MIXED = r"""(?<!\S)(?=\S{0,64}[0-9])(?=\S{0,64}[A-Z])(?=\S{0,64}[!#$%&*?@^_.~])(?=\S{0,64}[a-z])[^\s"'<>]{8,64}(?<![,;.)\]}])"""
CANDIDATE = f"{NAMED}{VALUE}|{ENCODED}|{MIXED}"
#: Up to three words and the start of a fourth before a candidate, within so many characters.
CONTEXT, CONTEXT_CHARS = r"(?:\S+\s+){0,3}\S*$", 160

NUMBERS = ["length", "transitions", "digits", "dictionary_share", "slashes", "in_address", "assigned"]


def corpus_dictionary(texts: DataFrame, least_share: float = 0.002) -> DataFrame:
    """Words of three or more letters that occur in the given share of all texts, two at least; in lower case.

    Letters of a word with digits, such as an encoded key, don't count as words.
    """
    plain = F.regexp_replace(F.lower("text"), r"\b\p{L}*+[0-9]\w*", " ")
    words = texts.select(F.explode(F.array_distinct(F.split(plain, r"[^\p{L}]+"))).alias("word")).where(F.length("word").between(3, 60)).groupBy("word").count()
    least = max(2.0, least_share * texts.count())
    return words.where(F.col("count") >= least).select("word")


def candidates(documents: DataFrame) -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``position`` (its number in the text), ``context`` and ``candidate``."""
    values = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    before = F.transform(F.split("text", CANDIDATE, -1), lambda part: F.right(part, F.lit(CONTEXT_CHARS)))
    found = documents.select("doc_id", "text").where(F.col("text").rlike(CANDIDATE)).select("doc_id", values.alias("match"), before.alias("context"))
    found = found.select("doc_id", F.posexplode(F.arrays_zip("match", "context")).alias("position", "found")).where("found.match is not null")
    name = F.regexp_extract("found.match", f"^(?:{NAMED}[\"']?)?", 0)  # the word before a value belongs to its context
    context = F.regexp_extract(F.concat("found.context", name), CONTEXT, 0)
    return found.select("doc_id", "position", F.substring("found.match", F.length(name) + 1, F.length("found.match")).alias("candidate"), context.alias("context"))


def describe(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add what the forest looks at: length, character transitions, dictionary coverage, path and neighbouring words."""
    value = F.col("candidate")
    turns = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[_+/\-])(?=[^_+/\-])"
    part = F.explode(F.array_distinct(F.split(F.lower("candidate"), "[^a-z]+"))).alias("word")
    covered = found.select("candidate").distinct().select("candidate", part).join(dictionary, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    return found.join(covered, "candidate", "left").withColumns({
        "length": F.length(value).cast("double"),
        "transitions": F.size(F.split(value, turns)) / F.length(value),
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value),
        "dictionary_share": F.coalesce("covered", F.lit(0)) / F.length(value),
        "slashes": F.length(F.regexp_replace(value, "[^/]", "")).cast("double"),
        "in_address": F.col("context").rlike(r"(://|www\.|[/\\@])\S*$").cast("double"),
        "assigned": F.col("context").rlike(r"[:=]>?\s*[\"']?$").cast("double"),
        "neighbours": F.filter(F.split(F.lower("context"), r"[^\p{L}]+"), lambda word: word != ""),
    }).drop("covered")


def train(findings: DataFrame, dictionary: DataFrame, trees: int = 40, depth: int = 8) -> PipelineModel | None:
    """Fit the forest on reviewed findings: ``value``, the ``text`` around it, and ``is_secret``. None without both kinds."""
    reviewed = findings.where("is_secret is not null and value != '' and contains(text, value)").select("text", "value", "is_secret").distinct()
    before = F.right(F.expr("substring_index(text, value, 1)"), F.lit(CONTEXT_CHARS))
    rows = describe(reviewed.select(F.col("value").alias("candidate"), F.regexp_extract(before, CONTEXT, 0).alias("context"), F.col("is_secret").cast("double").alias("label")), dictionary)
    rows = staged(rows, "findings")
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird")
    return Pipeline(stages=[HashingTF(inputCol="neighbours", outputCol="words", numFeatures=128, binary=True),
                            VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"), forest]).fit(rows)


def find_secrets(documents: DataFrame, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every candidate of the whole texts, with the forest's judgement.

    Reads ``doc_id`` and ``text`` of the documents, and ``text``, ``value`` and ``is_secret`` of reviewed ``findings``. Returns
    ``doc_id``, ``position`` (the number of the candidate in its text, from 0), ``candidate``, ``score`` (the share of the forest's
    votes for a secret) and ``is_secret`` (a score of at least ``threshold``). Texts without candidates, null and empty ones
    give no rows. Rows that repeat a ``doc_id`` or have none each give their own. Other columns are not read. Findings that
    are not reviewed teach nothing; unless there are both secrets and others, score and judgement are null.

    The dictionary is counted over all documents. Texts are searched once; only the candidates, few beside the text, are shuffled.
    """
    dictionary = staged(corpus_dictionary(documents.select("text")), "dictionary")
    found = describe(staged(candidates(documents), "candidates"), dictionary)
    forest = train(findings, dictionary)
    if forest is None:
        return found.select("doc_id", "position", "candidate", F.lit(None).cast("double").alias("score"), F.lit(None).cast("boolean").alias("is_secret"))
    score: Column = vector_to_array("probability")[1]
    return forest.transform(found).select("doc_id", "position", "candidate", score.alias("score"), (score >= threshold).alias("is_secret"))
