"""Fill-in-the-middle training texts: a document's middle moves behind its suffix, so that a model learns to fill gaps."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle. Texts that hold one of them stay plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Where the part behind each mark stands in the original text.
ORIGINAL_PLACE = {PREFIX.encode(): 1, MIDDLE.encode(): 2, SUFFIX.encode(): 3}
#: Most code points of one piece, so that a row stays small however long its document is.
PIECE_CHARS = 4096

ROW = "doc_id long, text_hash long, form string"
_PLACED = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("form", pa.string()), ("part", pa.int32()),
                     ("position", pa.int32()), ("chars", pa.int32()), ("piece", pa.binary()), ("copies", pa.int64())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                     ("middle_chars", pa.int64()), ("output_sha256", pa.string()), ("restored_sha256", pa.string())])


def _drawn(doc_id: Column, seed: int) -> list[Column]:
    """Four fixed random numbers of 32 bits for each id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def _pieces(text: Column) -> Column:
    short = F.length(text) <= PIECE_CHARS
    return F.when(short, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0)))


def transformed_pieces(documents: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Every document's training text in pieces: ``doc_id``, ``text_hash``, ``form``, ``position`` (from 0) and ``piece``.

    Two random places cut a text into prefix, middle and suffix. The form ``psm`` is prefix, suffix and middle, each behind
    its mark; ``spm``, for ``suffix_first_percent`` of the cut texts, has the suffix first. Empty texts, texts that hold a mark
    and ``plain_percent`` of the others stay ``plain``. A mark is always a piece of its own.

    The cuts depend on ``doc_id`` and ``seed`` alone. Null texts count as empty.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash"), F.length("text").alias("n"),
        *[h.alias(f"h{k}") for k, h in enumerate(_drawn(F.col("doc_id"), seed), 1)])
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("n") == 0) | marked | (F.col("h3") % 100 >= 100 - plain_percent)
    first, second = [(F.col(h) % (F.col("n") + 1)).cast("int") for h in ("h1", "h2")]
    rows = rows.select("doc_id", "text_hash", "text", F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
                       F.least(first, second).alias("from"), F.greatest(first, second).alias("to"))
    rows = rows.select("doc_id", "text_hash", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.substring("text", 1, F.col("from"))).alias("prefix"),
                       F.substring("text", F.col("from") + 1, F.col("to") - F.col("from")).alias("middle"), F.substring("text", F.col("to") + 1, F.length("text")).alias("suffix"))
    behind = lambda mark, part: F.concat(F.array(F.lit(mark)), _pieces(F.col(part)))
    prefix, middle, suffix = behind(PREFIX, "prefix"), behind(MIDDLE, "middle"), behind(SUFFIX, "suffix")
    pieces = F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(_pieces(F.col("prefix")))
    return rows.select("doc_id", "text_hash", "form", F.posexplode(pieces).alias("position", "piece"))


def joined_texts(pieces: DataFrame) -> DataFrame:
    """The training texts as whole strings (``doc_id``, ``form``, ``output``); texts with the same id and content are one."""
    parts = F.sort_array(F.collect_set(F.struct("position", "piece")))
    return pieces.groupBy("doc_id", "text_hash", "form").agg(F.array_join(parts["piece"], "").alias("output")).drop("text_hash")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[zip]:
    for batch in batches:
        yield zip(*[column.to_pylist() for column in batch.columns])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)


def _read_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each output as its pieces pass, and say from the marks alone where every piece stood in the original."""
    text, digest, copies, last, part = None, None, 0, -1, 0

    def finished() -> tuple:
        return *text, 0, 0, 0, digest.digest(), copies

    for rows in _rows(batches):
        placed = []
        for doc_id, text_hash, form, position, chars, piece in rows:
            if (doc_id, text_hash, form) != text:
                if text:
                    placed.append(finished())
                text, digest, copies, last, part = (doc_id, text_hash, form), hashlib.sha256(), 0, -1, 1
            copies += position == 0
            if position == last:  # a repeated row brings each piece again
                continue
            last = position
            digest.update(piece)
            if form != "plain" and piece in ORIGINAL_PLACE:
                part = ORIGINAL_PLACE[piece]
            else:
                placed.append((*text, part, position, chars, piece, None))
        if placed:
            yield _batch(placed, _PLACED)
    if text:
        yield _batch([finished()], _PLACED)


def _read_originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each restored text. The row with the digest of its output comes first."""
    text, output, copies, digest, chars = None, None, 0, None, [0, 0, 0, 0]

    def finished() -> list[tuple]:
        doc_id, _, form = text
        lengths = (None, None) if form == "plain" else (chars[1], chars[2])
        return [(doc_id, sum(chars), form, *lengths, output.hex(), digest.hexdigest())] * copies

    for rows in _rows(batches):
        done = []
        for doc_id, text_hash, form, part, _, length, piece, times in rows:
            if part == 0:
                if text:
                    done += finished()
                text, output, copies, digest, chars = (doc_id, text_hash, form), piece, times, hashlib.sha256(), [0, 0, 0, 0]
            else:
                digest.update(piece)
                chars[part] += length
        if done:
            yield _batch(done, _RESULT)
    if text:
        yield _batch(finished(), _RESULT)


def checked_transformation(pieces: DataFrame) -> DataFrame:
    """Put the pieces of every training text together, take it apart again, and return the digests of both.

    Takes what ``transformed_pieces`` returns. Gives ``doc_id``, ``n`` (code points of the original), ``form``,
    ``prefix_chars``, ``middle_chars`` (null where plain), ``output_sha256`` (of the training text) and ``restored_sha256`` (of the
    text rebuilt from the pieces and their marks), one row for each document. Repeated rows give a row each, rows without
    a ``doc_id`` are texts like others, and an empty table gives an empty result.

    Pieces meet in one shuffle by document, sorted by their place in the output; each task streams them into a running
    digest. The same partitions are then sorted by the place in the original, which needs no second shuffle. No task
    holds more than a batch of pieces, whatever the length of a document.
    """
    key = ["doc_id", "text_hash", "form"]
    outputs = pieces.select(*key, "position", F.length("piece").alias("chars"), F.col("piece").cast("binary")).repartition(*key).sortWithinPartitions(*key, "position")
    placed = outputs.mapInArrow(_read_outputs, f"{ROW}, part int, position int, chars int, piece binary, copies long")
    return placed.sortWithinPartitions(*key, "part", "position").mapInArrow(
        _read_originals, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")
