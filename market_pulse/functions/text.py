"""Text expressions: markup removal, entity decoding, white space, truncation.

Everything is a JVM-side expression except two per-value helpers that Spark
has no built-in for: HTML5 character-reference decoding and full Unicode case
folding. Both are Arrow-batched pandas UDFs that touch one string at a time.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# A '<', one or more characters other than '>', then '>': tags and comments.
TAG_PATTERN = r"<[^>]+>"
# Unicode white space (Java's Unicode \s, which includes the no-break space)
# plus the information separators U+001C..U+001F that Python's \s also matches.
WHITESPACE_PATTERN = r"(?U)[\s\x{1C}-\x{1F}]+"
# A word character for mention boundaries: Unicode letter, digit or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"


@pandas_udf(T.StringType())
def html_unescape(values: pd.Series) -> pd.Series:
    """Decode HTML character references once, as an HTML5 parser does."""
    return values.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


@pandas_udf(T.StringType())
def casefold(values: pd.Series) -> pd.Series:
    """Full Unicode case folding (so 'ß' and 'SS' compare equal)."""
    return values.map(lambda v: v.casefold() if isinstance(v, str) else v)


def collapse_whitespace(c: Column) -> Column:
    """Each run of Unicode white space becomes one space; ends are trimmed."""
    return F.trim(F.regexp_replace(c, WHITESPACE_PATTERN, " "))


def clean_text(c: Column) -> Column:
    """Markup to plain text.

    Null becomes ''; tags become one space; character references are decoded
    once (so '&amp;lt;' gives '&lt;'); white space is collapsed and trimmed.
    The order matters: tags are removed before decoding, so an escaped tag
    such as '&lt;b&gt;' survives as '<b>'.
    """
    stripped = F.regexp_replace(F.coalesce(c, F.lit("")), TAG_PATTERN, " ")
    return collapse_whitespace(html_unescape(stripped))


def truncate(c: Column, max_chars: int) -> Column:
    """First ``max_chars`` code points; null becomes ''."""
    return F.substring(F.coalesce(c, F.lit("")), 1, max_chars)


def literal_pattern(term: Column) -> Column:
    """A regex matching ``term`` literally, between word boundaries.

    A boundary is a point with a word character on exactly one side, text
    ends counting as non-word, so the test at each end depends on whether
    the term itself starts or ends with a word character.
    """
    quoted = F.concat(F.lit(r"\Q"), F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    first_is_word = F.substring(term, 1, 1).rlike(WORD_CHAR)
    last_is_word = F.substring(term, -1, 1).rlike(WORD_CHAR)
    before = F.when(first_is_word, F.lit(f"(?<!{WORD_CHAR})")).otherwise(F.lit(f"(?<={WORD_CHAR})"))
    after = F.when(last_is_word, F.lit(f"(?!{WORD_CHAR})")).otherwise(F.lit(f"(?={WORD_CHAR})"))
    return F.concat(before, quoted, after)
