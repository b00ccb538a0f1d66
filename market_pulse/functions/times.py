"""Time expressions: strict ISO-8601, RFC 822 feed dates, epoch seconds.

All results are UTC instants; ISO text output is rendered in UTC, so jobs pin
the session time zone to UTC (see ``market_pulse.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally 'T' or one space and HH:mm, optional :ss with an
# optional 1-9 digit fraction, then an optional zone Z, +hh:mm/-hh:mm or
# +hhmm/-hhmm. Nothing else, no surrounding spaces.
ISO_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?(?:Z|[+-][0-9]{2}:[0-9]{2}|[+-][0-9]{4})?)?$"
)
# The same shapes for Spark's strict parser (impossible dates, hours and
# offsets fail); a text without a zone is read in the session zone, UTC.
_ISO_FORMAT = "yyyy-MM-dd[['T'][' ']HH:mm[:ss][.SSSSSSSSS][XXX][XX]]"

# RFC 822 dates: [Www, ]d Mon yyyy HH:mm[:ss] ZONE (the weekday is ignored).
RFC822_PATTERN = (
    r"^(?:[A-Za-z]+\s*,\s*)?([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})\s+"
    r"([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?\s+([A-Za-z]+|[+-][0-9]{4})$"
)
_RFC822_FORMAT = "yyyy MMM d HH:mm:ss XX"
# Named zones accepted in feed dates and their UTC offsets.
NAMED_ZONES = {
    "GMT": "+0000", "UT": "+0000", "UTC": "+0000", "Z": "+0000",
    "EST": "-0500", "EDT": "-0400", "CST": "-0600", "CDT": "-0500",
    "MST": "-0700", "MDT": "-0600", "PST": "-0800", "PDT": "-0700",
}

ISO_UTC_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"
RUN_ID_FORMAT = "yyyyMMdd'T'HHmmss'Z'"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def parse_iso_utc(text: Column) -> Column:
    """Strict ISO-8601 text to a UTC instant; anything else gives null.

    The shape is checked against ``ISO_PATTERN`` and the value parsed by
    Spark's strict resolver, which rejects impossible dates and times. No
    zone means UTC.
    """
    return F.when(text.rlike(ISO_PATTERN), F.try_to_timestamp(text, F.lit(_ISO_FORMAT)))


def is_iso_timestamp(text: Column) -> Column:
    """True when ``text`` is valid ISO-8601 text with a real date and time."""
    return parse_iso_utc(text).isNotNull()


def parse_rfc822_utc(text: Column) -> Column:
    """RFC 822 feed dates to a UTC instant; surrounding white space ignored.

    The weekday is ignored even when wrong; the month is an English
    abbreviation in any case; the zone is one of ``NAMED_ZONES`` (any case)
    or an offset +hhmm/-hhmm.
    """
    t = F.regexp_replace(text, _EDGE_SPACE, "")
    parts = F.split(F.regexp_replace(t, RFC822_PATTERN, "$3 $2 $1 $4:$5:$6|$7"), r"\|")
    stamp = F.regexp_replace(F.get(parts, 0), ":$", ":00")
    zone = F.upper(F.get(parts, 1))
    zones = F.create_map(*[F.lit(x) for kv in NAMED_ZONES.items() for x in kv])
    offset = F.coalesce(F.try_element_at(zones, zone), F.when(zone.rlike(r"^[+-][0-9]{4}$"), zone))
    return F.when(t.rlike(RFC822_PATTERN), F.try_to_timestamp(F.concat_ws(" ", stamp, offset), F.lit(_RFC822_FORMAT)))


def parse_feed_date(text: Column) -> Column:
    """A feed date in RFC 822 or ISO-8601 form, surrounding spaces ignored."""
    return F.coalesce(parse_rfc822_utc(text), parse_iso_utc(F.regexp_replace(text, _EDGE_SPACE, "")))


def to_iso_utc_seconds(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss+00:00, fractions dropped."""
    return F.date_format(ts, ISO_UTC_SECONDS)


#: Epoch seconds of the first second of year 1 and the last of year 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_to_iso(seconds: Column) -> Column:
    """Epoch seconds to UTC ISO text; '.ffffff' only for a non-zero fraction.

    Microseconds are the fraction rounded half to even, the integral part
    kept apart so that large epochs lose no precision. Null stays null, and
    times outside the years 1 to 9999 give null.
    """
    seconds = F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
    whole = F.floor(seconds)
    micros = F.bround((seconds - whole) * F.lit(1_000_000.0)).cast("long")
    carry = micros >= 1_000_000
    whole = F.when(carry, whole + 1).otherwise(whole)
    micros = F.when(carry, micros - 1_000_000).otherwise(micros)
    base = F.date_format(F.timestamp_seconds(whole), "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(seconds.isNotNull(), F.concat(base, frac, F.lit("+00:00")))


def now_iso(ts: Column | None = None) -> Column:
    """ISO-8601 text with microseconds and offset, e.g. 2026-06-01T00:00:41.732795+00:00."""
    return F.date_format(ts if ts is not None else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def run_id(ts: Column) -> Column:
    """The run id of a UTC time: yyyyMMdd'T'HHmmss'Z', second resolution."""
    return F.date_format(ts, RUN_ID_FORMAT)


def landing_date(ingested_at_text: Column) -> Column:
    """The landing folder date (yyyy-MM-dd) of an ISO ingestion time text."""
    return F.substring(ingested_at_text, 1, 10)
