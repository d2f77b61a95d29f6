"""Column expressions for log times: find, parse, zone, nanoseconds.

Spark timestamps hold microseconds; log times may carry nanoseconds.  Times are
therefore carried as ``ts_ns`` (``bigint`` nanoseconds since the epoch) next
to a ``timestamp`` cut to microseconds.  The sub-microsecond digits are taken
straight from the raw text.

Parsing never depends on the session time zone: the zone (or ``UTC`` for a
local reading) is appended to the text and read with the ``VV`` pattern
letter, so the parser returns the instant directly.
"""

from __future__ import annotations

import functools
import itertools
import re

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NANOS_PER_MICRO = 1000
# separator between the raw time and the appended zone id; outside quotes so
# it cannot merge with a quoted literal that ends the pattern
_ZONE_SEP = "|"
# pattern letters that carry a zone or offset
_ZONE_LETTERS = set("VzOXxZ")
# pattern letters Spark refuses when parsing, even under try_to_timestamp
UNSUPPORTED_LETTERS = set("En")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def find_timestamp(line: Column | str, regex: str) -> Column:
    """Whole text of the first match of ``regex`` in the line, or null.

    ``regexp_substr`` reads an empty match as null, so a second pass decides
    only for those lines whether the empty text was a real match.
    """
    line = _col(line)
    return F.coalesce(F.regexp_substr(line, F.lit(regex)), F.when(line.rlike(regex), F.lit("")))


def _pattern_runs(fmt: str):
    """Yield (kind, text) runs of a Java date-time pattern: 'quote' or a letter."""
    i, n = 0, len(fmt)
    while i < n:
        c = fmt[i]
        if c == "'":
            j = i + 1
            buf = []
            while j < n:
                if fmt[j] == "'":
                    if j + 1 < n and fmt[j + 1] == "'":
                        buf.append("'")
                        j += 2
                        continue
                    break
                buf.append(fmt[j])
                j += 1
            if j == i + 1 and j < n:  # '' is a literal quote
                buf = ["'"]
            yield "quote", "".join(buf)
            i = j + 1
            continue
        if c.isalpha():
            j = i
            while j < n and fmt[j] == c:
                j += 1
            yield c, fmt[i:j]
            i = j
            continue
        yield ("optional" if c in "[]" else "quote"), c
        i += 1


def letters_used(fmt: str) -> set[str]:
    """Pattern letters that occur outside quotes."""
    return {kind for kind, _ in _pattern_runs(fmt) if kind not in ("quote", "optional")}


def spark_pattern(fmt: str) -> str:
    """Java pattern as Spark's parser takes it: year-of-era ``u`` becomes ``y``."""
    out = []
    for quoted, runs in itertools.groupby(_pattern_runs(fmt), key=lambda run: run[0] == "quote"):
        if quoted:  # neighbours share one pair of quotes: two closing and opening ones would read as a quote mark
            out.append("'" + "".join(text for _, text in runs).replace("'", "''") + "'")
        else:
            out += ["y" * len(text) if kind == "u" else text for kind, text in runs]
    return "".join(out)


@functools.cache
def readable(pattern: str) -> bool:
    """Whether Spark accepts the pattern for parsing; it raises an error for some letters."""
    try:
        SparkSession.active().range(1).select(F.try_to_timestamp(F.lit("x"), F.lit(pattern))).collect()
    except PySparkException:
        return False
    return True


def has_zone(fmt: str) -> bool:
    return bool(letters_used(fmt) & _ZONE_LETTERS)


def _fraction_regex(fmt: str) -> tuple[str, int] | None:
    """Regex capturing the fraction digits of a raw time, and the S-run length.

    Only needed when the pattern asks for more than six fraction digits.
    """
    parts = []
    width = None
    for kind, text in _pattern_runs(fmt):
        if kind == "quote":
            parts.append(re.escape(text))
        elif kind == "optional":
            parts.append("(?:" if text == "[" else ")?")
        elif kind == "S" and width is None:
            width = len(text)
            parts.append(r"(\d+)")
        elif kind in "yuMdDHhkKmsSLQqwWeFgA" and not (kind in "ML" and len(text) >= 3):
            parts.append(r"\d+" if len(text) == 1 else r"\d{" + str(len(text)) + "}")
        else:
            parts.append(".+?")
    if width is None or width <= 6:
        return None
    return "^" + "".join(parts), width


def parse_instant_micros(raw: Column | str, fmt: str, zone: str | None) -> Column:
    """Microseconds since the epoch of ``raw`` read with ``fmt`` at ``zone``.

    Null when the text does not fit the pattern or names an impossible date or
    time, and throughout for a pattern that Spark cannot read.  A pattern that
    carries its own zone ignores ``zone``.
    """
    raw = _col(raw)
    pattern = spark_pattern(fmt)
    if not readable(pattern):
        return F.lit(None).cast("long")
    if has_zone(fmt):
        parsed = F.try_to_timestamp(raw, F.lit(pattern))
    else:
        zone_id = zone or "UTC"
        parsed = F.try_to_timestamp(
            F.concat(raw, F.lit(_ZONE_SEP + zone_id)),
            F.lit(pattern + _ZONE_SEP + "VV"),
        )
    return F.unix_micros(parsed)


def sub_micro_nanos(raw: Column | str, fmt: str) -> Column:
    """Nanoseconds below the microsecond (fraction digits 7-9), 0 if none."""
    found = _fraction_regex(fmt)
    if found is None:
        return F.lit(0).cast("bigint")
    regex, _ = found
    digits = F.regexp_extract(_col(raw), regex, 1)
    return F.coalesce(
        F.when(F.length(digits) > 6, F.rpad(F.substring(digits, 7, 3), 3, "0").cast("bigint")),
        F.lit(0).cast("bigint"),
    )


def _with_nanos(micros: Column, raw: Column | str, fmt: str) -> Column:
    """Nanoseconds of the time in ``micros``; null for years that 64 bits don't reach (before 1677 and after 2262)."""
    return F.try_add(F.try_multiply(micros, F.lit(NANOS_PER_MICRO)), F.when(micros.isNotNull(), sub_micro_nanos(raw, fmt)))


def parse_nanos(raw: Column | str, fmt: str, zone: str | None) -> Column:
    """Nanoseconds since the epoch of ``raw`` read with ``fmt`` at ``zone``."""
    return _with_nanos(parse_instant_micros(raw, fmt, zone), raw, fmt)


def local_nanos(raw: Column | str, fmt: str) -> Column:
    """The raw time as a date-time without zone, in nanoseconds since 1970-01-01T00:00."""
    micros = parse_instant_micros(raw, fmt, "UTC") if not has_zone(fmt) else None
    if micros is None:  # a zoned pattern has no local reading of its own
        micros = F.unix_micros(F.try_to_timestamp(_col(raw), F.lit(spark_pattern(fmt))))
    return _with_nanos(micros, raw, fmt)


def micros_of_nanos(ns: Column | str) -> Column:
    """Epoch nanoseconds floored to microseconds, exactly (no double rounding)."""
    return F.floor(_col(ns).cast("decimal(20,0)") / F.lit(NANOS_PER_MICRO)).cast("bigint")


def ntz_from_nanos(ns: Column | str) -> Column:
    """``timestamp_ntz`` for nanoseconds since 1970-01-01T00:00, cut to microseconds."""
    ns = _col(ns)
    return F.timestamp_add(
        "MICROSECOND", micros_of_nanos(ns), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def ts_from_nanos(ns: Column | str) -> Column:
    """``timestamp`` (an instant) for epoch nanoseconds, cut to microseconds."""
    return F.timestamp_micros(micros_of_nanos(ns))


def nanos_of(ts: Column | str) -> Column:
    """Epoch nanoseconds of a ``timestamp`` column."""
    return F.unix_micros(_col(ts)) * NANOS_PER_MICRO


def instant_nanos(value) -> int:
    """Epoch nanoseconds of a Python datetime (naive means UTC) or ISO text."""
    import datetime as dt

    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000_000 + delta.microseconds * 1000
