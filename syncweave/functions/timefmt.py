"""Rendering and parsing the time texts a sync run stores.

Both renderings are exact to the microsecond: the ISO literal always carries
six fraction digits, and epoch seconds are computed in decimal arithmetic, so
no value passes through floating point.  The session must run in UTC
(``syncweave.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with a T separator and an explicit offset.
_ISO_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_text(ts: Column | str) -> Column:
    """UTC time as yyyy-MM-ddTHH:mm:ss.ffffff+00:00."""
    return F.concat(F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def epoch_text(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC with exactly six decimals, no exponent."""
    micros = F.unix_micros(_c(ts).cast("timestamp")).cast("decimal(20,0)")
    return (micros / F.lit(1_000_000)).cast("decimal(20,6)").cast("string")


def parse_epoch(text: Column | str) -> Column:
    """Epoch-seconds text as a UTC timestamp, exact to the microsecond; null
    unless the text is a plain decimal number."""
    t = _c(text)
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.timestamp_seconds(t.try_cast("decimal(20,6)")))


def iso_is_valid(text: Column | str) -> Column:
    """True when the text is an ISO date-time with T and an offset, and parses."""
    t = _c(text)
    return F.coalesce(t.rlike(_ISO_WITH_OFFSET) & F.try_to_timestamp(t).isNotNull(), F.lit(False))


def parse_iso(text: Column | str) -> Column:
    """Parse checkpoint text ('Z' or +hh:mm offset) to a UTC timestamp; null if invalid."""
    t = _c(text)
    return F.when(iso_is_valid(t), F.try_to_timestamp(t))


def parse_iso_strict(text: Column | str, what: str = "checkpoint") -> Column:
    """Like parse_iso, but text that does not parse fails the job."""
    t = _c(text)
    return F.when(iso_is_valid(t), F.try_to_timestamp(t)).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {what} text: "), F.coalesce(t, F.lit("NULL"))))
    )
