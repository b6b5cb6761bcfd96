"""Turning the application key typed into the CRM into a usable key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal digits only, to the very end of the text (\z, unlike $, does not
# accept a trailing line break).
_DIGITS = r"^[0-9]+\z"


def integer_key(col: Column | str) -> Column:
    """The key as a bigint: the text trimmed of blanks when it is decimal
    digits within bigint range (leading zeros allowed); otherwise null."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def canonical_key(col: Column | str) -> Column:
    """Digits between optional blanks as decimal text of any length, without
    blanks and leading zeros; other text as it is."""
    raw = F.col(col) if isinstance(col, str) else col
    text = F.trim(raw)
    return F.when(text.rlike(_DIGITS), F.regexp_replace(text, "^0+(?=[0-9])", "")).otherwise(raw)


def key_problem(col: Column | str) -> Column:
    """Why a key cannot be used for an integer target: 'missing' when it is
    null or blank, 'bad_key' when it is not a bigint; null when usable."""
    raw = F.col(col) if isinstance(col, str) else col
    text = F.trim(raw)
    return (
        F.when(raw.isNull() | (text == ""), F.lit("missing"))
        .when(integer_key(raw).isNull(), F.lit("bad_key"))
    )


def has_text_key(col: Column | str) -> Column:
    """The lookup keeps ids as text; only null and '' count as no key."""
    raw = F.col(col) if isinstance(col, str) else col
    return raw.isNotNull() & (raw != "")


def host_name(col: Column | str) -> Column:
    """A domain name as a bare host: trimmed, lower case, without a scheme,
    path, trailing dots or a leading ``www.``."""
    text = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    text = F.regexp_replace(text, r"^[a-z][a-z0-9+.-]*://", "")
    text = F.regexp_replace(text, r"/.*$", "")
    text = F.regexp_replace(text, r"\.+$", "")
    return F.regexp_replace(text, r"^www\.", "")
