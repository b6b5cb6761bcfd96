"""Parameter handling shared by the jobs."""

from __future__ import annotations

import datetime as dt

from syncweave.spec import UTC


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """A UTC datetime from a datetime (naive means UTC) or ISO-8601 text."""
    if isinstance(value, str):
        text = value.strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)
