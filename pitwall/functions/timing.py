"""Parsing of the feed's ISO-8601 times into instants (TIMESTAMP, compared in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(c: Column | str) -> Column:
    """The instant an ISO-8601 text denotes, honouring its UTC offset.

    NULL stays NULL; text that is not a valid time fails the job, whatever the
    session's ANSI setting.
    """
    text = _col(c)
    parsed = F.try_to_timestamp(text)
    bad = text.isNotNull() & parsed.isNull()
    message = F.concat(F.lit("not an ISO-8601 time: "), text)
    return F.when(bad, F.raise_error(message).cast("timestamp")).otherwise(parsed)


def try_instant(c: Column | str) -> Column:
    """As :func:`instant`, but unparseable text becomes NULL instead of failing."""
    return F.try_to_timestamp(_col(c))
