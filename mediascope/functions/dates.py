"""Date and time helpers. The session time zone is UTC (see ``mediascope.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC-822 feed dates such as ``Thu, 24 Feb 2022 08:00:00 GMT``.
RFC822 = r"^[A-Z][a-z]{2}, (\d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2}) GMT$"
# Tweet times such as ``2022-03-05T14:22:01.000Z``.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def parse_feed_date(s) -> Column:
    """Date of an RFC-822 feed time; null when the text is not in that form."""
    body = F.regexp_extract(_col(s), RFC822, 1)
    return F.to_date(F.try_to_timestamp(F.nullif(body, F.lit("")), F.lit("dd MMM yyyy HH:mm:ss")))


def parse_iso_instant(s) -> Column:
    """An ISO-8601 UTC instant with milliseconds; null when null or unparseable."""
    return F.try_to_timestamp(_col(s), F.lit(ISO_MILLIS))


def iso_week(ts) -> Column:
    """ISO week number (1-53). Pair it with ``iso_year``: weeks repeat across years."""
    return F.weekofyear(_col(ts))


def iso_year(ts) -> Column:
    """The ISO week-numbering year, which differs from the calendar year around New Year."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts))


def bucket_start(ts, granularity: str) -> Column:
    """Start of the UTC ``day``, ``hour`` or ``minute`` bucket holding ``ts``."""
    if granularity not in ("day", "hour", "minute"):
        raise ValueError(f"granularity must be day, hour or minute, not {granularity!r}")
    return F.date_trunc(granularity, _col(ts))
