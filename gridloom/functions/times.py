"""UTC date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floor_micros_sql(timestamp: str, period: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period}))"


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(f"timestamp_micros({_floor_micros_sql(timestamp, _MICROS_PER_HOUR)})")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros_sql(timestamp, _MICROS_PER_DAY)} div {_MICROS_PER_DAY}))"
    )


def utc_year(timestamp: str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def in_utc_years(timestamp: str, years: Iterable[int]) -> Column:
    """Return whether a timestamp is in one of the UTC years, using ranges to allow Parquet predicate pushdown."""
    years = set(years)
    start_years = sorted(year for year in years if year - 1 not in years)
    end_years = sorted(year + 1 for year in years if year + 1 not in years)
    ranges = (
        f"{timestamp} >= TIMESTAMP '{start:04d}-01-01 00:00:00Z' AND "
        f"{timestamp} < TIMESTAMP '{end:04d}-01-01 00:00:00Z'"
        for start, end in zip(start_years, end_years)
    )
    return F.expr(" OR ".join(ranges) or "false")
