"""Reusable column expressions: strict dates, exact money, day counts, hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """Parse text written exactly ``yyyy-MM-dd`` as a real calendar date, else null.

    Never raises: text in another layout (``2024/07/15``, ``15-08-2025``,
    surrounding spaces) or a date that does not exist (``2025-02-29``) gives
    null, so callers can route such rows to a rejected set instead of failing
    the job. The cast parses strictly; writing the date back and comparing
    with the text rejects every other spelling, and the length rejects years
    with a sign or more than four digits.
    """
    text = col_of(c)
    parsed = text.try_cast(T.DateType())
    return F.when((F.length(text) == 10) & (parsed.cast(T.StringType()) == text), parsed)


def is_iso_date(c: str | Column) -> Column:
    return iso_date(c).isNotNull()


def to_cents(price: str | Column, precision: int = 20) -> Column:
    """A price held as a double, as an exact two-decimal number (null if it cannot fit)."""
    return col_of(price).try_cast(T.DecimalType(precision, 2))


def amount(quantity: str | Column, price: str | Column, precision: int = 24) -> Column:
    """quantity x price, exact to the cent, as ``decimal(precision, 2)``."""
    q = col_of(quantity).cast(T.DecimalType(10, 0))
    return (q * to_cents(price)).try_cast(T.DecimalType(precision, 2))


def money_total(c: str | Column) -> Column:
    """Exact sum of a decimal money column, 0 (not null) over no rows."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0).cast(T.DecimalType(22, 2))).cast(
        T.DecimalType(22, 2)
    )


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(col_of(later), col_of(earlier)).cast(T.IntegerType())


def delay_micros(received_at: str | Column, sale_date: str | Column) -> Column:
    """Microseconds from 00:00 UTC of ``sale_date`` to the ``received_at`` instant.

    Independent of the session time zone.
    """
    return F.unix_micros(col_of(received_at)) - F.unix_date(col_of(sale_date)).cast(
        "bigint"
    ) * F.lit(MICROS_PER_DAY)


def split_unit(key: str | Column) -> Column:
    """First eight hex digits of the MD5 of the key written in decimal, as an unsigned int.

    Depends only on the key, never on row order or partitioning.
    """
    text = F.abs(col_of(key)).cast("string")
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
