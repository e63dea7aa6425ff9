"""Calendar-month expressions used by the retention metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """The first day of the date's calendar month, as a date."""
    return F.trunc(_col(c), "month")


def next_month(c: Column | str) -> Column:
    """The same day one calendar month later (December rolls into January)."""
    return F.add_months(_col(c), 1)


def month_label(c: Column | str) -> Column:
    """The date's calendar month as ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def month_start_text(c: Column | str) -> Column:
    """The first day of the date's month as ``yyyy-MM-01`` text."""
    return F.concat(F.date_format(_col(c), "yyyy-MM"), F.lit("-01"))
