"""Date expressions: calendar ages, blanking reversed terms, day differences."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(d: _dt.date | str | Column | None) -> Column:
    if d is None:
        return F.current_date()
    if isinstance(d, Column):
        return d
    return F.lit(d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d))


def calendar_age(born: ColumnOrName, as_of: _dt.date | str | Column | None = None) -> Column:
    """Year of ``as_of`` minus year of birth, ignoring the birthday; NULL without a birth date.

    ``as_of`` should be fixed once per run so that every age of a run agrees; it defaults to the
    current date.  Future birth dates give negative ages.
    """
    return (F.year(_date(as_of)) - F.year(_col(born))).cast("int")


def null_if_before(end: ColumnOrName, start: ColumnOrName) -> Column:
    """NULL for an end date earlier than its start; an equal end, or a NULL start, keeps the end."""
    end, start = _col(end), _col(start)
    return F.when(end < start, F.lit(None)).otherwise(end)


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """``later - earlier`` in days as int; NULL when either side is NULL."""
    return F.datediff(_col(later), _col(earlier)).cast("int")
