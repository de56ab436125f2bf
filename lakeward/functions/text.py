"""Text expressions: tax ids, addresses and contact normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.plans.model import ADDRESS_COLUMNS

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: ColumnOrName) -> Column:
    """Keeps the ASCII digits 0-9 of a tax id, in order; NULL stays NULL.

    Punctuation, spaces and non-ASCII digits (full-width, Arabic-Indic) are removed; leading zeros
    stay and neither length nor check digits are validated.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "")


def tax_id_key(c: ColumnOrName, length: int = 11) -> Column:
    """The digits of a tax id when they can identify someone, else NULL.

    Counts only digit strings of exactly ``length`` characters that are not one digit repeated
    (``00000000000`` and the like are placeholders, never identities).
    """
    d = digits_only(c)
    return F.when((F.length(d) == length) & (d != F.repeat(F.substring(d, 1, 1), length)), d)


def full_address(*parts: ColumnOrName) -> Column:
    """Joins address parts with ``', '``, skipping NULL parts and keeping empty ones.

    With no arguments the six standard address columns are used.  The result is ``''`` when every
    part is NULL, never NULL.  Numbers are written in plain decimal.
    """
    cols = [_col(p) for p in (parts or ADDRESS_COLUMNS)]
    return F.concat_ws(", ", *[c.cast("string") for c in cols])


def strip_whitespace(c: ColumnOrName) -> Column:
    """Removes leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalized_email(c: ColumnOrName) -> Column:
    """An e-mail address trimmed and lower-cased (Unicode lower case); NULL when empty."""
    e = F.lower(strip_whitespace(c))
    return F.when(e != "", e)
