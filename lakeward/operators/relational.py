"""Relational building blocks: checked broadcasts and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest parent, in rows, that a lookup join will broadcast.  At ~100 bytes a row this keeps a
# broadcast well under 100 MB; anything larger is joined by shuffle and left to adaptive execution.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned unmarked, so the
    planner shuffles it (or adaptive execution broadcasts it if its runtime size turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """A small preview returned as a frame: the first ``n`` rows by ``order_by`` (repeatable), or any
    ``n`` rows without an order.  Ordering with a limit is a top-k, not a global sort."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
