"""Lookups that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in so many of all rows is frequent; there are fewer of these.
SHARES = 50_000


def look_up(rows: DataFrame, table: DataFrame, key: str, count: str = "n") -> DataFrame:
    """Inner join of ``rows`` to ``table`` on ``key``, unique in ``table``.

    ``count`` says how many of the rows have a key. The frequent keys, at most
    ``SHARES`` of them, are broadcast, so their rows stay where they are; only
    the rest is shuffled, and no key of it has many rows.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = table.where(F.col(count) * SHARES > total)
    rest = table.where(F.col(count) * SHARES <= total)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(others.join(rest, key))
