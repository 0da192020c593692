"""Joining rows with a table of their keys when some keys are very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one in so many rows, so there are fewer frequent keys than this.
FREQUENT = 100_000


def look_up(rows: DataFrame, keys: DataFrame, on: list[str], times: str) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which lists each key once.

    ``times`` is the column of ``keys`` that says how many rows have the key; the
    result lacks it. Frequent keys are sent to every task, so that their rows stay
    where they are. The others are joined by a shuffle in which no key is large.
    Both tables are read twice and should be stored ones. Null keys match nothing.
    """
    least = rows.count() // FREQUENT
    frequent = keys.filter(F.col(times) > least).drop(times)
    others = keys.filter(F.col(times) <= least).drop(times)
    apart = rows.join(F.broadcast(frequent.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(frequent), on).unionByName(apart.join(others, on))
