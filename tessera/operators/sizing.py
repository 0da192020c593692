"""Size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side (in bytes, its values as text) that is broadcast to every task.
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast when its rows hold at most ``max_bytes``.

    The bytes are added up where the rows are. A larger side is joined
    normally, letting Spark shuffle both sides on the key; this keeps
    multi-MB payload rows from being shuffled just to meet a run list.
    """
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns), F.lit(8))
    size = df.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
