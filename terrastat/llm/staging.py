"""Broadcasts whose size is checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20  # of wide columns


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS, wide: Sequence[str] = ()) -> DataFrame:
    """``df`` marked for broadcast if it is counted to have at most ``rows`` (narrow) rows and
    its ``wide`` columns at most 64 MB; a larger one is returned as it is and joined by a
    shuffle."""
    width = sum((F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c in wide), F.lit(0).cast("long"))
    count, size = df.limit(rows + 1).agg(F.count("*"), F.sum(width)).first()
    return F.broadcast(df) if count <= rows and (size or 0) <= BROADCAST_BYTES else df
