"""Broadcasting of tables whose size is measured first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def small(table: DataFrame) -> DataFrame:
    """Marked for broadcast if it is measured to have few rows; else a join shuffles it."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table
