"""Exact distinct counts of ``feed_id`` using 64-bit bitmaps.

Group by the desired keys and :func:`id_block`, aggregate with :func:`id_mask`, then count the set
bits with :func:`id_count`. Duplicate ids set the same bit, so they are deduplicated before the
shuffle, and consecutive ids need only one row of shuffle data or streaming state per 64 cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright, when


def id_block() -> Column:
    """Return the grouping key for the 64-id block that contains the row's ``feed_id``."""
    return shiftright("feed_id", 6).alias("id_block")


def id_mask(condition: Column | None = None) -> Column:
    """Aggregate a block's ids into a bitmask, optionally only for rows matching ``condition``."""
    bit = expr("shiftleft(1L, int(feed_id & 63))")
    return bit_or(bit if condition is None else when(condition, bit).otherwise(0))


def id_count(mask_col: str) -> Column:
    """Count ids by summing the set bits in ``mask_col``, keeping the column name."""
    return F.sum(bit_count(mask_col)).alias(mask_col)
