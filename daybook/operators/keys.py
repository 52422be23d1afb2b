"""Join keys on which NULL matches NULL.

The reports join orders to deliveries and payments with NULL keys matching
each other. Splitting a key into a value
column and an is-NULL flag turns that into a plain equi-join, so Spark can
hash-partition on it.

A key shared by many rows on both sides would yield all their pairs. Such hot
keys (NULL is always taken for one) are told apart beforehand, so that
ordinary keys can be joined row by row and hot ones by counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_VALUE = "__kv"
KEY_NULL = "__kz"
KEY = (KEY_VALUE, KEY_NULL)


def null_safe_key(column: str) -> list[Column]:
    """Value and is-NULL flag of a BIGINT key column, aliased to ``KEY``."""
    c = F.col(column).cast("bigint")
    return [F.coalesce(c, F.lit(0).cast("bigint")).alias(KEY_VALUE), c.isNull().alias(KEY_NULL)]


# A key with more fact rows than this is hot; up to MAX_LISTED hot keys are named one by one.
HOT_ROWS = 64
MAX_LISTED = 100
# Tasks over which the rows of one hot key are spread.
SPREAD = 64


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a fact table; ``values`` is None when there are too many to name."""

    values: tuple[int, ...] | None

    def listed(self, column: str) -> Column:
        """TRUE for NULL and for the hot keys that are named."""
        c = F.col(column)
        return c.isNull() | c.isin(*self.values) if self.values else c.isNull()

    def hot(self, column: str) -> Column:
        """TRUE where a key must be joined by counts: everywhere when the hot keys are too many to name."""
        return F.lit(True) if self.values is None else self.listed(column)

    def ordinary(self, column: str) -> Column:
        """TRUE where a key can be joined row by row."""
        c = F.col(column)
        if self.values is None:
            return F.lit(False)
        return c.isNotNull() & ~c.isin(*self.values) if self.values else c.isNotNull()


def hot_keys(facts: DataFrame, column: str) -> HotKeys:
    """Find the non-NULL keys with more than ``HOT_ROWS`` rows; at most ``MAX_LISTED`` + 1 reach the driver."""
    counts = facts.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("bigint").alias("key")).count()
    found = counts.where(F.col("count") > HOT_ROWS).select("key").limit(MAX_LISTED + 1).collect()
    return HotKeys(None if len(found) > MAX_LISTED else tuple(sorted(r["key"] for r in found)))
