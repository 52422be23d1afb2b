"""Reducing the landed channel lists to one row per channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_channels(channels: DataFrame) -> DataFrame:
    """One row per ``channel_id``: the row of its latest ``ingest_date``.

    Ties within that day go to the greatest ``channel_type``, then the greatest
    ``channel_name``, NULL lowest. ``drops`` counts the distinct days the
    channel was landed. Values are kept exactly as landed.

    ``max`` over a struct compares field by field with NULL lowest, so the
    choice is one hash aggregate with partial aggregation, no sort. A column ``landed_on`` is kept.
    """
    more = [c for c in channels.columns if c == "landed_on"]
    best = F.max(F.struct("ingest_date", "channel_type", "channel_name", *more))
    return (
        channels.groupBy("channel_id")
        .agg(best.alias("__best"), F.count_distinct("ingest_date").alias("drops"))
        .select(
            "channel_id",
            F.col("__best.channel_name").alias("channel_name"),
            F.col("__best.channel_type").alias("channel_type"),
            F.col("__best.ingest_date").alias("ingest_date"),
            "drops",
            *[F.col(f"__best.{c}").alias(c) for c in more],
        )
    )
