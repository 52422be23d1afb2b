"""The presentation zone: reports partitioned by business year, month and day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

PARTITION_COLUMNS = ("year", "month", "day")


def write_report(report: DataFrame, path: str, clear_days: Iterable[tuple[int, int, int]] = ()) -> None:
    """Replace the day partitions present in ``report`` and leave all others.

    Dynamic partition overwrite rewrites exactly the ``year=/month=/day=``
    folders the data touches. Each day becomes one gzip Parquet file, rows in
    key order. ``clear_days`` lists days that must end up empty although the
    report has no rows for them; each is overwritten with an empty file.
    """
    (
        report.repartition(*PARTITION_COLUMNS)
        .sortWithinPartitions(*report.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    empty = report.limit(0).drop(*PARTITION_COLUMNS)
    for year, month, day in clear_days:
        empty.coalesce(1).write.mode("overwrite").option("compression", "gzip").parquet(
            f"{path.rstrip('/')}/year={year}/month={month}/day={day}"
        )
