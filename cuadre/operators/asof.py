"""Forward as-of join with a time tolerance, avoiding a per-key cross join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    timestamp_seconds,
    unix_seconds,
)


def next_event_within(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tolerance: timedelta,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the earliest matching event time within ``tolerance`` after each row.

    Events are matched on ``keys``, and null keys never match. Both bounds are inclusive, and times
    are truncated to seconds. Each key's rows are split into time buckets of length ``tolerance``,
    and each event is replicated to the preceding bucket. A window partition therefore holds at
    most one row per second across two buckets, regardless of key skew.
    """
    tolerance_seconds = int(tolerance.total_seconds())
    with_seconds = df.withColumn("_second", unix_seconds(time_column))
    bucket = floor(col("_second") / tolerance_seconds)

    bucketed_rows = with_seconds.select(*keys, "_second", bucket.alias("_span"))
    bucketed_events = events.withColumn("_second", unix_seconds(time_column)).select(
        *keys,
        "_second",
        explode(array(bucket, bucket - 1)).alias("_span"),
        col("_second").alias("_event"),
    )
    timeline = (
        bucketed_rows.unionByName(bucketed_events, allowMissingColumns=True)
        .groupBy(*keys, "_span", "_second")
        .agg(F.min("_event").alias("_event"))
    )
    lookahead_window = Window.partitionBy(*keys, "_span").orderBy(desc("_second"))
    next_events = (
        timeline.withColumn("_event", F.min("_event").over(lookahead_window))
        .filter(
            (col("_span") == bucket)
            & (col("_event") - col("_second") <= tolerance_seconds)
        )
        .select(*keys, "_second", timestamp_seconds("_event").alias(output_column))
    )
    return with_seconds.join(next_events, [*keys, "_second"], "left").select(
        *df.columns, output_column
    )
