"""A mergeable quantile sketch stored as rows of counts in logarithmic buckets, as in DDSketch.

Sketches merge by adding their counts, so the result doesn't depend on partitioning or row order. A
sketch has under 1,500 rows for values up to a billion, regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, log1p, when

# The estimation error for a quantile value q is at most RELATIVE_ERROR * (q + RESOLUTION).
RELATIVE_ERROR = 0.01
RESOLUTION = 0.001

_BUCKET_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch a non-negative column per group as ``bucket`` and ``count`` rows, skipping nulls."""
    bucket = F.round(log1p(col(value_col) / RESOLUTION) / _BUCKET_WIDTH).cast("int")
    return df.dropna(subset=value_col).groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and one quantile column per named probability.

    A quantile is the smallest bucket value whose cumulative fraction is at least that probability.
    """
    window = Window.partitionBy(*keys)
    cumulative_df = sketches.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("bucket"))
            / F.sum("count").over(window),
            "value": expm1(col("bucket") * _BUCKET_WIDTH) * RESOLUTION,
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        *(
            F.min(when(col("reached") >= probability, col("value"))).alias(name)
            for name, probability in probabilities.items()
        ),
    )
