"""Approximate distinct counts and quantiles from mergeable sketches.

Both aggregates build a small sketch per task and merge sketches after the
shuffle, so their cost and memory do not depend on how many rows one channel has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: str, log2_size: int = 14,
                    out: str = "estimated") -> DataFrame:
    """Sketch estimate of distinct ``value`` per non-null ``group``; 2**14 registers keep
    large groups within 1% or so, and small groups are counted exactly."""
    return (df.where(F.col(group).isNotNull()).groupBy(group)
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, log2_size)), F.lit(0))
                 .cast("double").alias(out)))


def approx_quantiles(df: DataFrame, group: str, value: str,
                     quantiles: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Quantiles of the non-null ``value`` per non-null ``group``: each is a value of
    the group whose rank is within ``n / accuracy`` of ``ceil(q * n)`` (exact for
    groups smaller than ``accuracy``)."""
    qs = list(quantiles.values())
    agg = (df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group)
           .agg(F.percentile_approx(value, qs, accuracy).alias("_q")))
    return agg.select(group, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])
