import math
import os

import pytest

from pyspark.sql import functions as F

from chanscope.operators.sketches import approx_distinct, approx_quantiles
from chanscope.plans import inputs, reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_within_one_percent_of_rank(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = {r.playlist_id: r for r in reports.views_quantiles(spark, root).collect()}
    latest = inputs.latest_videos(spark, root).where(F.col("views").isNotNull())
    values = {}
    for r in latest.select("playlist_id", "views").collect():
        if r.playlist_id is not None:
            values.setdefault(r.playlist_id, []).append(r.views)
    assert set(got) == set(values)
    for pid, vs in values.items():
        vs.sort()
        n = len(vs)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank = max(1, math.ceil(q * n))
            lo, hi = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
            assert got[pid][name] in vs[lo - 1:hi], (pid, name)


def test_small_groups_are_exact(spark):
    df = spark.createDataFrame([("a", v) for v in range(1, 8)] + [("b", None), ("b", 4)],
                               "g string, v bigint")
    got = {r.g: (r.p50, r.p90, r.p99) for r in
           approx_quantiles(df, "g", "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    assert got == {"a": (4, 7, 7), "b": (4, 4, 4)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimate_within_five_percent(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    raw = inputs.raw_videos(spark, root)
    exact = {r.playlist_id: r.n for r in raw.where(F.col("playlist_id").isNotNull())
             .groupBy("playlist_id").agg(F.count_distinct("video_id").alias("n")).collect()}
    est = {r.playlist_id: r.estimated for r in approx_distinct(raw, "playlist_id", "video_id")
           .collect()}
    assert set(est) == set(exact)
    for pid, n in exact.items():
        assert abs(est[pid] - n) <= 0.05 * n
