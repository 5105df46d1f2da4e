import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chanscope.operators.typing import type_channels, type_videos
from chanscope.plans import curation, inputs
from chanscope.session import fresh_folder
from chanscope.sources.curated import write_curated

D = dt.date


@pytest.fixture(scope="module")
def raw(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    return inputs.raw_videos(spark, root), inputs.raw_channels(spark, root)


def tables(spark, curated):
    out = {}
    for t in curation.LAYOUT:
        rows = curation.read_table(spark, curated, t).collect()
        out[t] = sorted(map(tuple, rows), key=str)
    return out


def test_promote_twice_equals_once(spark, raw):
    videos, channels = raw
    curated = fresh_folder(spark, "promote")
    first = sorted(map(tuple, curation.promote(spark, videos, channels, curated).collect()), key=str)
    state = tables(spark, curated)
    second = curation.promote(spark, videos, channels, curated).collect()
    assert sorted(map(tuple, second), key=str) == first
    assert tables(spark, curated) == state
    assert first


def test_day_by_day_equals_full_load_and_recovers_from_a_stop(spark, raw):
    videos, channels = raw
    days = sorted(r[0] for r in videos.select("inserted_date").distinct().collect())
    full = fresh_folder(spark, "promote")
    curation.promote(spark, videos, channels, full)
    stepwise = fresh_folder(spark, "promote")
    for day in sorted(set(days[::5] + [days[-1]])):
        cut_v = videos.where(F.col("inserted_date") <= F.lit(day))
        cut_c = channels.where(F.col("inserted_date") <= F.lit(day))
        curation.promote(spark, cut_v, cut_c, stepwise)
    assert tables(spark, stepwise) == tables(spark, full)


def test_stop_between_writes_is_repaired_by_the_next_run(spark, raw):
    videos, channels = raw
    days = sorted(r[0] for r in videos.select("inserted_date").distinct().collect())
    full = fresh_folder(spark, "promote")
    curation.promote(spark, videos, channels, full)
    broken = fresh_folder(spark, "promote")
    early_v = videos.where(F.col("inserted_date") < F.lit(days[-1]))
    early_c = channels.where(F.col("inserted_date") < F.lit(days[-1]))
    curation.promote(spark, early_v, early_c, broken)
    # A run that stopped after writing the channel and dimension tables only.
    newest = videos.where(F.col("inserted_date") == F.lit(days[-1]))
    write_curated(type_channels(channels.distinct()), f"{broken}/channel_data", ["inserted_date"])
    write_curated(type_videos(newest.distinct()).select(
        "playlist_id", "video_id", "title", "inserted_date", "published_date"),
        f"{broken}/video_details", ["playlist_id", "inserted_date"])
    assert curation.curated_load_mark(spark, broken) == days[-2]
    curation.promote(spark, videos, channels, broken)
    assert tables(spark, broken) == tables(spark, full)


def test_backfill_touches_only_given_days(spark, raw):
    videos, channels = raw
    curated = fresh_folder(spark, "promote")
    curation.promote(spark, videos, channels, curated)
    before = curation.read_table(spark, curated, "video_details_dly")
    kept = sorted(map(tuple, before.where(F.col("inserted_date") != F.lit(D(2026, 3, 3))).collect()),
                  key=str)
    report = curation.promote(spark, videos, channels, curated, days=["2026-03-03", "2026-03-20"])
    days = {(r.table_name, r.inserted_date) for r in report.collect()}
    assert ("video_details_dly", D(2026, 3, 3)) in days
    assert all(d in (D(2026, 3, 3), None) for _, d in days)
    after = curation.read_table(spark, curated, "video_details_dly")
    assert sorted(map(tuple, after.where(F.col("inserted_date") != F.lit(D(2026, 3, 3))).collect()),
                  key=str) == kept


def test_rerun_on_the_same_day_writes_nothing_and_reports_the_same(spark, raw):
    videos, channels = raw
    curated = fresh_folder(spark, "promote")
    first = curation.promote(spark, videos, channels, curated).collect()
    mark = curation.curated_load_mark(spark, curated)
    files = set(spark.read.parquet(f"{curated}/channel_data").inputFiles())
    again = curation.promote(spark, videos, channels, curated, as_of=mark)
    assert first and sorted(again.collect(), key=str) == sorted(first, key=str)
    assert set(spark.read.parquet(f"{curated}/channel_data").inputFiles()) == files


def test_damaged_table_raises_instead_of_reloading_everything(spark, raw):
    videos, channels = raw
    curated = fresh_folder(spark, "promote")
    curation.promote(spark, videos, channels, curated)
    folder = f"{curated}/video_details_dly/inserted_date=2026-03-02"
    # Made-up damage for the test: a file that is not Parquet inside a partition.
    with open(f"{folder}/part-99999-damaged.parquet", "w") as handle:
        handle.write("not parquet")
    with pytest.raises(Exception):
        curation.curated_load_mark(spark, curated)


def test_monthly_sums_add_up_to_the_newest_snapshot(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    monthly = curation.channel_monthly(spark, root)
    latest = inputs.latest_videos(spark, root)
    names = inputs.raw_channels(spark, root)
    # Each video row counts once per distinct name of its channel that day.
    expanded = latest.join(names.select("playlist_id", "inserted_date", "channel_name").distinct(),
                           ["playlist_id", "inserted_date"], "left")
    want = expanded.agg(F.sum("views"), F.sum("likes"), F.sum("comments")).first()
    got = monthly.agg(F.sum("totalviews"), F.sum("totallikes"), F.sum("totalcomments")).first()
    assert tuple(got) == tuple(want)


def test_backfill_drops_a_playlist_that_the_corrected_day_lacks(spark, raw):
    videos, channels = raw
    day = D(2026, 3, 3)
    gone = (videos.where((F.col("inserted_date") == day) & F.col("playlist_id").isNotNull())
            .groupBy("playlist_id").count().orderBy("count", "playlist_id").first().playlist_id)
    curated = fresh_folder(spark, "promote")
    curation.promote(spark, videos, channels, curated, days=[day, D(2026, 3, 4)])
    corrected = videos.where((F.col("inserted_date") != day)
                             | ~F.col("playlist_id").eqNullSafe(gone))
    curation.promote(spark, corrected, channels, curated, days=[day])
    fresh = fresh_folder(spark, "promote")
    curation.promote(spark, corrected, channels, fresh, days=[day])
    held = curation.read_table(spark, curated, "video_details")
    want = curation.read_table(spark, fresh, "video_details")
    on_day = F.col("inserted_date") == day
    assert sorted(map(tuple, held.where(on_day).collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)
    # The other day keeps the playlist.
    assert held.where(~on_day & (F.col("playlist_id") == gone)).count() > 0
