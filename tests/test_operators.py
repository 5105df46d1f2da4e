import datetime as dt

from chanscope.operators import aggregates, history, joins, snapshots

D = dt.date


def test_above_group_mean_excludes_equal_and_null(spark):
    df = spark.createDataFrame(
        [(1, "a", 10.0), (2, "a", 20.0), (3, "a", 15.0), (4, "a", None), (5, None, 99.0),
         (2, "a", 20.0)], "emp_id bigint, dept string, salary double")
    got = sorted(tuple(r) for r in joins.above_group_mean(df, "dept", "salary").collect())
    mean = (10 + 20 + 15 + 20) / 4
    assert got == [(2, "a", 20.0, mean), (2, "a", 20.0, mean)]


def test_share_rounds_half_to_even_and_zero_total(spark):
    df = spark.createDataFrame([("a", 1), ("b", 7)], "name string, n bigint")
    assert sorted((r.name, r.share_pct) for r in aggregates.share_of_total(df, "n").collect()) \
        == [("a", 12), ("b", 88)]
    zero = spark.createDataFrame([("a", 0), ("b", None)], "name string, n bigint")
    assert [r.share_pct for r in aggregates.share_of_total(zero, "n").collect()] == [None, None]
    odd = spark.createDataFrame([("a", 1), ("b", 2)], "name string, n bigint")
    assert sorted(r.share_pct for r in aggregates.share_of_total(odd, "n").collect()) == [33, 67]


def test_batch_ids_sizes(spark):
    rows = []
    for playlist, n in (("p0", 0), ("p50", 50), ("p51", 51)):
        for i in range(n):
            rows.append((D(2026, 3, 1), playlist, i // 20, i % 20, f"v{i}"))
    schema = "inserted_date date, playlist_id string, page_no int, item_no int, video_id string"
    df = spark.createDataFrame(rows, schema)
    got = {(r.playlist_id, r.batch_no): (r.n_ids, r.ids) for r in aggregates.batch_ids(df).collect()}
    assert sorted(got) == [("p50", 0), ("p51", 0), ("p51", 1)]
    assert got[("p51", 1)] == (1, "v50")
    assert got[("p50", 0)][1] == ",".join(f"v{i}" for i in range(50))


def test_trend_matrix_fills_gaps(spark):
    trend = spark.createDataFrame([("a", 3, 202402, "Feb 2024"), (None, 1, 202312, "Dec 2023")],
                                  "channel_name string, video_counts bigint, published_month int, "
                                  "publishedmonthyear string")
    grid = aggregates.trend_matrix(trend, D(2024, 3, 15), 2)
    got = sorted(((r.channel_name or ""), r.published_month, r.video_counts, r.publishedmonthyear)
                 for r in grid.collect())
    assert got == [("", 202401, 0, "Jan 2024"), ("", 202402, 0, "Feb 2024"),
                   ("", 202403, 0, "Mar 2024"), ("a", 202401, 0, "Jan 2024"),
                   ("a", 202402, 3, "Feb 2024"), ("a", 202403, 0, "Mar 2024")]


def test_channel_series_order(spark):
    df = spark.createDataFrame([("a", 202402, "Feb 2024", 2.0), ("a", 202401, "Jan 2024", None),
                                ("a", 202401, "Jan 2024", 1.5), ("a", 202401, "Jan 2024", 0.5)],
                               "channel_name string, published_month int, "
                               "publishedmonthyear string, totalviews double")
    series = aggregates.channel_series(df).collect()[0].series
    assert [(s.published_month, s.totalviews) for s in series] == [
        (202401, None), (202401, 0.5), (202401, 1.5), (202402, 2.0)]


def test_day_windows_differ_at_month_start(spark):
    df = spark.createDataFrame([(D(2023, 10, 9),), (D(2023, 10, 10),), (D(2024, 9, 30),)],
                               "published_date date")
    days = [r[0] for r in snapshots.trailing_days(df, "2024-09-10").collect()]
    months = [r[0] for r in snapshots.trailing_months(df, "2024-09-10").collect()]
    assert days == [D(2023, 10, 10)]
    assert months == [D(2023, 10, 9), D(2023, 10, 10), D(2024, 9, 30)]


def test_latest_snapshot_versus_latest_per_key(spark):
    df = spark.createDataFrame([("a", D(2024, 1, 2)), ("a", D(2024, 1, 2)), ("b", D(2024, 1, 1))],
                               "k string, inserted_date date")
    assert snapshots.latest_snapshot(df).count() == 2
    assert sorted(r.k for r in snapshots.latest_per_key(df, "k").collect()) == ["a", "a", "b"]


def test_load_mark_default_for_missing_or_empty(spark):
    full = spark.createDataFrame([(D(2024, 1, 5),), (D(2024, 1, 3),)], "inserted_date date")
    other = spark.createDataFrame([(D(2024, 1, 4),)], "inserted_date date")
    empty = spark.createDataFrame([], "inserted_date date")
    assert snapshots.load_mark([full, other]).first()[0] == D(2024, 1, 4)
    assert snapshots.load_mark([full, empty]).first()[0] == D(2020, 1, 1)
    assert snapshots.load_mark([full, None]).first()[0] == D(2020, 1, 1)
    newer = snapshots.newer_than(
        spark.createDataFrame([(D(2020, 1, 1),), (D(2020, 1, 2),)], "inserted_date date"),
        D(2020, 1, 1))
    assert [r[0] for r in newer.collect()] == [D(2020, 1, 2)]


def test_vanished_and_title_changes(spark):
    rows = [("p", D(2024, 1, 1), "v1", "t1"), ("p", D(2024, 1, 1), "v2", "t2"),
            ("p", D(2024, 1, 3), "v1", "t1b"), ("q", D(2024, 1, 2), "v9", "x")]
    df = spark.createDataFrame(rows, "playlist_id string, inserted_date date, video_id string, "
                                     "title string")
    gone = [tuple(r) for r in history.vanished_videos(df).collect()]
    assert gone == [("p", D(2024, 1, 3), "v2", D(2024, 1, 1))]
    edits = [tuple(r) for r in history.title_changes(df).collect()]
    assert edits == [("v1", D(2024, 1, 3), D(2024, 1, 1), "t1", "t1b")]


def test_attach_channel_keeps_unmatched(spark):
    videos = spark.createDataFrame([("v1", "p", D(2024, 1, 1)), ("v2", None, D(2024, 1, 1))],
                                   "video_id string, playlist_id string, inserted_date date")
    chans = spark.createDataFrame([("A", "p", D(2024, 1, 1)), ("A2", "p", D(2024, 1, 1)),
                                   ("A", "p", D(2024, 1, 1)), ("N", None, D(2024, 1, 1))],
                                  "channel_name string, playlist_id string, inserted_date date")
    got = sorted((r.video_id, r.channel_name or "") for r in
                 joins.attach_channel(videos, chans).collect())
    assert got == [("v1", "A"), ("v1", "A2"), ("v2", "")]


def test_channel_table_one_day_behind(spark):
    videos = spark.createDataFrame([("v1", "p", D(2024, 1, 2), 5)],
                                   "video_id string, playlist_id string, inserted_date date, "
                                   "views bigint")
    chans = spark.createDataFrame([("A", "p", D(2024, 1, 1))],
                                  "channel_name string, playlist_id string, inserted_date date")
    same_day = joins.attach_channel(snapshots.latest_snapshot(videos),
                                    snapshots.latest_snapshot(chans))
    by_playlist = joins.attach_latest_channel(videos, chans)
    assert [r.channel_name for r in same_day.collect()] == [None]
    assert [r.channel_name for r in by_playlist.collect()] == ["A"]


def test_stamp_combine_and_published_date(spark):
    from chanscope.operators.typing import with_published_date

    a = spark.createDataFrame([("x", "2024-08-31T20:00:00Z")], "id string, published_at string")
    b = spark.createDataFrame([("x", "2024-08-31T20:00:00Z")], "id string, published_at string")
    both = snapshots.combine([a, b])
    stamped = snapshots.stamp_snapshot(with_published_date(both), "2024-09-10")
    got = [tuple(r) for r in stamped.select("id", "published_date", "inserted_date").collect()]
    assert got == [("x", D(2024, 8, 31), D(2024, 9, 10))] * 2


def test_wide_trend_grid_has_one_column_per_channel(spark):
    trend = spark.createDataFrame([("a", 3, 202402, "Feb 2024"), ("b", 1, 202401, "Jan 2024")],
                                  "channel_name string, video_counts bigint, published_month int, "
                                  "publishedmonthyear string")
    wide = aggregates.trend_matrix_wide(aggregates.trend_matrix(trend, D(2024, 2, 10), 1))
    assert wide.columns == ["published_month", "publishedmonthyear", "a", "b"]
    assert [tuple(r) for r in wide.collect()] == [(202401, "Jan 2024", 0, 1),
                                                  (202402, "Feb 2024", 3, 0)]
