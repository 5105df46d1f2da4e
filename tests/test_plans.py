"""Physical plan checks: pruning, pushdown, bounded ranking and no Python UDFs."""

import os

from chanscope.plans import curation, reports, staging
from chanscope.session import fresh_folder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_the_columns_they_use(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    text = plan(reports.video_counts(spark, root))
    assert "body" not in text and "employees" not in text
    pruned = plan(staging.newer_than(spark, root, "2026-03-10").select("video_id"))
    assert "PushedFilters: [IsNotNull(inserted_date), GreaterThan(inserted_date" in pruned
    assert "ReadSchema: struct<video_id:string,inserted_date:date>" in pruned


def test_top_k_limits_groups_before_the_shuffle(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    text = plan(reports.top_k_videos(spark, root))
    assert "WindowGroupLimit" in text


def test_no_python_udf_anywhere_in_the_reports(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    for job in (reports.most_watched, reports.publishing_trend, reports.monthly_views,
                reports.subscriber_share, reports.video_counts, reports.trend_matrix):
        text = plan(job(spark, root))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_month_filter_prunes_curated_partitions(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    curated = fresh_folder(spark, "plan-test")
    monthly = curation.channel_monthly(spark, root, curated)
    views = reports.monthly_views(spark, root, "2026-03-14", monthly=monthly)
    assert "PartitionFilters: [isnotnull(published_month" in plan(views)


def test_newest_day_filter_reaches_the_scan(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    text = plan(staging.latest_snapshot(spark, root))
    assert "EqualTo(inserted_date,ScalarSubquery" in text


def test_most_watched_uses_no_window(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    text = plan(reports.most_watched(spark, root))
    assert "Window" not in text
    assert "LeftSemi" in text


def test_salary_rank_windows_only_distinct_pairs(spark, data_root):
    from chanscope.plans import employees

    root = os.path.join(data_root, "sf0.001")
    text = plan(employees.rank_within(spark, root))
    window_part = text[text.index("Window"):]
    assert "HashAggregate" in window_part
