"""Whole video rows are shuffled before they are grouped, so that no task has to hold all
rows of a file."""

import os

import pytest

from chanscope import schemas
from chanscope.plans import inputs, quality, reports, staging
from chanscope.streaming.state import StateTable


def grouped_while_reading(df) -> bool:
    """Whether a task that reads whole video rows also groups them."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "title" in line]
    assert scans
    for i in scans:
        while "Exchange" not in lines[i]:
            if "HashAggregate" in lines[i]:
                return True
            i -= 1
    return False


@pytest.mark.parametrize("job", [
    staging.video_daily_metrics,
    staging.video_dimension,
    quality.repeated_video_rows,
    reports.channel_monthly_all_snapshots,
    staging.attach_channel,
    staging.attach_playlist,
    quality.snapshot_coverage,
])
def test_rows_are_dealt_out_before_they_are_grouped(spark, data_root, job):
    assert not grouped_while_reading(job(spark, os.path.join(data_root, "sf0.001")))


def test_updates_are_dealt_out_before_they_are_merged(spark, data_root):
    rows = inputs.raw_videos(spark, os.path.join(data_root, "sf0.001"))
    state = StateTable(spark, "unused", schemas.VIDEO, "video_id", "inserted_date")
    assert not grouped_while_reading(state.merge(rows))
