"""Queries without SQL of their result, checked against brute-force versions."""

import os

from chanscope.plans import reports


def test_channel_series_equals_monthly_rows_grouped_in_python(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = reports.monthly_views(spark, root).collect()
    want = {}
    for r in rows:
        want.setdefault(r.channel_name, []).append(
            (r.published_month, r.publishedmonthyear, r.totalviews))
    for name in want:
        want[name].sort(key=lambda t: (t[0], t[2] is not None, t[2] or 0.0))
    got = {r.channel_name: [tuple(s) for s in r.series]
           for r in reports.channel_series(spark, root).collect()}
    assert got == want


def test_report_run_holds_each_report(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    run = reports.report_run(spark, root).collect()
    by_report = {}
    for r in run:
        by_report.setdefault(r.report, []).append((r.series, r.x, r.y))
    shares = [(r.channel_name, "share_pct", None if r.share_pct is None else float(r.share_pct))
              for r in reports.subscriber_share(spark, root).collect()]
    assert sorted(by_report["subscribers"], key=str) == sorted(shares, key=str)
    watched = [(r.channel_name, r.video_id, None if r.views is None else float(r.views))
               for r in reports.most_watched(spark, root).collect()]
    assert sorted(by_report["most_watched"], key=str) == sorted(watched, key=str)
    grid = reports.trend_matrix(spark, root).count()
    assert len(by_report["publishing_trend"]) == grid
    assert set(by_report) == {"subscribers", "videos_published", "publishing_trend",
                              "most_watched", "monthly_views"}


def test_report_run_writes_chart_data_once(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "charts")
    written = reports.report_run(spark, root, out=out)
    assert written.count() == reports.report_run(spark, root).count()
    assert sorted(p.name for p in tmp_path.joinpath("charts").iterdir()
                  if p.name.startswith("report=")) == [
        "report=monthly_views", "report=most_watched", "report=publishing_trend",
        "report=subscribers", "report=videos_published"]
    try:
        reports.report_run(spark, root, out=out)
    except Exception as err:
        assert "exist" in str(err).lower()
    else:
        raise AssertionError("existing chart data was replaced")
