"""Forecasts for new uploads and places among all channels, on made-up and given rows."""

import datetime as dt
import math
import os
from chanscope.operators.uploads import first_week_forecast
from chanscope.plans import history

SCHEMA = "video_id string, published_date date, inserted_date date, views bigint"
START = dt.date(2026, 1, 1)


def rows_of(video, born, views):
    """One row for each age in ``views``, for a video published ``born`` days after the start."""
    day = START + dt.timedelta(born)
    return [(video, day, day + dt.timedelta(age), n) for age, n in views.items()]


def forecast(spark, rows):
    out = first_week_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r.video_id: r for r in out}


def test_forecast_learns_growth_from_finished_weeks_only(spark):
    # The newest day is 20, so weeks that ended by day 17 are known.
    past = [row for i in range(40) for row in rows_of(f"old{i}", i % 10, {
        1: 10 + 7 * i, 7: 4 * (10 + 7 * i) + 3})]
    new = rows_of("new", 18, {0: 3, 1: 99, 2: 120}) + rows_of("ended", 12, {1: 49, 7: 5})
    unknown = rows_of("unseen", 18, {0: 3, 2: 50})
    got = forecast(spark, past + new + unknown)
    assert set(got) == {"new", "ended"}
    assert math.isclose(got["new"].predicted, 399, rel_tol=0.01)
    assert math.isclose(got["ended"].predicted, 199, rel_tol=0.01)
    assert (got["new"].week_views, got["ended"].week_views) == (None, 5)
    # What happens after the known days changes no forecast, and neither do repeated rows.
    later = rows_of("old1", 1, {17: 9 ** 9}) + rows_of("ended", 12, {7: 7 ** 7}) + past[:9]
    again = forecast(spark, past + new + unknown + later)
    assert again["ended"].week_views == 7 ** 7
    assert math.isclose(again["new"].predicted, got["new"].predicted)


def test_forecast_without_examples_or_rows(spark):
    got = forecast(spark, rows_of("new", 0, {1: 5, 2: 8}))
    assert got["new"].first_views == 5 and got["new"].predicted is None
    assert forecast(spark, []) == {}
    one = forecast(spark, rows_of("old", 0, {1: 0, 7: 0}) + rows_of("new", 9, {1: 5, 2: 8}))
    assert math.isclose(one["new"].predicted, 5)


def test_forecast_beats_the_first_day_by_half(spark, data_root):
    rows = [r for r in history.first_week_forecast(spark, os.path.join(data_root, "sf0.1")).collect()
            if r.week_views is not None]
    assert len(rows) >= 30

    def error(guess):
        return sum(abs(math.log((1 + guess(r)) / (1 + r.week_views))) for r in rows) / len(rows)
    assert error(lambda r: r.predicted) <= error(lambda r: r.first_views) / 2
