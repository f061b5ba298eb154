"""Test that a record with an out-of-range timestamp neither fails an ad stream nor counts as a click."""

import importlib

import pytest

from cartlens.cli import available_jobs
from tests.awkward import write_out_of_range_timestamps
from tests.support import assert_matches_sql

STREAMS = [
    "ads_topic_consume",
    "realtime_ads_run",
    "realtime_dashboard_publish",
    "realtime_restart_recovery",
    "stream_ad_click_sessions",
    "stream_ads_archive",
    "stream_ads_minute_counts",
    "stream_blacklist_users",
    "stream_day_area_city_ads",
    "stream_day_area_ads_top3",
    "stream_last_hour_ads_click",
    "stream_user_counters",
    "stream_blacklist_filter",
]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_tolerates_out_of_range_timestamps(spark, tmp_path, name):
    job = available_jobs()[name]
    source = write_out_of_range_timestamps(tmp_path)
    reference_sql = getattr(
        importlib.import_module(f"{job.__module__}_sql"), name.upper()
    )
    assert_matches_sql(job(spark, source), source, reference_sql)
