"""Test the ad streaming jobs mid-run, across restarts, and against a click-by-click simulation."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

from cartlens.sinks.incremental import KEEP_SETTING
from cartlens.sinks.store import LAST_HOUR_KEY
from cartlens.sources.ad_log import parse_clicks
from cartlens.streaming.ad_history import ClickArchive, ClickSessions, MinuteCounts
from cartlens.streaming.ad_stream import AdStream, ClickBatch
from cartlens.streaming.blacklist import (
    PassedClicks,
    open_editable_blacklist,
    create_blacklist_stream,
)
from cartlens.streaming.dashboard import (
    LastHourClicks,
    read_last_hour_clicks,
    realtime_job,
)
from cartlens.streaming.publishing import PublishedDashboard
from cartlens.streaming.recovery import fail_before_checkpoint_commit
from cartlens.streaming.replay import Replay
from tests.support import (
    EPOCH,
    assert_rows_equal,
    create_df,
    ms,
    record,
    settings,
    write_source,
)

MINUTE_MS = 60_000


def _create_record_batches(spark, *batches):
    """Create one ad log DataFrame per batch of (arrival time, line) pairs."""
    return [
        create_df(
            spark,
            [record(1_000 * batch_index + i, *line) for i, line in enumerate(lines)],
            "ads_log",
        )
        for batch_index, lines in enumerate(batches)
    ]


def _simulate_store(lines, blacklist, counters, limit):
    """Compute the expected store entries by processing the clicks one at a time."""
    blacklisted_from_ms, counters = dict.fromkeys(blacklist, 0), Counter(counters)
    city_totals = Counter()
    area_counts = defaultdict(Counter)
    minute_counts = defaultdict(Counter)
    window_start_ms = (lines[-1][0] // 6_000 + 1) * 6_000 - 60 * MINUTE_MS
    for received_ms, line in lines:
        event_ms, area, city, user, ad = line.split(",")
        if received_ms >= blacklisted_from_ms.get(user, received_ms + 1):
            continue
        day, minute = (
            f"{EPOCH + timedelta(milliseconds=int(event_ms)):%Y-%m-%d %H:%M}".split()
        )
        counters[f"{day}:{user}:{ad}"] += 1
        if counters[f"{day}:{user}:{ad}"] > limit:
            blacklisted_from_ms.setdefault(user, (received_ms // 2_000 + 1) * 2_000)
        city_totals[f"{day}:{area}:{city}:{ad}"] += 1
        area_counts[day, area][ad] += 1
        if received_ms >= window_start_ms:
            minute_counts[ad][minute] += 1

    def serialize_counts(pairs):
        return json.dumps(
            [{name: count} for name, count in pairs], separators=(",", ":")
        )

    def serialize_top_three(ads):
        return serialize_counts(
            sorted(ads.items(), key=lambda pair: (-pair[1], pair[0]))[:3]
        )

    return [
        *(("blacklist", user, "1") for user in blacklisted_from_ms),
        *(("day:userId:adsId", field, str(count)) for field, count in counters.items()),
        *(
            ("day:area:city:ads", field, str(count))
            for field, count in city_totals.items()
        ),
        *(
            (f"area:ads:top3:{day}", area, serialize_top_three(ads))
            for (day, area), ads in area_counts.items()
        ),
        *(
            ("last:hour:clcik", ad, serialize_counts(sorted(counts.items())))
            for ad, counts in minute_counts.items()
        ),
    ]


def test_realtime_job_matches_simulation_with_mid_interval_batches_and_crash(
    spark, tmp_path
):
    rng = random.Random(1)
    midnight_ms = ms("2019-07-25")
    # Colons cause key collisions: users "a:b" and "a" share a counter, and two locations share a store field.
    user_ad_pairs = [
        ("a:b", "c"),
        ("a", "b:c"),
        ("a", "1"),
        ("listed", "1"),
        *((f"u{n}", ad) for n in range(6) for ad in ("1", "2", "10")),
    ]
    locations, lines = ["n,c1", "n:x,y", "n,x:y"], []
    for received_ms in range(midnight_ms - 14_000, midnight_ms + 14_000, 140):
        event_ms = received_ms - rng.choice([0, 0, 20_000])
        lines.append(
            (
                received_ms,
                ",".join(
                    [str(event_ms), rng.choice(locations), *rng.choice(user_ad_pairs)]
                ),
            )
        )
    counters = {"2019-07-24:u0:1": 4, "2019-07-24:a:1": 4, "2019-07-01:u1:1": 99}
    source_dir = write_source(
        tmp_path / "in", ads_blacklist=[("listed",)], ads_user_counters=counters.items()
    )

    def create_job():
        return realtime_job(
            spark, str(tmp_path / "job"), limit=4, start_from=source_dir
        )

    replay = Replay(
        spark, _create_record_batches(spark, lines[:50], [], lines[50:107], lines[107:])
    )
    with replay.running(job := create_job()) as run_next_batch:
        run_next_batch()
        assert_rows_equal(
            job.store.read(), _simulate_store(lines[:50], ["listed"], counters, 4)
        )
        run_next_batch()
    fail_before_checkpoint_commit(replay, create_job())
    replay.finish(create_job())
    assert_rows_equal(
        create_job().store.read(), _simulate_store(lines, ["listed"], counters, 4)
    )


def test_retry_completes_partially_written_batch_without_duplicates(
    spark, tmp_path, monkeypatch
):
    lines = [(time, "5,n,c,robot,1") for time in range(0, 6_000, 1_000)]
    (records_df,) = _create_record_batches(spark, [*lines, (5_000, "broken")])
    interrupted_job = realtime_job(spark, str(tmp_path), limit=2)
    monkeypatch.setattr(interrupted_job.store, "upsert", lambda *args, **kwargs: None)
    interrupted_job.process(interrupted_job.prepare(records_df), "batch-0")
    resumed_job = realtime_job(spark, str(tmp_path), limit=2)
    resumed_job.process(resumed_job.prepare(records_df), "batch-0")
    assert_rows_equal(resumed_job.store.read(), _simulate_store(lines, [], {}, 2))
    assert_rows_equal(resumed_job.quarantine.read(), [(6, "broken", "too_few_fields")])


def test_batches_from_new_checkpoint_are_not_skipped_as_already_applied(
    spark, tmp_path
):
    passed_clicks = PassedClicks(spark, str(tmp_path))
    for run_index, records_df in enumerate(
        _create_record_batches(spark, [(0, "0,n,c,u,1")], [(1, "0,n,c,u,2")])
    ):
        Replay(spark, [records_df]).finish(
            AdStream(spark, f"{tmp_path}/{run_index}", [passed_clicks])
        )
    assert_rows_equal(passed_clicks.table.read().select("ads_id"), [("1",), ("2",)])


def test_last_hour_window_slides_on_arrival_time_and_evicts_expired_state(
    spark, tmp_path
):
    view = LastHourClicks(spark, str(tmp_path))
    job = AdStream(spark, str(tmp_path), [view])
    batches = _create_record_batches(
        spark,
        [
            (5_999, "0,n,c,u,old"),
            (6_000, f"{ms('2019-07-20 23:50')},n,c,u,1"),
            (6_000, "0,n,c,u,1"),
        ],
        [(60 * MINUTE_MS, None)],
        [(61 * MINUTE_MS, None)],
        [(62 * MINUTE_MS, None)],
    )
    with Replay(spark, batches).running(job) as run_next_batch:
        run_next_batch()
        assert job.store.read().count() == 2
        run_next_batch()
        assert_rows_equal(
            job.store.read(), [("last:hour:clcik", "1", '[{"00:00":1},{"23:50":1}]')]
        )
        run_next_batch()
        run_next_batch()
    assert (
        job.store.read().isEmpty() and view.panes.between(-1, 63 * MINUTE_MS).isEmpty()
    )


def test_clock_ticks_alone_expire_ads_from_last_hour_window(spark, tmp_path):
    def create_job():
        return AdStream(spark, str(tmp_path), [LastHourClicks(spark, str(tmp_path))])

    batches = _create_record_batches(
        spark, [(0, "0,n,c,u,early"), (0, "0,n,c,u,both"), (6_000, "0,n,c,u,both")]
    )
    clock_ticks = (0, 60 * MINUTE_MS + 5_999, 60 * MINUTE_MS + 6_000, 90 * MINUTE_MS)
    replay = Replay(
        spark,
        batches,
        [create_df(spark, [(time,)], "clock_ms bigint") for time in clock_ticks],
    )
    with replay.running(job := create_job()) as run_next_batch:
        run_next_batch()
        run_next_batch()
        assert_rows_equal(
            read_last_hour_clicks(job.store).drop("minutes_json"),
            [("early", 1), ("both", 2)],
        )
    fail_before_checkpoint_commit(replay, create_job())
    assert_rows_equal(
        read_last_hour_clicks(create_job().store), [("both", 1, '[{"00:00":1}]')]
    )
    replay.finish(create_job())
    assert (
        create_job().store.read().isEmpty() and create_job().quarantine.read().isEmpty()
    )


def test_streaming_last_hour_view_overwrites_batch_rebuild(spark, tmp_path):
    job = AdStream(spark, str(tmp_path), [LastHourClicks(spark, str(tmp_path))])
    first_batch, second_batch = map(
        job.prepare,
        _create_record_batches(spark, [(0, "0,n,c,u,1")], [(MINUTE_MS, "0,n,c,u,2")]),
    )
    job.process(first_batch, "batch-0")
    rebuilt_df = create_df(
        spark, [(LAST_HOUR_KEY, "other", '[{"09:00":5}]')], "ads_result_store"
    )
    job.store.replace_key("rebuild", LAST_HOUR_KEY, rebuilt_df)
    job.process(second_batch, "batch-1")
    assert_rows_equal(
        read_last_hour_clicks(job.store).drop("minutes_json"), [("1", 1), ("2", 1)]
    )


def test_long_run_with_crash_at_compaction_matches_simulation_and_bounds_directory_count(
    spark, tmp_path
):
    def create_job():
        return realtime_job(spark, str(tmp_path), limit=3)

    def count_store_dirs():
        return len(list((tmp_path / "store").iterdir()))

    rng = random.Random(2)
    arrival_times = range(ms("2019-07-24 23:00"), ms("2019-07-25 00:45"), MINUTE_MS)
    lines = [
        (time, f"{time},n,c{rng.randrange(2)},u{rng.randrange(8)},{rng.randrange(4)}")
        for time in arrival_times
    ]
    replay = Replay(
        spark,
        _create_record_batches(
            spark, *(lines[i : i + 5] for i in range(0, len(lines), 5))
        ),
    )
    with settings(spark, {KEEP_SETTING: "1"}):
        with replay.running(create_job()) as run_next_batch:
            for _ in range(14):
                run_next_batch()
        fail_before_checkpoint_commit(replay, create_job())
        assert count_store_dirs() == 8 and len(create_job().store.superseded()) == 7
        replay.finish(create_job())
    assert_rows_equal(create_job().store.read(), _simulate_store(lines, [], {}, 3))


def test_bot_clicks_stay_aggregated_per_interval_when_another_user_id_has_colon(
    spark, tmp_path
):
    lines = [(time, "0,n,c,robot,1") for time in range(4_000)]
    lines += [(1, "0,n,c,a:b,c"), (2, "0,n,c,a,b:c"), (3, "0,n,c,a,b:c")]
    job, (records_df,) = realtime_job(spark, str(tmp_path)), _create_record_batches(
        spark, lines
    )
    batch = ClickBatch(
        "batch",
        parse_clicks(records_df),
        job.store,
        ["1970-01-01"],
        3_999,
        None,
        has_colon_users=True,
    )
    assert_rows_equal(
        job.gate.tally(batch).groupBy("user_id").count(),
        [("robot", 2), ("a:b", 1), ("a", 2)],
    )


def test_published_views_return_latest_data_via_sql_in_new_session(spark, tmp_path):
    def query_view(name):
        return spark.newSession().sql(f"SELECT * FROM live_ads.{name}")

    job = PublishedDashboard(realtime_job(spark, str(tmp_path)), "live_ads")
    assert all(
        query_view(name).isEmpty() for name in ("city_totals", "area_top3", "last_hour")
    )
    batches = _create_record_batches(
        spark,
        [(0, "0,n:x,c,u,1"), (0, "0,n:x,c,u,2")],
        [(61 * MINUTE_MS, f"{MINUTE_MS},n:x,c,u,2")],
    )
    with Replay(spark, batches).running(job) as run_next_batch:
        run_next_batch()
        assert_rows_equal(
            query_view("last_hour"), [("1", "00:00", 1), ("2", "00:00", 1)]
        )
        run_next_batch()
    assert_rows_equal(query_view("last_hour"), [("2", "00:01", 1)])
    assert_rows_equal(
        query_view("area_top3"),
        [("1970-01-01", "n:x", "2", 1, 2), ("1970-01-01", "n:x", "1", 2, 1)],
    )
    assert_rows_equal(
        query_view("city_totals"),
        [("1970-01-01", "n:x", "c", "1", 1), ("1970-01-01", "n:x", "c", "2", 2)],
    )


def test_external_blacklist_updates_apply_from_next_batch(spark, tmp_path):
    blacklist = open_editable_blacklist(spark, str(tmp_path / "list"))
    user_df = create_df(spark, [("u",)], "ads_blacklist")
    job, counts = create_blacklist_stream(spark, str(tmp_path / "job"), blacklist.path)
    with Replay(
        spark, _create_record_batches(spark, *([(0, f"0,n,c,u,{ad}")] for ad in "123"))
    ).running(job) as run_next_batch:
        run_next_batch()
        blacklist.upsert("add", user_df)
        run_next_batch()
        blacklist.upsert("remove", user_df.limit(0), remove=user_df)
        run_next_batch()
    assert_rows_equal(counts.read(), [("1", 1, 0), ("2", 0, 1), ("3", 1, 0)])


def test_late_click_merges_sessions_and_only_finalized_sessions_are_emitted(
    spark, tmp_path
):
    sessions = ClickSessions(spark, str(tmp_path))
    batches = _create_record_batches(
        spark,
        [(0, "0,n,c,u,1"), (39 * MINUTE_MS, f"{45 * MINUTE_MS},n,c,u,2")],
        [
            (40 * MINUTE_MS, f"{30 * MINUTE_MS},n,c,u,1"),
            (85 * MINUTE_MS, "0,n,c,wrong clock,1"),
        ],
        [(85 * MINUTE_MS + 1, f"{85 * MINUTE_MS},n,c,u,1")],
    )
    with Replay(spark, batches).running(
        AdStream(spark, str(tmp_path), [sessions])
    ) as run_next_batch:
        run_next_batch()
        assert sessions.read().count() == 2
        run_next_batch()
        assert sessions.closed.read().isEmpty()
        run_next_batch()
    assert_rows_equal(sessions.closed.read(), [("u", 0, 45 * MINUTE_MS, 3, 2)])
    assert sessions.read().count() == 2


def test_archive_and_minute_counts_recover_from_crash(spark, tmp_path):
    def create_job():
        return AdStream(
            spark,
            str(tmp_path),
            [ClickArchive(spark, str(tmp_path)), MinuteCounts(spark, str(tmp_path))],
        )

    line = "0,n,c,u,1"
    future_line = f"{ms('2030-01-01')},n,c,u,1"
    replay = Replay(
        spark,
        _create_record_batches(
            spark,
            [(1, line), (0.5, line), (2, future_line)],
            [(11 * MINUTE_MS - 1, line), (11 * MINUTE_MS, f"{line},x")],
        ),
    )
    fail_before_checkpoint_commit(replay, create_job())
    replay.finish(create_job())
    archive, counts = create_job().views
    assert_rows_equal(
        archive.table.read().select("record_id", "day"),
        [(1, "1970-01-01"), (2, "2030-01-01"), (1_001, "1970-01-01")],
    )
    assert_rows_equal(
        counts.table.read().drop("day"), [("1", 0, 3, 1), ("1", ms("2030-01-01"), 1, 0)]
    )
    assert_rows_equal(counts.late_clicks.read().select("record_id"), [(1_001,)])


def test_out_of_range_timestamps_are_quarantined_without_failing_stream(
    spark, tmp_path
):
    now = ms("2019-07-18 12:00")
    # Synthetic data: a timestamp in nanoseconds, and the minimum and maximum 64-bit integers.
    invalid_lines = [
        f"{time},north,c1,u1,7" for time in (now * 10**6, -(2**63), 2**63 - 1)
    ]
    minute_counts = MinuteCounts(spark, str(tmp_path))
    job = AdStream(spark, str(tmp_path), [minute_counts])
    Replay(
        spark,
        _create_record_batches(
            spark, [(now, line) for line in [*invalid_lines, f"{now},north,c1,u1,7"]]
        ),
    ).finish(job)
    assert_rows_equal(
        job.quarantine.read().select("log_line", "reason"),
        [(line, "bad_time") for line in invalid_lines],
    )
    assert_rows_equal(minute_counts.table.read(), [("2019-07-18", "7", now, 1, 0)])
