"""Tests for the CLI, the Kafka source and the shared workspace helpers."""

from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from cartlens import cli
from cartlens.files import glob_paths
from cartlens.plans.warehouse import open_daily_actions_table, open_daily_category_table
from cartlens.sinks.store import BLACKLIST_KEY, CITY_TOTALS_KEY, DashboardStore
from cartlens.sources.ad_log import parse_clicks
from cartlens.sources.topic import build_kafka_options, parse_kafka_messages
from cartlens.streaming.ad_history import ClickSessions
from cartlens.streaming.orders import AdConversions
from cartlens.workspace import (
    CHECKPOINT_SETTING,
    bind_to_session,
    make_unique_path,
    scratch,
    clone_session,
    shared_folder,
    run_concurrently,
    stage,
)
from tests.support import action, assert_rows_equal, create_df, record, settings


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *args, **kwargs: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_missing_input_fails_with_clear_error(run, tmp_path, capsys):
    assert run("offline", "--input", tmp_path / "typo", "--output", tmp_path) == 2
    assert "Path does not exist" in capsys.readouterr().err and not list(
        tmp_path.iterdir()
    )


def test_realtime_resumes_with_unprocessed_files(spark, run, tmp_path):
    for offset in (0, 5_000):
        records_df = create_df(
            spark,
            [record(offset + n, offset + n, "0,n,c,u,1") for n in range(2)],
            "ads_log",
        )
        records_df.write.parquet(f"{tmp_path}/inbox/{offset}")
        path_args = (
            "--source",
            tmp_path / "inbox",
            "--store",
            tmp_path / "out",
            "--progress",
            tmp_path / "progress",
        )
        assert run("realtime", *path_args, "--click-limit", 3, "--drain") == 0
    store = DashboardStore(spark, f"{tmp_path}/out/store")
    assert_rows_equal(
        store.under(CITY_TOTALS_KEY).drop("store_key"), [("1970-01-01:n:c:1", "4")]
    )
    assert_rows_equal(store.under(BLACKLIST_KEY).drop("store_key"), [("u", "1")])


def test_realtime_can_start_from_latest_and_publish_views(spark, run, tmp_path):
    for ad_id in ("backlog", "new"):
        create_df(spark, [record(1, 0, f"0,n,c,u,{ad_id}")], "ads_log").write.parquet(
            f"{tmp_path}/inbox/{ad_id}"
        )
        path_args = ("--source", tmp_path / "inbox", "--store", tmp_path / "out")
        assert (
            run(
                "realtime",
                *path_args,
                "--from-latest",
                "--publish",
                "from_the_command_line",
                "--drain",
            )
            == 0
        )
    assert_rows_equal(
        spark.table("from_the_command_line.city_totals"),
        [("1970-01-01", "n", "c", "new", 1)],
    )


def test_streaming_jobs_read_their_required_sources(spark, run, tmp_path):
    create_df(spark, [record(1, 0, "0,n,c,1,9")], "ads_log").write.parquet(
        f"{tmp_path}/ads"
    )
    order = action(7, "1970-01-01 00:00:05", order_product_ids="1")
    create_df(spark, [order], "user_visit_action").write.parquet(f"{tmp_path}/actions")
    ads_args = ("--ads", tmp_path / "ads")
    actions_args = ("--actions", tmp_path / "actions")
    assert (
        run(
            "stream",
            "ad-conversions",
            *ads_args,
            *actions_args,
            "--store",
            tmp_path / "a",
            "--drain",
        )
        == 0
    )
    assert (
        run("stream", "ad-history", *ads_args, "--store", tmp_path / "b", "--drain")
        == 0
    )
    assert_rows_equal(
        AdConversions(spark, f"{tmp_path}/a").table.read(), [(1, "9", "1", 7, 5_000)]
    )
    assert_rows_equal(ClickSessions(spark, f"{tmp_path}/b").read(), [("1", 0, 0, 1, 1)])


def test_merging_same_delivery_is_idempotent(spark, run, tmp_path):
    create_df(
        spark, [action(1, click_category_id=4)] * 2, "user_visit_action"
    ).write.parquet(f"{tmp_path}/drop")
    for _ in range(2):
        assert (
            run(
                "merge",
                "--delivery",
                tmp_path / "drop",
                "--name",
                "monday",
                "--output",
                tmp_path,
            )
            == 0
        )
    assert (
        open_daily_actions_table(spark, f"{tmp_path}/daily_actions").read().count() == 1
    )
    assert_rows_equal(
        open_daily_category_table(spark, f"{tmp_path}/daily_categories").read(),
        [("2019-07-18", "4", 2, 0, 0)],
    )


def test_load_and_run_support_catalog_tables(spark, run, awkward, tmp_path, capsys):
    assert (
        run("load", "--input", awkward, "--database", "loaded", "--location", tmp_path)
        == 0
    )
    assert (
        run(
            "run",
            "page_counts",
            "--input",
            "catalog:loaded",
            "--output",
            "catalog:loaded",
        )
        == 0
    )
    assert "page_counts: 7 rows" in capsys.readouterr().out
    assert spark.table("loaded.page_counts").count() == 7


def test_jobs_are_listed_with_descriptions(run, capsys):
    assert run("jobs") == 0
    assert (
        "search_keyword_top10: Each day's ten most searched keywords."
        in capsys.readouterr().out
    )


def test_kafka_options_default_to_latest_offsets():
    assert build_kafka_options(
        "kafka://one:9092,two:9092/clicks?kafka.group.id=billing&maxOffsetsPerTrigger=5",
        "job",
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "clicks",
        "kafka.group.id": "billing",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
    }
    with pytest.raises(ValueError, match="topic"):
        build_kafka_options("kafka://one:9092", "job")


def test_each_streaming_job_uses_its_own_consumer_group(
    spark, run, tmp_path, monkeypatch
):
    group_ids = set()
    topic_url = "kafka://one:9092/clicks"

    def capture_group_id(spark, address, group):
        group_ids.add(build_kafka_options(address, group)["kafka.group.id"])

    monkeypatch.setattr(cli, "read_ad_stream", capture_group_id)
    monkeypatch.setattr(cli, "_keep_running", lambda *args: None)
    run("realtime", "--source", topic_url, "--store", tmp_path)
    run("stream", "ad-history", "--ads", topic_url, "--store", tmp_path)
    run(
        "stream",
        "ad-conversions",
        "--ads",
        topic_url,
        "--actions",
        tmp_path,
        "--store",
        tmp_path,
    )
    assert len(group_ids) == 3


def test_record_ids_are_unique_across_kafka_partitions(spark):
    messages_df = spark.range(2).selectExpr(
        "binary('5,北,c,u,1') AS value",
        "int(id) AS partition",
        "9L AS offset",
        "timestamp_millis(77) AS timestamp",
    )
    clicks_df = parse_clicks(parse_kafka_messages(messages_df))
    assert_rows_equal(
        clicks_df.select("record_id", "received_ms", "area"),
        [(9, 77, "北"), (2**48 + 9, 77, "北")],
    )


def test_cloned_session_inherits_config_without_modifying_original(spark):
    with settings(spark, {"spark.cartlens.jdbc.batchsize": "5"}):
        cloned = clone_session(spark, {"spark.sql.shuffle.partitions": "1"})
    assert (
        cloned.conf.get("spark.cartlens.jdbc.batchsize"),
        cloned.conf.get("spark.sql.shuffle.partitions"),
    ) == ("5", "1")
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert SparkSession.getActiveSession() is spark
    assert bind_to_session(spark, cloned.range(2)).sparkSession is spark


def test_scratch_cleans_up_only_data_staged_in_its_scope(spark):
    retained_df = stage(spark.range(1), "lasting")
    with scratch(spark):
        [temporary_df] = run_concurrently(
            spark, lambda: stage(spark.range(1), "passing")
        )
        assert temporary_df.count() == 1
    assert retained_df.count() == 1 and not glob_paths(
        spark, temporary_df.inputFiles()[0]
    )


def _mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_checkpoint_dir():
    assert make_unique_path(
        _mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/cartlens/x-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(_mock_cluster_session({}))
