import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from cartlens.sinks import incremental, pruning
from cartlens.sinks.daily import DailyTable
from cartlens.sinks.database import SETTING_PREFIX, DatabaseTables
from cartlens.sinks.incremental import KEEP_SETTING, KeyedTable, SortLayout, RowTable
from cartlens.sinks.results import open_results
from tests.support import assert_rows_equal, create_df, settings

SCHEMA = "name string, n bigint"
EDGE_CASE_ROWS = [(None, 1), ("", 2), ("pen ", 3), ("Pen", None), ("墨🛒" * 20_000, -5)]


def embedded_database_url():
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["folder", "catalog", "database"])
def results(request, spark, tmp_path):
    outputs = {
        "folder": str(tmp_path),
        "catalog": f"catalog:test{uuid.uuid4().hex}",
        "database": embedded_database_url(),
    }
    return open_results(spark, outputs[request.param])


def test_recreate_replaces_rows_and_schema(spark, results):
    results.recreate("report", create_df(spark, [(1,)], "other int"))
    results.recreate("report", create_df(spark, EDGE_CASE_ROWS, SCHEMA))
    assert results.read("report").columns == ["name", "n"]
    assert_rows_equal(results.read("report"), EDGE_CASE_ROWS)


def test_refill_replaces_rows_and_preserves_schema(spark, results):
    results.refill("report", create_df(spark, [(9, "old")], "n int, name string"))
    results.refill("report", create_df(spark, EDGE_CASE_ROWS, SCHEMA))
    assert results.read("report").dtypes == [("n", "int"), ("name", "string")]
    assert_rows_equal(results.read("report").select("name", "n"), EDGE_CASE_ROWS)


@pytest.mark.parametrize("write", ["refill", "recreate"])
def test_failed_write_preserves_existing_table(spark, results, write):
    results.recreate("report", create_df(spark, [("old", 1)], SCHEMA))
    failing_df = spark.range(2).selectExpr(
        "'new' AS name", "if(id = 0, id, raise_error('lost on the way')) AS n"
    )
    with pytest.raises(Exception, match="lost on the way"):
        getattr(results, write)("report", failing_df)
    assert_rows_equal(results.read("report"), [("old", 1)])


def test_database_is_configured_from_settings_and_read_in_parallel(spark):
    with pytest.raises(ValueError, match="jdbc.url"):
        DatabaseTables.from_settings(spark)
    with settings(
        spark,
        {
            SETTING_PREFIX + "url": embedded_database_url(),
            SETTING_PREFIX + "numPartitions": "3",
        },
    ):
        database = DatabaseTables.from_settings(spark)
    database.recreate("report", create_df(spark, EDGE_CASE_ROWS, SCHEMA))
    stored_df = database.read("report", split_by="n")
    assert stored_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows_equal(stored_df, EDGE_CASE_ROWS)


def test_refill_recovers_from_duplicate_inserts_on_task_retry(spark, monkeypatch):
    database = open_results(spark, embedded_database_url())
    df = create_df(spark, [("a", 1)], SCHEMA)
    run_query = DatabaseTables._ask

    def run_query_after_duplicate_insert(self, query):
        monkeypatch.setattr(DatabaseTables, "_ask", run_query)
        df.write.format("jdbc").options(**self.options, dbtable="report").mode(
            "append"
        ).save()
        return run_query(self, query)

    monkeypatch.setattr(DatabaseTables, "_ask", run_query_after_duplicate_insert)
    assert_rows_equal(database.refill("report", df), [("a", 1)])


def test_keyed_table_matches_dict_across_compaction_and_reopening(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "_FOLD_EVERY", 3)
    batches = [
        ({"a": 1, None: 2}, ["x"]),
        ({"b": 3}, []),
        ({"a": 4}, ["a", None]),
        ({}, []),
        ({}, ["b"]),
        ({"c": 5}, []),
        ({None: 6}, []),
    ]
    expected = {}
    for batch_index, (upserts, deletes) in enumerate(batches):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
        deletes_df = create_df(spark, [(name,) for name in deletes], "name string")
        table.upsert(
            f"step-{batch_index}",
            create_df(spark, upserts.items(), SCHEMA),
            remove=deletes_df,
        )
        expected = {
            name: n for name, n in expected.items() if name not in deletes
        } | upserts
        assert_rows_equal(table.read(), expected.items())
    assert len(table.superseded()) == 6
    assert_rows_equal(
        table.read(touched=create_df(spark, [(None,), ("b",)], "name string")),
        [(None, 6)],
    )


def test_partial_compaction_preserves_tombstones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "_FOLD_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.upsert(
        "large", spark.range(20_000).selectExpr("string(id) AS name", "id AS n")
    )
    for name in ("1", "2"):
        deletes_df = create_df(spark, [(name, 0)], SCHEMA)
        table.upsert(f"without-{name}", deletes_df.limit(0), remove=deletes_df)
    assert len(table.superseded()) == 1
    assert_rows_equal(table.read().where("n < 4"), [("0", 0), ("3", 3)])


def test_compaction_does_not_restore_overwritten_rows(spark, tmp_path):
    table = RowTable(spark, str(tmp_path), "n bigint")
    for n in range(1, 19):
        (table.replace if n == 10 else table.append)(
            f"step-{n}", spark.range(n, n + 1, numPartitions=1).toDF("n")
        )
        if n >= 16:
            assert_rows_equal(table.read(), [(value,) for value in range(10, n + 1)])


@pytest.mark.parametrize("most_ranges", [256, 4, 2])
def test_range_pruning_returns_requested_keys_at_any_granularity(
    spark, tmp_path, monkeypatch, most_ranges
):
    monkeypatch.setattr(pruning, "MOST_RANGES", most_ranges)
    table = RowTable(
        spark, str(tmp_path), "n bigint", SortLayout("n", period="n DIV 1000")
    )
    table.append("all", spark.range(20_000).toDF("n"))
    lookup_keys = [(5,), (6,), (7,), (1_500,), (19_999,), (19_000,)]
    assert_rows_equal(
        table.read(touched=create_df(spark, [*lookup_keys, (-1,)], "n int")),
        lookup_keys,
    )


def test_committed_batch_ids_survive_retention_cleanup(spark, tmp_path):
    previous_table = RowTable(spark, str(tmp_path), "id bigint")
    previous_table.append("monday", spark.range(1))
    table = RowTable(spark, str(tmp_path), "id bigint")
    batch_ids = ["drop-3", "drop-1", "drop-4", "drop-007", "drop-9"]
    with settings(spark, {KEEP_SETTING: "1"}):
        for batch_id in batch_ids:
            table.replace(batch_id, spark.range(1))
    reopened = RowTable(spark, str(tmp_path), "id bigint")
    assert all(map(reopened.has, ["monday", *batch_ids])) and not any(
        map(reopened.has, ["drop-2", "drop-7", "drop-"])
    )
    assert [
        int(directory.name.split("-")[0]) for directory in sorted(tmp_path.iterdir())
    ] == [1, 5, 6]


def test_add_is_idempotent_per_batch(spark, tmp_path):
    for batch_id in ("tuesday", "monday", "tuesday"):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["name"]).add(
            batch_id, create_df(spark, [(None, 1), (batch_id, 5)], SCHEMA)
        )
    assert_rows_equal(
        KeyedTable(spark, str(tmp_path), SCHEMA, ["name"]).read(),
        [(None, 2), ("monday", 5), ("tuesday", 5)],
    )


def test_interrupted_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = RowTable(spark, str(tmp_path), SCHEMA)
    table.append("first", create_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="lost on the way"):
        table.append(
            "second",
            spark.range(2).selectExpr(
                "'b' AS name", "if(id = 0, id, raise_error('lost on the way')) AS n"
            ),
        )
    reopened = RowTable(spark, str(tmp_path), SCHEMA)
    assert not reopened.has("second")
    reopened.append("second", create_df(spark, [("b", 2)], SCHEMA))
    reopened.replace("third", reopened.read().selectExpr("name", "n * 10 AS n"))
    assert_rows_equal(
        RowTable(spark, str(tmp_path), SCHEMA).read(), [("a", 10), ("b", 20)]
    )


def test_rejects_path_traversal_in_batch_id(spark, tmp_path):
    with pytest.raises(ValueError, match="delivery name"):
        RowTable(spark, str(tmp_path), SCHEMA).append(
            "../elsewhere", create_df(spark, [], SCHEMA)
        )


def test_daily_table_writes_preserve_other_partitions(spark, tmp_path):
    schema = "day string, id bigint"
    table = DailyTable(spark, str(tmp_path), StructType.fromDDL(schema))
    assert table.read().isEmpty()
    table.replace_days(create_df(spark, [("2019-07-01", 1), ("2019-07-02", 2)], schema))
    files_before = set(Path(tmp_path, "day=2019-07-01").iterdir())
    table.replace_days(create_df(spark, [("2019-07-02", 3)], schema))
    table.append_new(
        create_df(spark, [("2019-07-02", 3), ("2019-07-02", 4)], schema),
        "id",
        {"2019-07-02"},
        order="id",
    )
    assert set(Path(tmp_path, "day=2019-07-01").iterdir()) == files_before
    assert_rows_equal(
        table.read(), [("2019-07-01", 1), ("2019-07-02", 3), ("2019-07-02", 4)]
    )
