import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartlens.plans import categories_sql, warehouse, warehouse_sql
from cartlens.plans.categories import category_counts
from cartlens.sources.actions import read_actions
from cartlens.sources.tables import SchemaMismatch, check_table, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    to_sorted_rows,
    write_source,
)


@pytest.fixture(scope="module")
def shuffled_deliveries(spark, awkward):
    """Split the actions into three random batches, with mixed dates and duplicates across batches."""
    rows = to_sorted_rows(read_actions(spark, awkward))
    random.Random(1).shuffle(rows)
    return [create_df(spark, rows[start::3], "user_visit_action") for start in range(3)]


def test_load_overwrites_existing_tables_and_is_readable_by_downstream_jobs(
    spark, awkward
):
    database = f"test{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.city_info")
    warehouse.warehouse_load(spark, awkward, database)
    for table_name in warehouse.WAREHOUSE_TABLES:
        assert_rows_equal(
            spark.table(f"{database}.{table_name}"),
            read_table(spark, awkward, table_name),
        )
    assert_matches_sql(
        category_counts(spark, f"catalog:{database}"),
        awkward,
        categories_sql.CATEGORY_COUNTS,
    )


def test_load_reports_zero_counts_for_empty_tables(spark, tmp_path):
    source = write_source(tmp_path)
    assert_matches_sql(
        warehouse.warehouse_load(spark, source), source, warehouse_sql.WAREHOUSE_LOAD
    )


@pytest.mark.parametrize(
    "columns",
    [
        {"city_id": [1], "city_name": ["a"]},
        {"city_id": ["1"], "city_name": ["a"], "area": ["b"]},
        {"city_id": [1], "city_name": ["a"], "area": ["b"], "extra": [1]},
    ],
    ids=["missing", "retyped", "extra"],
)
def test_schema_mismatch_aborts_entire_load(spark, tmp_path, columns):
    source = write_source(tmp_path)
    pq.write_table(pa.table(columns), tmp_path / "city_info.parquet")
    with pytest.raises(SchemaMismatch, match="city_info"):
        warehouse.warehouse_load(spark, source, "never_created")
    assert not spark.catalog.databaseExists("never_created")


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward, tmp_path):
    warehouse.actions_validate(spark, awkward, str(tmp_path))
    check_table(spark, str(tmp_path), "user_visit_action")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantined_df.where("reason IS NULL").isEmpty()
    assert_rows_equal(
        read_actions(spark, str(tmp_path)).union(quarantined_df.drop("reason")),
        read_actions(spark, awkward),
    )


def test_rerun_overwrites_catalog_fact_table(spark, awkward, tmp_path):
    database = f"test{uuid.uuid4().hex}"
    for _ in range(2):
        warehouse.product_action_facts(spark, awkward, database, str(tmp_path))
    assert_matches_sql(
        spark.table(f"{database}.product_action_facts"),
        awkward,
        warehouse_sql.PRODUCT_ACTION_FACTS,
    )


def test_merge_actions_is_idempotent_and_deduplicates_across_batches(
    spark, awkward, shuffled_deliveries, tmp_path
):
    table = warehouse.open_daily_actions_table(spark, str(tmp_path))
    for batch_df in shuffled_deliveries:
        warehouse.merge_actions(table, batch_df)
    files_before = set(tmp_path.glob("day=*/*"))
    warehouse.merge_actions(table, shuffled_deliveries[0])
    assert set(tmp_path.glob("day=*/*")) == files_before
    assert_rows_equal(table.read().drop("day"), read_actions(spark, awkward).distinct())


def test_merged_category_counts_match_full_recomputation(
    spark, awkward, shuffled_deliveries, tmp_path
):
    table = warehouse.open_daily_category_table(spark, str(tmp_path))
    for batch_index in (2, 0, 2, 1):
        warehouse.merge_category_counts(
            table, f"drop-{batch_index}", shuffled_deliveries[batch_index]
        )
    assert_matches_sql(table.read(), awkward, warehouse_sql.CATEGORY_DAILY_MERGE)
