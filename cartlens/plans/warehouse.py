"""Warehouse ingestion of the action log: full loads, validation and incremental merges."""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from cartlens.functions.text import id_list, plain_number
from cartlens.functions.times import is_valid_time
from cartlens.operators.joins import lookup_join
from cartlens.plans.categories import count_categories
from cartlens.sinks.daily import DailyTable, collect_distinct_days
from cartlens.sinks.incremental import KeyedTable, SortLayout
from cartlens.sinks.results import CatalogTables, FolderTables
from cartlens.sources.actions import (
    NO_ID,
    deduplicate_actions,
    is_product_click,
    read_actions,
)
from cartlens.sources.deliveries import split_action_log
from cartlens.sources.schemas import SCHEMAS
from cartlens.sources.tables import check_table, create_parameter_df, read_table
from cartlens.workspace import checkpoint, make_unique_path, run_concurrently

WAREHOUSE_TABLES = ("user_visit_action", "user_info", "product_info", "city_info")
UNKNOWN_DAY = "unknown"

_ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)
_FACT_COLUMNS = (
    "event_id",
    "kind",
    "item_no",
    "day",
    "user_id",
    "session_id",
    "product_id",
    "product_name",
    "extend_info",
    "age",
    "gender",
    "professional",
    "city_name",
    "area",
)
_ID_LIST_PATTERN = r"\A[0-9]++(?:,[0-9]++)*+\z"


def profile_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column for tables of string and integer columns."""
    columns = [
        (name, column) for name, table in tables.items() for column in table.columns
    ]

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{columns.index((name, column))}, string(`{column}`)"
            for column in table.columns
        )
        return table.selectExpr(
            f"stack({len(table.columns)}, {stack_args}) AS (column_no, value)"
        )

    counts = (
        reduce(
            DataFrame.unionByName,
            (unpivot_table(name, table) for name, table in tables.items()),
        )
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
    indexed_columns = [(index, *column) for index, column in enumerate(columns)]
    column_lookup = create_parameter_df(
        spark, indexed_columns, "column_no int, table_name string, column_name string"
    )
    return column_lookup.join(counts, "column_no", "left").drop("column_no").fillna(0)


def with_reject_reason(
    actions: DataFrame, users: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with the first validation rule each row fails, or null for valid rows."""

    def flag_any_non_null(*columns: str) -> Column:
        return coalesce(*columns).isNotNull().cast("int")

    has_product = col("click_product_id") != NO_ID
    click_flag = ((col("click_category_id") != NO_ID) | has_product).cast("int")
    kind_count = (
        flag_any_non_null("search_keyword")
        + click_flag
        + flag_any_non_null(*_ID_LIST_COLUMNS[:2])
        + flag_any_non_null(*_ID_LIST_COLUMNS[2:])
    )
    reason = (
        when(col("session_id").isNull(), "no_session")
        .when(~is_valid_time(col("action_time")), "bad_time")
        .when(
            ~col("action_date").eqNullSafe(substring_index("action_time", " ", 1)),
            "date_mismatch",
        )
        .when(kind_count != 1, "bad_kind")
        .when(
            reduce(
                or_, (~col(name).rlike(_ID_LIST_PATTERN) for name in _ID_LIST_COLUMNS)
            ),
            "bad_list",
        )
        .when(col("_known_user_id").isNull(), "unknown_user")
        .when(col("_known_city_id").isNull(), "unknown_city")
        .when(has_product & col("_known_product_id").isNull(), "unknown_product")
    )
    # To avoid skew, actions without a product use event_id as the join key; their lookup result is ignored.
    joined = actions.withColumn(
        "product_id", coalesce(when(has_product, col("click_product_id")), "event_id")
    )
    for key, table in {
        "user_id": users,
        "city_id": cities,
        "product_id": products,
    }.items():
        joined = lookup_join(
            joined, table.select(key, lit(True).alias(f"_known_{key}")), [key], "left"
        )
    return joined.select(*actions.columns, reason.alias("reason"))


def build_product_facts(
    actions: DataFrame, products: DataFrame, users: DataFrame, cities: DataFrame
) -> DataFrame:
    """Explode actions into one row per product clicked, ordered or paid for, with product, user and city attributes."""
    ids_by_kind = {
        "click": when(is_product_click(), col("click_product_id").cast("string")),
        "order": col("order_product_ids"),
        "pay": col("pay_product_ids"),
    }
    events = deduplicate_actions(
        actions.where(coalesce(*ids_by_kind.values()).isNotNull()),
        _event_day().alias("day"),
        "user_id",
        "session_id",
        "city_id",
        *(ids.alias(kind) for kind, ids in ids_by_kind.items()),
    )
    # Join users and cities before exploding, while there is still only one row per action.
    events = lookup_join(
        events,
        users.select("user_id", "age", "gender", "professional"),
        ["user_id"],
        "left",
    )
    events = lookup_join(events, cities, ["city_id"], "left")
    items = (
        events.unpivot(
            [name for name in events.columns if name not in ids_by_kind],
            list(ids_by_kind),
            "kind",
            "ids",
        )
        .select("*", posexplode(id_list("ids")).alias("position", "product_id"))
        .withColumns(
            {"item_no": col("position") + 1, "number": plain_number(col("product_id"))}
        )
    )
    return lookup_join(
        items, products.withColumnRenamed("product_id", "number"), ["number"], "left"
    ).select(*_FACT_COLUMNS)


def _event_day() -> Column:
    return when(
        is_valid_time(col("action_time")), substring_index("action_time", " ", 1)
    ).otherwise(UNKNOWN_DAY)


def open_daily_actions_table(spark: SparkSession, path: str) -> DailyTable:
    """Open the table of deduplicated actions, partitioned by event date."""
    return DailyTable(
        spark, path, StructType(list(SCHEMAS["user_visit_action"])).add("day", "string")
    )


def merge_actions(table: DailyTable, batch: DataFrame) -> None:
    """Append a batch's new actions to their event-date partitions, or to ``unknown`` if the timestamp is invalid."""
    dated_batch = batch.withColumn("day", _event_day())
    table.append_new(
        dated_batch.dropDuplicates(["event_id"]),
        "event_id",
        collect_distinct_days(dated_batch),
        order="event_id",
    )


def open_daily_category_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of counts per ``action_date`` and category, which serves any date range without a log scan."""
    schema = "action_date string, category_id string, click_count bigint, order_count bigint, pay_count bigint"
    return KeyedTable(
        spark,
        path,
        schema,
        ["action_date", "category_id"],
        SortLayout("category_id", "action_date"),
    )


def merge_category_counts(table: KeyedTable, batch_id: str, batch: DataFrame) -> None:
    """Merge a batch's category counts idempotently, skipping it if ``batch_id`` was already applied."""
    if not table.has(batch_id):
        table.add(batch_id, checkpoint(count_categories(batch, ["action_date"])))


def warehouse_load(
    spark: SparkSession,
    source: str,
    database: str = "cartlens",
    location: str | None = None,
) -> DataFrame:
    """Overwrite the action log and its lookup tables in a catalog database, and return their column statistics.

    Nothing is overwritten unless all four inputs have their declared columns. A missing database is created at
    ``location``, or in the shared directory by default. Any job can then use ``catalog:<database>`` as its source.
    """
    run_concurrently(
        spark, *(partial(check_table, spark, source, name) for name in WAREHOUSE_TABLES)
    )
    warehouse = CatalogTables(
        spark, database, location or make_unique_path(spark, "warehouse")
    )
    loaded_tables = {
        name: warehouse.recreate(name, read_table(spark, source, name))
        for name in WAREHOUSE_TABLES
    }
    return profile_columns(spark, loaded_tables)


def actions_validate(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the action log's format and referential integrity, and list the rejected actions.

    Rejected rows are written to ``<output>/quarantine`` with their ``reason``. Valid rows are written unchanged to
    ``<output>/user_visit_action.parquet``, where any job can read them.
    """
    results = FolderTables(spark, output or make_unique_path(spark, "results"))
    actions = read_actions(spark, source)
    lookups = (
        read_table(spark, source, name)
        for name in ("user_info", "city_info", "product_info")
    )
    quarantine = results.recreate(
        "quarantine", with_reject_reason(actions, *lookups).where("reason IS NOT NULL")
    )
    valid_actions = lookup_join(
        actions, quarantine.select("event_id"), ["event_id"], "left_anti"
    )
    results.recreate("user_visit_action.parquet", valid_actions)
    return quarantine.groupBy("event_id", "reason").agg(count("*").alias("copies"))


def product_action_facts(
    spark: SparkSession,
    source: str,
    database: str = "cartlens",
    location: str | None = None,
) -> DataFrame:
    """Overwrite the warehouse's wide fact table, which has one row per product clicked, ordered or paid for."""
    lookups = (
        read_table(spark, source, name)
        for name in ("product_info", "user_info", "city_info")
    )
    warehouse = CatalogTables(
        spark, database, location or make_unique_path(spark, "warehouse")
    )
    return warehouse.recreate(
        "product_action_facts",
        build_product_facts(read_actions(spark, source), *lookups),
    )


def actions_daily_partitions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the log in batches into a table partitioned by day, and summarise each partition."""
    table = open_daily_actions_table(
        spark, output or make_unique_path(spark, "daily-actions")
    )
    for batch in split_action_log(read_actions(spark, source)):
        merge_actions(table, batch)
    return (
        table.read()
        .groupBy("day")
        .agg(
            count("*").alias("row_count"),
            count_distinct("session_id").alias("session_count"),
            F.min("event_id").alias("min_event_id"),
            F.max("event_id").alias("max_event_id"),
        )
    )


def category_daily_merge(spark: SparkSession, source: str) -> DataFrame:
    """Build a new table of daily category counts by merging the log in batches."""
    table = open_daily_category_table(
        spark, make_unique_path(spark, "daily-categories")
    )
    for index, batch in enumerate(split_action_log(read_actions(spark, source))):
        merge_category_counts(table, f"backfill-{index}", batch)
    return table.read()
