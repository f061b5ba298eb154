"""The dashboard store: string values addressed by key and field, like Redis hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from cartlens.sinks.incremental import KeyedTable, SortLayout

# Dashboards depend on these exact keys, so the typo in the last-hour key is kept for compatibility.
CITY_TOTALS_KEY = "day:area:city:ads"
TOP_ADS_KEY_PREFIX = "area:ads:top3:"
LAST_HOUR_KEY = "last:hour:clcik"
USER_COUNTERS_KEY = "day:userId:adsId"
BLACKLIST_KEY = "blacklist"

# Fields for totals and counters are prefixed with their day.
_DAY_OF_FIELD = "if(store_field LIKE '____-__-__:%', left(store_field, 10), '')"
_BY_KEY_AND_DAY = SortLayout("store_field", period=f"store_key, {_DAY_OF_FIELD}")


class DashboardStore(KeyedTable):
    """A table of ``store_key``, ``store_field`` and ``store_value``. Setting a value to null deletes its entry."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = "store_key string, store_field string, store_value string"
        super().__init__(
            spark, path, columns, ["store_key", "store_field"], _BY_KEY_AND_DAY
        )

    def under(self, key: str, touched: DataFrame | None = None) -> DataFrame:
        """Read the entries for ``key``, optionally only the fields in the single-column DataFrame ``touched``."""
        if touched is not None:
            touched = touched.toDF("store_field").withColumn("store_key", lit(key))
        return self.read(touched).where(col("store_key") == key)

    def replace_key(self, delivery: str, key: str, entries_df: DataFrame) -> None:
        """Atomically replace all entries for ``key`` and clear any streaming commit metadata of the same name."""
        self.upsert(delivery, entries_df, remove=self.under(key), notes={key: None})

    def _is_present(self) -> Column:
        return col("store_value").isNotNull()


def entries(
    df: DataFrame, key: Column | str, field: str, value: Column | str
) -> DataFrame:
    """Convert ``df`` to store entries. A string is a literal for ``key``, a column name for ``field`` and ``value``."""
    entries_df = df.select(lit(key), field, value).toDF(
        "store_key", "store_field", "store_value"
    )
    return entries_df.selectExpr(
        "store_key", "store_field", "string(store_value) AS store_value"
    )


def explode_json_counts(entries_df: DataFrame, label_column: str) -> DataFrame:
    """The elements of values like ``[{"9":41},{"2":30}]`` as ``name`` and ``click_count``, beside key and field."""
    exploded_df = entries_df.selectExpr(
        "*", "explode(from_json(store_value, 'array<map<string, bigint>>')) AS element"
    )
    return exploded_df.selectExpr(
        "store_key", "store_field", f"explode(element) AS ({label_column}, click_count)"
    )


def build_composite_field(*columns: str) -> Column:
    """Concatenate ``columns`` into a composite field, like ``2019-07-24:north:Harbin:5``."""
    return concat_ws(":", *columns)
