"""Schemas for all input tables."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BIGINT = LongType()
_INT = IntegerType()
_TEXT = StringType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "user_visit_action": _build_schema(
        event_id=_BIGINT,
        action_date=_TEXT,
        user_id=_BIGINT,
        session_id=_TEXT,
        page_id=_BIGINT,
        action_time=_TEXT,
        search_keyword=_TEXT,
        click_category_id=_BIGINT,
        click_product_id=_BIGINT,
        order_category_ids=_TEXT,
        order_product_ids=_TEXT,
        pay_category_ids=_TEXT,
        pay_product_ids=_TEXT,
        city_id=_BIGINT,
    ),
    "user_info": _build_schema(
        user_id=_BIGINT,
        username=_TEXT,
        nickname=_TEXT,
        age=_INT,
        professional=_TEXT,
        gender=_TEXT,
    ),
    "product_info": _build_schema(
        product_id=_BIGINT, product_name=_TEXT, extend_info=_TEXT
    ),
    "city_info": _build_schema(city_id=_BIGINT, city_name=_TEXT, area=_TEXT),
    "task_conditions": _build_schema(task_id=_TEXT, params=_TEXT),
    # Files store the arrival time as timezone-naive UTC; TimestampType reads it as the correct instant.
    "ads_log": _build_schema(
        record_id=_BIGINT, received_at=TimestampType(), log_line=_TEXT
    ),
    "ads_blacklist": _build_schema(user_id=_TEXT),
    "ads_user_counters": _build_schema(counter_field=_TEXT, click_count=_BIGINT),
    "ads_result_store": _build_schema(
        store_key=_TEXT, store_field=_TEXT, store_value=_TEXT
    ),
}
