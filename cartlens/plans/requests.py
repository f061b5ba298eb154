"""Parse the JSON parameters of report requests and filter actions by them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    sha2,
    when,
)

from cartlens.functions.text import id_list
from cartlens.operators.joins import lookup_join
from cartlens.sources.actions import read_actions
from cartlens.sources.tables import create_parameter_df, read_table
from cartlens.workspace import create_sized_session

PURCHASE_PATH = (1, 2, 3, 4, 5, 6, 7)

# Maps request JSON keys to output column names.
_PARAMETER_COLUMNS = {
    "startDate": "start_date",
    "endDate": "end_date",
    "startAge": "start_age",
    "endAge": "end_age",
    "professionals": "professionals",
    "city": "city",
    "gender": "gender",
    "keywords": "keywords",
    "categoryIds": "category_ids",
    "targetPageFlow": "target_page_flow",
}
_AGE_KEYS = ("startAge", "endAge")
_JSON_RULES = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_MAX_AGE_BIN = 12


class UnreadableRequest(ValueError):
    """Raised when the parameter string is not a JSON object or contains a non-integer age."""


@dataclass(frozen=True)
class ReportRequest:
    """The parameters of a report and the task ID added to its output rows.

    Bounds are inclusive. Missing or empty bounds and non-positive ages are ignored.
    """

    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    page_path: Sequence[int | str] = PURCHASE_PATH
    task_id: str = field(default_factory=lambda: str(uuid.uuid4()), compare=False)


STANDARD_PARAMETERS = '{startDate:"2019-07-17", endDate:"2019-07-25", startAge:"20", endAge:"50", targetPageFlow:"1,2,3,4,5,6,7"}'
STANDARD_REQUEST = ReportRequest(
    "2019-07-17", "2019-07-25", 20, 50, task_id="standard-request"
)


def parse_requests(conditions: DataFrame) -> DataFrame:
    """Parse rows of ``task_id`` and JSON ``params`` into ``is_valid`` and one typed column per parameter.

    Unquoted keys are allowed. Parameters that apply no filter are null, as are all parameters of an invalid request.
    """
    params = {key: nullif(col("_parsed")[key], lit("")) for key in _PARAMETER_COLUMNS}
    is_valid = col("_parsed").isNotNull()
    for key in _AGE_KEYS:
        age = when(params[key].rlike(r"\A[+-]?[0-9]+\z"), params[key].try_cast("int"))
        is_valid &= params[key].isNull() | age.isNotNull()
        params[key] = when(age > 0, age)
    return (
        conditions.withColumn("_parsed", _parse_json_object(col("params")))
        .withColumn("is_valid", is_valid)
        .select(
            "task_id",
            "is_valid",
            *(
                when(col("is_valid"), params[key]).alias(name)
                for key, name in _PARAMETER_COLUMNS.items()
            ),
        )
    )


def _parse_json_object(text: Column) -> Column:
    """Parse ``text`` into a struct of strings, or return null unless it is exactly one JSON object.

    The JSON parser ignores content after the first value. To detect trailing content, wrap the text in an array
    and require the second element to be a sentinel that the text cannot contain: its own SHA-256 digest.
    """
    fields = ", ".join(f"{key} string" for key in (*_PARAMETER_COLUMNS, "digest"))
    digest = sha2(text, 256)
    parsed = from_json(
        concat(lit("["), text, lit(',{digest:"'), digest, lit('"}]')),
        f"array<struct<{fields}>>",
        _JSON_RULES,
    )
    return when(get(parsed, 1)["digest"] == digest, get(parsed, 0))


def read_request(spark: SparkSession, parameters: str) -> ReportRequest:
    """Parse a single parameter string into a ``ReportRequest`` using ``parse_requests``."""
    row = parse_requests(
        create_parameter_df(spark, [("", parameters)], "task_id string, params string")
    ).first()
    if not row.is_valid:
        raise UnreadableRequest(
            f"not a JSON object with whole-number ages: {parameters!r}"
        )
    pages = tuple(page for page in (row.target_page_flow or "").split(",") if page)
    return ReportRequest(
        row.start_date, row.end_date, row.start_age, row.end_age, pages
    )


def filter_by_date_range(actions: DataFrame, request: ReportRequest) -> DataFrame:
    """Filter actions to the request's date range, comparing dates as strings."""
    if request.start_date:
        actions = actions.where(col("action_date") >= request.start_date)
    if request.end_date:
        actions = actions.where(col("action_date") <= request.end_date)
    return actions


def select_actions(
    actions: DataFrame, users: DataFrame, request: ReportRequest
) -> DataFrame:
    """Return the actions of registered users within the request's date and age ranges."""
    if (request.start_age or 0) > 0:
        users = users.where(col("age") >= request.start_age)
    if (request.end_age or 0) > 0:
        users = users.where(col("age") <= request.end_age)
    return lookup_join(
        filter_by_date_range(actions, request),
        users.select("user_id"),
        ["user_id"],
        "left_semi",
    )


def within_task_bounds() -> Column:
    """Return a predicate that checks ``action_date`` and ``age`` against the joined task's bounds."""
    date, age = col("action_date"), col("age")
    return (
        _optional_filter("start_date", date >= col("start_date"))
        & _optional_filter("end_date", date <= col("end_date"))
        & _optional_filter("start_age", age >= col("start_age"))
        & _optional_filter("end_age", age <= col("end_age"))
    )


def join_tasks(df: DataFrame, tasks: DataFrame) -> DataFrame:
    """Join each row to the tasks whose bounds include its ``action_date`` and ``age``.

    Each task is exploded into the ten-year age bins it covers, which turns the range join into an equi-join.
    """

    def to_age_bin(age: Column) -> Column:
        return least(greatest(floor(age / 10), lit(0)), lit(_MAX_AGE_BIN))

    start_bin = to_age_bin(coalesce("start_age", lit(0)))
    end_bin = to_age_bin(coalesce("end_age", lit(10 * _MAX_AGE_BIN)))
    binned_tasks = tasks.withColumn("_decade", explode(sequence(start_bin, end_bin)))
    return (
        df.withColumn("_decade", to_age_bin(col("age")))
        .join(binned_tasks, "_decade")
        .where(within_task_bounds())
        .drop("_decade")
    )


def count_task_audiences(
    actions: DataFrame, users: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Count the actions, sessions and users matching all filters of each task, in one pass over the log."""
    list_filters = {
        "professionals": col("professional"),
        "city": col("city_id").cast("string"),
        "keywords": col("search_keyword"),
        "category_ids": col("click_category_id").cast("string"),
    }
    user_attrs = users.select(
        "user_id", "age", "professional", col("gender").alias("user_gender")
    )
    matches = join_tasks(
        lookup_join(actions, user_attrs, ["user_id"]),
        tasks.withColumns({name: id_list(name) for name in list_filters}),
    )
    matches = matches.where(
        _optional_filter("gender", col("user_gender") == col("gender"))
    )
    for name, value in list_filters.items():
        matches = matches.where(_optional_filter(name, array_contains(name, value)))
    counts = (
        matches.groupBy("task_id", "user_id", "session_id")
        .count()
        .groupBy("task_id")
        .agg(
            F.sum("count").alias("action_count"),
            count_distinct("session_id").alias("session_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    return tasks.select("task_id").join(counts, "task_id", "left").fillna(0)


def _optional_filter(parameter: str, condition: Column) -> Column:
    return col(parameter).isNull() | condition


def read_valid_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Read the stored requests that pass validation."""
    return task_conditions_parse(spark, source).where("is_valid")


def task_conditions_parse(spark: SparkSession, source: str) -> DataFrame:
    """Parse all stored report requests into typed parameters, flagging invalid ones without failing the job."""
    return parse_requests(read_table(spark, source, "task_conditions"))


def filtered_actions(
    spark: SparkSession, source: str, request: ReportRequest = STANDARD_REQUEST
) -> DataFrame:
    """Return the shared input of the reports: unmodified actions filtered by date and age range."""
    return select_actions(
        read_actions(spark, source), read_table(spark, source, "user_info"), request
    )


def task_audience_counts(spark: SparkSession, source: str) -> DataFrame:
    """Compute the audience size of each valid stored request with all of its filters applied."""
    spark = create_sized_session(read_actions(spark, source))
    users = read_table(spark, source, "user_info")
    return count_task_audiences(
        read_actions(spark, source), users, read_valid_tasks(spark, source)
    )
