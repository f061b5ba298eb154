"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from cartlens.sources.schemas import SCHEMAS

EPOCH = datetime(1970, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def ms(text):
    """Convert an ISO-formatted UTC timestamp to epoch milliseconds."""
    return (datetime.fromisoformat(text) - EPOCH) // timedelta(milliseconds=1)


def action(event_id, time="2019-07-18 10:00:00", **values):
    """Build an action log row, using defaults for unspecified columns."""
    defaults = {
        "user_id": 1,
        "session_id": "s",
        "page_id": 1,
        "click_category_id": -1,
        "click_product_id": -1,
        "city_id": 1,
    }
    return {
        **defaults,
        "event_id": event_id,
        "action_time": time,
        "action_date": time and time[:10],
        **values,
    }


def record(record_id, received_ms, line):
    """Build an ad log row."""
    return {
        "record_id": record_id,
        "received_at": EPOCH + timedelta(milliseconds=received_ms),
        "log_line": line,
    }


def _to_arrow_table(rows, schema):
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema((c.name, _ARROW_TYPES[c.dataType.simpleString()]) for c in schema),
    )


def create_df(spark, rows, schema_spec):
    """Create a DataFrame from tuples or dicts; ``schema_spec`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema_spec) or StructType.fromDDL(schema_spec)
    table = _to_arrow_table(rows, schema)
    utc_fields = (
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    )
    return spark.createDataFrame(table.cast(pa.schema(utc_fields)), schema)


def write_source(folder, **tables):
    """Write every source table to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(source_dir, sql):
    """Run a DuckDB query over the tables in ``source_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a sorted list of tuples."""
    result = result.toArrow() if hasattr(result, "toArrow") else result
    rows = (
        zip(*(column.to_pylist() for column in result.columns))
        if isinstance(result, pa.Table)
        else map(tuple, result)
    )
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, round(v, 7) if isinstance(v, float) else v) for v in row
        ],
    )


def assert_rows_equal(actual, expected):
    """Assert that the rows match in any order, including duplicates; floats are compared with a tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] or expected[len(actual):])[:3]}"


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_matches_sql(result, source_dir, sql):
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    expected = run_sql(source_dir, sql)
    assert (
        result.columns == expected.column_names
    ), f"got {result.columns}, wanted {expected.column_names}"
    assert_rows_equal(result, expected)


def exact_page_rank(nodes, edges):
    """Compute exact PageRank by solving for the stationary distribution of the dense transition matrix."""
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - transitions.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
