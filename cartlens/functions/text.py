"""Column expressions for parsing log strings and formatting report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    call_function,
    collect_list,
    concat,
    concat_ws,
    create_map,
    expr,
    lit,
    lower,
    nullif,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    trim,
    when,
)

PAGE_SEPARATOR = "->"


def id_list(joined: Column | str) -> Column:
    """Split a comma-separated string into non-empty ids, without trimming. Returns null for null input."""
    return array_remove(split(joined, ","), "")


def id_set(joined: Column | str) -> Column:
    """Split a comma-separated string into distinct ids."""
    return array_distinct(id_list(joined))


def plain_number(text: Column) -> Column:
    """Parse a canonical decimal integer. Returns null for ``07``, ``+7``, padded or malformed input."""
    number = text.try_cast("bigint")
    return when(number.cast("string") == text, number)


def keyword(typed: Column | str) -> Column:
    """Trim and lowercase a search query. Returns null if the result is empty."""
    return nullif(lower(trim(typed)), lit(""))


def format_page_path(*pages: Column | str) -> Column:
    """Format pages as a path in visit order, like ``1->2->9``."""
    return concat_ws(PAGE_SEPARATOR, *pages)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format ``numerator / denominator`` as a percentage with two decimals, like ``33.33%``.

    Rounds half to even. Uses integer arithmetic because a double cannot distinguish an exact tie
    from nearby values.
    """
    scaled = numerator.cast("bigint") * 10_000
    basis_points = call_function("div", scaled, denominator)
    basis_points += (2 * (scaled % denominator) + basis_points % 2 > denominator).cast(
        "bigint"
    )
    return concat(
        (basis_points.cast("decimal(18,0)") * expr("0.01")).cast("string"), lit("%")
    )


def counts_json(sort_key: Column, name: Column, count: Column) -> Column:
    """Aggregate non-zero counts into ``[{"name":count},...]``, ascending by ``sort_key``. Groups must be small."""
    entry = when(
        count != 0,
        struct(sort_key.alias("order"), name.alias("name"), count.alias("count")),
    )
    entries = sort_array(collect_list(entry))
    return to_json(
        transform(entries, lambda entry: create_map(entry["name"], entry["count"]))
    )
