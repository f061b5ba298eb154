"""Column expressions for the attributes of registered users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when


def age_band(age: Column) -> Column:
    """Round the age down to a multiple of ten. Returns null for placeholder ages outside 1 to 119."""
    return when(age.between(1, 119), age - age % 10)
