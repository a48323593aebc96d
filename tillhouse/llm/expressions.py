"""Column expressions that Spark's Python API lacks."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform
from pyspark.sql.types import ArrayType, DataType


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal, sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]
