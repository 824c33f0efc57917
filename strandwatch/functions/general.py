"""General-purpose column expressions with no built-in Spark equivalent."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    expr,
    from_json,
    lit,
    when,
    zip_with,
)


def collection_literal(values: list | tuple | dict, data_type: str) -> Column:
    """Build an array or map literal, possibly empty, in one Spark call instead of one per element."""
    return from_json(lit(json.dumps(values)), data_type)


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Perform floor division. The result is exact for all 64-bit integers, including negative values."""
    dividend = col(dividend) if isinstance(dividend, str) else dividend
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "long"
    )


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return F.sum(when(condition, amount).otherwise(0))


def array_sum(values: Column | str) -> Column:
    """Sum the elements of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def sum_arrays(col_name: str, size: int) -> Column:
    """Aggregate a column of fixed-size arrays into their element-wise sum."""
    return expr(
        f"array({', '.join(f'sum({col_name}[{index}])' for index in range(size))})"
    )
