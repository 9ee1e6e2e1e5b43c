"""Integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact floor division. Spark's ``/`` would cast to floating point."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
