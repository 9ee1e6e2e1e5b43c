"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(
    value_col: str, score_col: str = "clicks", among: Column | None = None
) -> Column:
    """Return the group's top-scoring ``(value_col, score_col)``, breaking ties by smallest value.

    This supports partial aggregation, so large groups are reduced in parallel before the shuffle.
    ``among`` is an optional row filter; the result is null if no rows match.
    """
    candidate = F.struct(
        (-F.col(score_col)).alias("order"), F.col(value_col), F.col(score_col)
    )
    return F.min(candidate if among is None else F.when(among, candidate))
