"""Helpers for the operators that run Python inside tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# 2^64 divided by the golden ratio: an odd multiplier that spreads every bit upwards.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def apply_row_udf(function: Callable, returns: str, *columns: Column | str) -> Column:
    """``function`` of each row's values, which reach Python and return in Arrow batches."""
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = [function(*(value.as_py() for value in row)) for row in zip(*arrays)]
        return pa.array(results, arrow_kind)

    # The mark keeps the optimizer from calling the function again for a filter on its result.
    return F.arrow_udf(apply, kind).asNondeterministic()(*columns)


def hash_word_ngrams(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words, in order."""
    of_word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for place in range(width):
        hashes += of_word[place : place + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes.view(np.int64)
