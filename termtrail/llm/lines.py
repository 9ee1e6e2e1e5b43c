"""Keep bitmaps: zlib-compressed masks, one bit per line, that mark which lines to retain."""

import itertools
import zlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from termtrail.llm.in_python import apply_row_udf


def _pack_bitmap(n_lines: int, dropped: list[int]) -> bytes:
    keep_mask = np.ones(n_lines, bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask).tobytes())


def _apply_bitmap(text: bytes | None, bitmap: bytes | None) -> bytes | None:
    if text is None or bitmap is None:
        return text
    keep_mask = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return b"\n".join(itertools.compress(text.split(b"\n"), keep_mask))


def build_keep_bitmap(n_lines: Column | str, dropped: Column | str) -> Column:
    """Build a bitmap that keeps all lines except those at the zero-based positions ``dropped``."""
    return apply_row_udf(_pack_bitmap, "binary", n_lines, dropped)


def filter_lines_by_bitmap(bitmap: Column) -> Column:
    """Filter the lines of ``text``. A null bitmap keeps all lines; a null text stays null."""
    return apply_row_udf(
        _apply_bitmap, "binary", F.col("text").cast("binary"), bitmap
    ).cast("string")
