"""Word-level text helpers. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def count_words(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text
