"""Settings and expressions shared by the reports and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.llm.byte_bpe import Vocabulary, encode_and_decode
from termtrail.llm.rows import text_or_empty
from termtrail.llm.words import remove_white_space

SOURCE_WEIGHTS = (5, 2, 1)
MIX_TOTAL = 1.5
MAX_REPEATS = 2
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def held_out() -> Column:
    """Flag the 20% of ids that are held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def exact_dedup_key() -> Column:
    """Return the key for exact deduplication: the text with whitespace removed."""
    return remove_white_space(text_or_empty())


def longest_first() -> list[Column]:
    """Order duplicates longest first, as more whitespace suggests the layout was preserved."""
    return [-F.length(text_or_empty())]


def round_trip(docs: DataFrame, *more: str) -> DataFrame:
    """Encode and decode ``docs``, returning ids, token counts, digests and the ``more`` columns."""
    return encode_and_decode(docs, Vocabulary.load(VOCABULARY_FILE)).select(
        "doc_id",
        (F.octet_length("id_bytes") / 4).cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )
