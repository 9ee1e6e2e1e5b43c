"""Byte-level BPE that encodes each distinct word in the corpus only once.

Texts are split into words (pre-tokens) one block of documents at a time. Each block is dictionary
encoded: it stores its distinct words and the dictionary index (slot) for every position. A word is
therefore shuffled once per block regardless of its frequency, which avoids hot keys. The words are
deduplicated across the corpus, encoded, joined back to their slots and reassembled by position.
"""

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.llm.rows import text_or_empty
from termtrail.storage.scratch import materialize_compressed

# Pre-tokenization pattern used by the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary is broadcast. Its size is independent of the corpus; 200,000 tokens take 4 MB.
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024
# A page ends with the document that reaches this size. Each document counts as at least 64 chars.
PAGE_CHARS = 1024 * 1024
# Pages in a block share one word dictionary. A task processes one page at a time.
BLOCK_PAGES = 32
# Number of rows that ``decode`` processes at a time.
DECODE_ROWS = 500


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if sum(len(token) + 8 for token in self.ranks) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"a vocabulary may hold at most {MAX_VOCABULARY_BYTES} bytes"
            )

    @classmethod
    def load(cls, filename: str, folder: str | None = None) -> "Vocabulary":
        """Load a file of ``base64(token) rank`` lines, by default from ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as file:
            entries = [line.split() for line in file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return token ids after applying all BPE merges, lowest rank first and leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Parts are indexed by start offset. An end of 0 marks a part merged into its left neighbour.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merges = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merges, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merges, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def _compress_ints(numbers: np.ndarray, planes: int = 4) -> bytes:
    """Compress 32-bit integers, byte-shuffled into four planes or unshuffled if ``planes=1``."""
    data = np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, planes).T
    return zstandard.compress(data.tobytes(), 1 if planes > 1 else 3)


def _decompress_ints(compressed: pa.BinaryScalar, planes: int = 4) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(compressed.as_buffer()), np.uint8)
    return data.reshape(planes, -1).T.flatten().view("<i4")


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def _split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        char_offsets = _offsets(np.maximum(pc.utf8_length(batch["text"]), 64))[:-1]
        page_starts = np.unique(char_offsets // PAGE_CHARS, return_index=True)[
            1
        ].tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*page_starts, len(batch)])
        )


def _build_block(
    split: Callable, pages: Iterator[pa.RecordBatch]
) -> pa.RecordBatch | None:
    """Dictionary-encode pages into a single row, or return None if there are no pages.

    The row holds the distinct ``words`` and, for each page, its ``doc_ids``, document word counts
    (``lengths``) and dictionary indices (``layout``).
    """
    word_to_slot = defaultdict(count().__next__)
    doc_ids = []
    lengths = []
    layouts = []
    for page in pages:
        texts = page["text"].to_pylist()
        slots = [
            np.fromiter(map(word_to_slot.__getitem__, split(text)), np.int32)
            for text in texts
        ]
        # Copy the ids with take(); a view would keep the batch's texts in memory.
        copied_ids = page["doc_id"].take(np.arange(len(page)))
        doc_ids.append(pa.ListArray.from_arrays([0, len(page)], copied_ids))
        lengths.append(_compress_ints([len(doc_slots) for doc_slots in slots]))
        layouts.append(np.concatenate(slots))
    if not layouts:
        return None
    words = pa.array(word_to_slot, pa.binary())
    word_to_slot.clear()
    # Assign low slots to frequent words so the layouts compress to roughly their entropy. Sort
    # words of similar frequency so that the words and their token ids also compress well.
    word_counts = sum(np.bincount(layout, minlength=len(words)) for layout in layouts)
    order = np.lexsort((pc.rank(words).to_numpy(), -(np.log2(word_counts) // 2)))
    slot_map = order.argsort().astype(np.int32)
    packed = pa.StructArray.from_arrays(
        [
            pa.concat_arrays(doc_ids),
            lengths,
            [_compress_ints(slot_map[layout]) for layout in layouts],
        ],
        ["doc_ids", "lengths", "layout"],
    )
    columns = (
        pa.ListArray.from_arrays([0, len(arr)], arr)
        for arr in (words.take(order), packed)
    )
    return pa.record_batch(list(columns), ["words", "pages"])


def _split_into_blocks(
    pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    split = regex.compile(pattern).findall
    pages = _split_into_pages(batches)
    while block := _build_block(split, islice(pages, BLOCK_PAGES)):
        yield block


def _pack_encodings(words: pa.Table) -> pa.Table:
    """Pack a block's ``(slot, ids)`` rows into one compressed row."""
    words = words.sort_by("slot")
    return pa.table(
        {
            "block": words["block"][:1],
            "steps": [_compress_ints(np.diff(words["slot"], prepend=0))],
            "counts": [_compress_ints(pc.list_value_length(words["ids"]))],
            "ids": [_compress_ints(pc.list_flatten(words["ids"]), planes=1)],
        }
    )


def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a ``(doc_id, ids, id_bytes)`` batch for each page, using its block's ``encodings``."""
    for pages, encodings in (
        block for batch in batches for block in zip(*batch.columns)
    ):
        empty = [np.empty(0, np.int32)]
        slots = np.concatenate(
            empty + [_decompress_ints(part["steps"]).cumsum() for part in encodings]
        )
        counts = np.concatenate(
            empty + [_decompress_ints(part["counts"]) for part in encodings]
        )
        ids = np.concatenate(
            empty + [_decompress_ints(part["ids"], planes=1) for part in encodings]
        )
        ids_by_slot = pa.ListArray.from_arrays(_offsets(counts), ids).take(
            slots.argsort()
        )
        for page in pages:
            words = ids_by_slot.take(_decompress_ints(page["layout"]))
            offsets = words.offsets.to_numpy()[
                _offsets(_decompress_ints(page["lengths"]))
            ]
            tokens = words.values.to_numpy().astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": page["doc_ids"].values,
                    "ids": pa.ListArray.from_arrays(offsets, words.values),
                    "id_bytes": [
                        tokens[start:end].tobytes() for start, end in pairwise(offsets)
                    ],
                }
            )


def _id_type(docs: DataFrame) -> str:
    return docs.select("doc_id").schema[0].dataType.simpleString()


def _encode_blocks(
    docs: DataFrame, vocabulary: Vocabulary, num_buckets: int
) -> DataFrame:
    """Split documents into blocks and return ``(pages, encodings)`` for each block."""
    page_type = (
        f"struct<doc_ids: array<{_id_type(docs)}>, lengths: binary, layout: binary>"
    )
    split = partial(_split_into_blocks, vocabulary.pattern)
    blocks = materialize_compressed(
        docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        .mapInArrow(split, f"words array<binary>, pages array<{page_type}>")
        .withColumn("block", F.monotonically_increasing_id())
    )
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        ranks = broadcast_ranks.value
        ids = [encode_word(word, ranks) for word in words.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode_bucket(bucket: int) -> DataFrame:
        slots = blocks.select("block", F.posexplode("words").alias("slot", "word"))
        slots = slots.filter(F.pmod(F.xxhash64("word"), num_buckets) == bucket)
        encoded = (
            slots.select("word").distinct().withColumn("ids", encode_words("word"))
        )
        return materialize_compressed(
            slots.join(encoded.hint("merge"), "word")
            .select("block", "slot", "ids")
            .groupBy("block")
            .applyInArrow(
                _pack_encodings, "block long, steps binary, counts binary, ids binary"
            )
        )

    encodings = (
        reduce(lambda acc, df: acc.union(df), map(encode_bucket, range(num_buckets)))
        .groupBy("block")
        .agg(F.collect_list(F.struct("steps", "counts", "ids")).alias("encodings"))
    )
    return blocks.join(encodings, "block", "left").select(
        "pages", F.coalesce("encodings", F.array()).alias("encodings")
    )


def encode(docs: DataFrame, vocabulary: Vocabulary, num_buckets: int = 4) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids, id_bytes)``.

    ``id_bytes`` holds the token ids as little-endian uint32. There are no special tokens. Null or
    empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows and
    rows with a null ``doc_id`` each produce their own output row. Other columns are dropped.

    Args:
        docs: Input documents.
        vocabulary: BPE vocabulary to encode with.
        num_buckets: Number of hash buckets for the distinct words. Buckets are encoded
            sequentially, which reduces peak shuffle disk usage without affecting the result.
    """
    schema = f"doc_id {_id_type(docs)}, ids array<int>, id_bytes binary"
    return _encode_blocks(docs, vocabulary, num_buckets).mapInArrow(
        _assemble_token_ids, schema
    )


def _broadcast_token_table(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    ids = pa.array(vocabulary.ranks.values(), pa.int32())
    tokens = list(vocabulary.ranks)
    return spark.sparkContext.broadcast(pa.table({"id": ids, "token": tokens}))


def _join_tokens(ids: pa.ListArray, tokens: pa.Table) -> pa.Array:
    """Hash-join a batch's ids with the ``(id, token)`` table and concatenate each row's tokens."""
    matches = (
        tokens["token"].take(pc.index_in(ids.flatten(), tokens["id"])).combine_chunks()
    )
    offsets = _offsets(pc.list_value_length(ids).fill_null(0))
    row_tokens = pa.ListArray.from_arrays(offsets, matches.fill_null("\ufffd".encode()))
    return pc.binary_join(row_tokens, pa.scalar(b""))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, the concatenated token bytes.

    The token table is broadcast and joined with the ids inside each task, which avoids an explode
    and a shuffle. Null or empty ``ids`` decode to empty bytes. A null or unknown id decodes to
    U+FFFD. Other columns pass through.
    """
    tokens = _broadcast_token_table(encoded.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        chunks = (
            ids.slice(start, DECODE_ROWS) for start in range(0, len(ids), DECODE_ROWS)
        )
        return pa.concat_arrays([_join_tokens(chunk, tokens.value) for chunk in chunks])

    return encoded.withColumn(
        "decoded", decode_ids(F.col("ids").cast("array<int>"))
    ).drop("ids")


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, num_buckets: int = 4
) -> DataFrame:
    """Encode and then decode documents, using one Python worker per task instead of two."""
    tokens = _broadcast_token_table(docs.sparkSession, vocabulary)

    def assemble_and_decode(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page in _assemble_token_ids(blocks):
            decoded = _join_tokens(page["ids"], tokens.value)
            yield page.drop_columns("ids").append_column("decoded", decoded)

    schema = f"doc_id {_id_type(docs)}, id_bytes binary, decoded binary"
    return _encode_blocks(docs, vocabulary, num_buckets).mapInArrow(
        assemble_and_decode, schema
    )
