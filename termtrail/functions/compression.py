"""zlib decompression, for which Spark has no built-in function."""

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa

CORRUPT = "corrupt"
INCOMPLETE = "incomplete"
# Payloads can expand 1000x when decompressed, so batches are limited by size, not row count.
BATCH_CHARS = 8 * 1024 * 1024

DecompressionResult = tuple[str | None, str | None]


def inflate(payload: bytes | None) -> DecompressionResult:
    """Decompress one zlib stream of UTF-8 text into ``(text, error)``, ignoring trailing bytes.

    A truncated stream returns partial text. A corrupt header, body or checksum returns empty text.
    """
    if payload is None:
        return None, None
    decompressor = zlib.decompressobj()
    try:
        raw = decompressor.decompress(payload)
    except zlib.error:
        return "", CORRUPT
    return raw.decode("utf-8", "replace"), None if decompressor.eof else INCOMPLETE


def iter_text_batches(
    results: Iterable[DecompressionResult], count: int
) -> Iterator[tuple[slice, dict]]:
    """Batch ``count`` results into Arrow ``text`` and ``error`` columns, with their row slices."""
    batch, batch_chars = [], 0
    for end, result in enumerate(results, 1):
        batch.append(result)
        batch_chars += len(result[0] or "")
        if batch_chars >= BATCH_CHARS or end == count:
            texts, errors = (pa.array(column, pa.string()) for column in zip(*batch))
            yield slice(end - len(batch), end), {"text": texts, "error": errors}
            batch, batch_chars = [], 0
