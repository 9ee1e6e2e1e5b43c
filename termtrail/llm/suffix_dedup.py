"""Substring deduplication using a depth-limited radix sort of all suffixes.

Only the first ``window`` bytes of each suffix are compared, so the suffixes that still share a
group at that depth are exactly the repeated windows. The sort starts at the most significant digit
and drops a suffix as soon as its group becomes a singleton.

The first digit, which partitions suffixes across the cluster, is the window's *anchor* (minimizer):
the smallest hash among its fixed-length substrings. Equal windows have equal anchors, just as they
have equal prefixes. Adjacent suffixes usually share an anchor too, so about seventy are shuffled as
one *run*, and their bytes are shuffled only if their bucket contains another run. The remaining
digits are the raw bytes, eight at a time, so hash collisions cannot cause false matches.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.llm.in_python import HASH_MULTIPLIER, apply_row_udf
from termtrail.llm.rows import (
    DOC_KEY,
    join_by_doc_key,
    text_or_empty,
    key_columns,
    temp_column_name,
)
from termtrail.operators.joins import prepare_lookup
from termtrail.storage.scratch import Materializer, materialize_compressed, workspace

# Exclusive upper bound on suffixes per run. A run is encoded as ``start * RUN_LIMIT + length``.
RUN_LIMIT = 256
# Buckets with more distinct runs than this are split using longer anchors before sorting.
MAX_BUCKET_RUNS = 1024
# Number of suffixes per chunk when computing the anchors of a long text.
SLICE_SUFFIXES = 1 << 16
# Approximate number of runs per sort batch. Batches always contain whole buckets.
SORT_RUNS = 1024
_DIGIT_BYTES = 8


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered range."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], step)
        covered += step
    return values


def _split_anchor_runs(
    window: int, choices: int, data: bytes
) -> tuple[np.ndarray, ...]:
    """Split the suffixes of ``data`` into runs and return ``(run, anchor, recurs)`` arrays.

    Each window's anchor is selected from ``choices`` substrings. ``recurs`` flags anchors that also
    occur at another position nearby, meaning the run itself may contain duplicate windows.
    """
    chunk_results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))]
    for chunk_start in range(0, len(data) - window + 1, SLICE_SUFFIXES):
        chunk = np.frombuffer(
            data[chunk_start : chunk_start + SLICE_SUFFIXES + window - 1], np.uint8
        )
        hashes = _reduce_sliding_windows(
            chunk * np.uint64(HASH_MULTIPLIER),
            window - choices + 1,
            lambda left, right, step: left * pow(HASH_MULTIPLIER, step, 1 << 64)
            + right,
        )
        min_hashes = _reduce_sliding_windows(
            hashes, choices, lambda left, right, _: np.minimum(left, right)
        )
        is_boundary = np.concatenate(
            [[True], min_hashes[1:] != min_hashes[:-1], [True]]
        )
        bounds = np.flatnonzero(is_boundary)
        for long_run in np.flatnonzero(np.diff(bounds) >= RUN_LIMIT):
            is_boundary[bounds[long_run] : bounds[long_run + 1] : RUN_LIMIT - 1] = True
        bounds = np.flatnonzero(is_boundary)
        anchors = min_hashes[bounds[:-1]]

        padding = np.zeros(choices - 1, np.uint64)
        padded = np.concatenate([padding, min_hashes, padding])
        max_anchors = _reduce_sliding_windows(
            padded, choices, lambda left, right, _: np.maximum(left, right)
        )
        minimizers = np.sort(hashes[hashes == max_anchors])
        recurs = (
            minimizers.searchsorted(anchors, "right") - minimizers.searchsorted(anchors)
            > 1
        )
        runs = (chunk_start + bounds[:-1]) * RUN_LIMIT + np.diff(bounds)
        chunk_results.append((runs, anchors.view(np.int64), recurs))
    return tuple(np.concatenate(column) for column in zip(*chunk_results))


def _anchor_runs_column(window: int, choices: int) -> Column:
    """Apply ``_split_anchor_runs`` to the ``data`` column."""
    schema = "run array<long>, anchor array<long>, recurs array<boolean>"
    return apply_row_udf(
        partial(_split_anchor_runs, window, choices), schema, "data"
    ).alias("cut")


def _find_singleton_runs(texts: DataFrame, window: int, choices: int) -> DataFrame:
    """Return each document's ``runs`` whose anchor occurs only once, so they need no sorting."""
    return (
        texts.select(*DOC_KEY, _anchor_runs_column(window, choices))
        .select(*DOC_KEY, F.inline(F.arrays_zip("cut.run", "cut.anchor", "cut.recurs")))
        .groupBy("anchor")
        .agg(
            F.sum(F.col("recurs").cast("int") + 1).alias("places"),
            *(F.max(name).alias(name) for name in (*DOC_KEY, "run")),
        )
        .filter(F.col("places") == 1)
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list("run")).alias("runs"))
    )


def _get_unresolved_runs(
    window: int, choices: int, data: bytes, settled: list[int] | None
) -> tuple:
    runs, anchors, _ = _split_anchor_runs(window, choices, data)
    is_unresolved = np.ones(len(runs), bool)
    is_unresolved[runs.searchsorted(settled or [])] = False
    return runs[is_unresolved], anchors[is_unresolved]


def _bucket_runs(
    segments: DataFrame, window: int, choices: int, settled: Column
) -> DataFrame:
    """Split each ``data`` value into runs with their bytes, and count the ``copies`` of each run.

    A run's document key and ``start`` identify its origin only if it has a single copy.
    """
    schema = "run array<long>, anchor array<long>"
    unresolved = apply_row_udf(
        partial(_get_unresolved_runs, window, choices), schema, "data", settled
    )
    offset = F.floor(F.col("run") / RUN_LIMIT)
    length = F.col("run") % RUN_LIMIT
    run_bytes = F.substring(
        "data", (offset + 1).cast("int"), (length + window - 1).cast("int")
    )
    return (
        segments.withColumn("cut", unresolved)
        .select(
            *DOC_KEY,
            "data",
            "start",
            "copies",
            F.inline(F.arrays_zip("cut.run", "cut.anchor")),
        )
        .groupBy("anchor", run_bytes.alias("data"))
        .agg(
            *(F.max(name).alias(name) for name in DOC_KEY),
            F.max(F.col("start") + offset).alias("start"),
            F.sum("copies").alias("copies"),
        )
    )


def _split_oversized_buckets(
    runs: DataFrame, window: int, choices: int, materialize: Materializer
) -> Iterator[DataFrame]:
    """Split oversized buckets using progressively longer anchors, up to the full window."""
    while choices > 1:
        sizes = runs.groupBy("anchor").count().filter(F.col("count") > MAX_BUCKET_RUNS)
        oversized, join = prepare_lookup(sizes, "anchor", rows="count")
        if oversized.isEmpty():
            break
        yield join(runs, oversized, by="data", how="anti")
        choices = max(choices // 8, 1)
        null_runs = F.lit(None).cast("array<long>")
        runs = materialize(
            _bucket_runs(
                join(runs, oversized, by="data", how="semi"), window, choices, null_runs
            )
        )
    yield runs


def find_repeated_suffixes(
    data: bytes, suffixes: np.ndarray, groups: np.ndarray, window: int
) -> np.ndarray:
    """Return the ``suffixes`` of ``data`` whose window is duplicated within their group.

    ``groups`` holds bucket ids in ascending order. Each pass sorts the groups by the next digit,
    splits them where that digit changes, and drops singleton groups.
    """
    digits = np.ndarray(len(data), ">u8", data + bytes(_DIGIT_BYTES), strides=1).astype(
        np.uint64
    )
    for depth in range(0, window, _DIGIT_BYTES):
        if not len(suffixes):
            break
        digit = digits[depth:][suffixes] >> 8 * max(depth + _DIGIT_BYTES - window, 0)
        same_group = groups[1:] == groups[:-1]
        is_unsorted = np.zeros(groups[-1] + 1, bool)
        is_unsorted[groups[1:][same_group & (digit[1:] < digit[:-1])]] = True
        unsorted_idx = np.flatnonzero(is_unsorted[groups])
        order = unsorted_idx[np.lexsort((digit[unsorted_idx], groups[unsorted_idx]))]
        suffixes[unsorted_idx], digit[unsorted_idx] = suffixes[order], digit[order]
        is_boundary = np.concatenate(
            [[True], ~same_group | (digit[1:] != digit[:-1]), [True]]
        )
        has_match = ~(is_boundary[:-1] & is_boundary[1:])
        suffixes = suffixes[has_match]
        groups = np.cumsum(is_boundary[:-1][has_match])
    return suffixes


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), SORT_RUNS):
            rows = pa.concat_batches([*pending, batch.slice(start, SORT_RUNS)])
            anchors = rows["anchor"].to_numpy()
            last_bucket_start = int(anchors.searchsorted(anchors[-1]))
            pending = [rows.slice(last_bucket_start)]
            if last_bucket_start:
                yield rows.slice(0, last_bucket_start)
    yield from pending


def _sort_buckets(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort each bucket and yield ``(doc_id, text_key, run)`` for suffixes with a unique window."""
    for runs in _rebatch_by_bucket(batches):
        # A separator byte keeps the suffixes of consecutive runs from being adjacent.
        data = b"\0".join(runs["data"].to_pylist())
        sizes = pc.binary_length(runs["data"]).to_numpy().astype(np.int64) + 1
        offsets = np.cumsum(sizes) - sizes
        lengths = sizes - window
        run_idx = np.repeat(np.arange(len(runs)), lengths)
        suffixes = np.arange(len(run_idx)) + run_idx * window
        buckets = np.unique(runs["anchor"].to_numpy(), return_inverse=True)[1]

        is_unique = np.zeros(len(data) + 1, bool)
        is_unique[suffixes] = (runs["copies"].to_numpy() == 1)[run_idx]
        is_unique[find_repeated_suffixes(data, suffixes, buckets[run_idx], window)] = (
            False
        )
        first, stop = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        source_idx = offsets.searchsorted(first, "right") - 1
        start = runs["start"].to_numpy()[source_idx] + first - offsets[source_idx]
        unique_runs = pa.array(start * RUN_LIMIT + stop - first)
        yield runs.select(list(DOC_KEY)).take(source_idx).append_column(
            "run", unique_runs
        )


def _find_unique_runs(docs: DataFrame, window: int) -> DataFrame:
    """Return each document's ``runs`` of suffixes whose window occurs only once in the corpus."""
    choices = window - window // 3
    data = text_or_empty().cast("binary")
    docs = docs.select("doc_id", "text")
    with workspace(docs.sparkSession) as materialize:
        singletons = materialize(
            _find_singleton_runs(
                docs.select(*key_columns(), data.alias("data")), window, choices
            )
        )
        texts = join_by_doc_key(
            docs, singletons, lambda result: {"settled": result["runs"]}
        ).select(
            *key_columns(),
            data.alias("data"),
            F.lit(0).alias("start"),
            F.lit(1).alias("copies"),
            "settled",
        )
        runs = materialize(_bucket_runs(texts, window, choices, F.col("settled")))
        buckets = _split_oversized_buckets(runs, window, choices, materialize)
        output_template = singletons.select(*DOC_KEY, F.get("runs", 0).alias("run"))
        unique_runs = (
            reduce(lambda acc, df: acc.unionByName(df), buckets)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(partial(_sort_buckets, window), output_template.schema)
            .groupBy(*DOC_KEY)
            .agg(F.collect_list("run").alias("runs"))
        )
        merged_runs = F.sort_array(F.flatten(F.collect_list("runs"))).alias("runs")
        return materialize_compressed(
            singletons.union(unique_runs).groupBy(*DOC_KEY).agg(merged_runs)
        )


def _remove_repeated_spans(
    window: int, data: bytes, unrepeated: list[int] | None
) -> tuple[list, bytes]:
    """Return the spans covered by windows outside ``unrepeated`` runs, and the remaining bytes."""
    spans, position = [], 0
    for run in [*(unrepeated or []), (len(data) - window + 1) * RUN_LIMIT]:
        start, length = divmod(run, RUN_LIMIT)
        if start > position:
            span_start = (
                spans.pop()[0] if spans and spans[-1][1] >= position else position
            )
            spans.append((span_start, start + window - 1))
        position = start + length
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return spans, b"".join(
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Adds ``kept_bytes`` and ``spans``, the maximal removed
    ``(start, end)`` ranges as end-exclusive UTF-8 byte offsets. ``text`` is replaced by the kept
    bytes, with U+FFFD wherever a removal split a character.

    Null texts stay null and have no bytes. Texts shorter than the window are unchanged. Duplicate
    rows count as separate occurrences, so the content of every copy is removed. Document ids do
    not affect the result.
    """
    if window < 1:
        raise ValueError("the window must be at least one byte long")
    temp_col = temp_column_name()
    schema = "spans array<struct<start: long, end: long>>, kept binary"

    def remove_spans(result: Column) -> dict[str, Column]:
        data = text_or_empty().cast("binary")
        return {
            temp_col: apply_row_udf(
                partial(_remove_repeated_spans, window), schema, data, result["runs"]
            )
        }

    kept_bytes = F.col(temp_col)["kept"]
    text = F.when(
        F.col("text").isNotNull(), F.make_valid_utf8(kept_bytes.cast("string"))
    )
    output_cols = {
        "text": text,
        "spans": F.col(temp_col)["spans"],
        "kept_bytes": kept_bytes,
    }
    return (
        join_by_doc_key(docs, _find_unique_runs(docs, window), remove_spans)
        .withColumns(output_cols)
        .drop(temp_col)
    )
