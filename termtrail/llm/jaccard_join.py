"""Exact Jaccard self-join on word shingles, using the size-aware heavy-light algorithm.

Two sets are linked if they meet the Jaccard threshold. With shingles sorted by ascending document
frequency, linked sets share two shingles within short prefixes. A *small* prefix generates
candidates by enumerating its 2-subsets, which are selective even if the individual shingles are
frequent. A *large* prefix would have too many subsets, so it scans the inverted list of each of its
shingles instead. The size boundary is chosen to minimise the estimated cost (Deng, Tao and Li,
"Overlap Set Similarity Joins with Theoretical Guarantees", 2018).

Document pairs are never materialized as rows. Similar sets are grouped into *blocks* of bounded
size, and the inverted lists reference blocks. Candidates from two blocks are verified in one
*tile*, which counts links by matrix multiplication and returns only the counts and a spanning
forest. Sets close to the pivot (a representative member) of a large group form a *core*, and are
known to be linked without pairwise comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtrail.graph.components import label_connected_components, find_local_roots
from termtrail.llm.in_python import apply_row_udf, hash_word_ngrams
from termtrail.llm.rows import (
    DOC_KEY,
    join_by_doc_key,
    text_or_empty,
    id_order,
    key_columns,
    filter_by_doc_key,
)
from termtrail.operators.joins import SaltedJoin, join_skewed
from termtrail.operators.ranking import first_per_group
from termtrail.storage.scratch import Materializer, materialize_compressed, workspace

# Approximate block capacity in shingles and in sets; whichever limit is reached first applies.
BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 1024
# Core detection runs only on families (sets with the same minimum hash) larger than this.
CORE_FAMILY_SETS = 128
NO_CORE = -1
# Hash bits retained per shared shingle. The high byte encodes its document frequency.
HASH_BITS = 56
# Number of shingle columns per matrix multiplication within a tile.
TILE_COLUMNS = 2048
# Cost of generating and shuffling one subset, relative to reading one inverted list entry.
SUBSET_COST = 2


def _hash_shingles(width: int, share: float, text: bytes) -> tuple[int, np.ndarray]:
    """Return the distinct shingle count and the hashes in the given fraction of the hash space."""
    words = text.lower().split()
    hashes = np.unique(hash_word_ngrams(words, max(min(width, len(words)), 1)))
    return len(hashes), hashes[hashes % 1024 < share * 1024]


def _build_shingle_sets(docs: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    schema = "size long, shingles array<long>"
    shingle_set = apply_row_udf(
        partial(_hash_shingles, width, share), schema, text_or_empty().cast("binary")
    )
    return docs.select(*key_columns(), shingle_set.alias("set")).select(
        *DOC_KEY, "set.*"
    )


def _find_isolated_docs(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``(doc_id, text_key, size)`` for documents with too many unique shingles to link.

    Most documents are isolated, and a sample of the hash space is enough to prove it. All other
    documents go through the full join, so this prefilter saves work without losing any links.
    """
    return (
        _build_shingle_sets(docs, width, share=1.5 * (100 - percent) / 100)
        .select(*DOC_KEY, "size", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.max(name).alias(name) for name in (*DOC_KEY, "size"))
        )
        .filter(F.col("holders") == 1)
        .groupBy(*DOC_KEY, "size")
        .count()
        .filter(100 * F.col("count") > (100 - percent) * F.col("size"))
        .drop("count")
    )


def _extract_shared_shingles(
    shingle_sets: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Return ``(row, size, shared, digest)`` for sets with enough shared shingles to link.

    ``shared`` lists the shingles that also occur in other sets, rarest first. Rows with the same
    ``digest`` have the same size and shared shingles, so they link to exactly the same other sets.
    """
    postings = shingle_sets.select(
        "row", "size", F.explode("shingles").alias("shingle")
    )
    doc_freqs = materialize(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    frequency_bits = F.shiftleft(F.floor(3 * F.log2("count")), HASH_BITS)
    ranked_shingle = frequency_bits + F.shiftrightunsigned("shingle", 64 - HASH_BITS)
    digest = F.array(*(F.xxhash64(F.lit(seed), "size", "shared") for seed in (1, 2)))
    return (
        SaltedJoin(doc_freqs, "shingle", "count")
        .join(postings, doc_freqs, by="row")
        .groupBy("row", "size")
        .agg(F.sort_array(F.collect_list(ranked_shingle)).alias("shared"))
        .filter(100 * F.size("shared").cast("long") >= percent * F.col("size"))
        .withColumn("digest", digest)
    )


def _meets_jaccard_threshold(common: Column, size_sum: Column, percent: int) -> Column:
    """Check whether two sets link, given their intersection size and the sum of their sizes."""
    return (100 + percent) * common.cast("long") >= percent * size_sum


def _find_cores(classes: DataFrame, percent: int, cliques: bool) -> DataFrame:
    """Return ``(set, copies, core)`` for sets that are close to the pivot of a large family.

    A family consists of sets with the same minimum hash, and its pivot is the member with the
    fewest unique shingles. Linking to the pivot is enough to put sets in the same component. With
    ``cliques``, they must overlap the pivot enough that every pair is guaranteed to link, which
    also determines their link counts.
    """
    large_families = (
        classes.groupBy("family").count().filter(F.col("count") > CORE_FAMILY_SETS)
    )
    pivot_order = [F.col("size") - F.size("shared"), F.get("shared", 0).desc(), "set"]
    pivots = first_per_group(
        join_skewed(classes, large_families, "family", rows="count", deal_by="set"),
        ["family"],
        pivot_order,
    )
    pivot = F.struct("count", "set", "size", F.size("shared").alias("n_shared")).alias(
        "pivot"
    )
    overlaps = join_skewed(
        classes.select("set", "size", "copies", F.explode("shared").alias("shingle")),
        pivots.select(pivot, "count", F.explode("shared").alias("shingle")),
        "shingle",
        rows="count",
        deal_by="set",
    )
    overlap, size = F.col("count"), F.col("size")
    if cliques:
        is_close = _meets_jaccard_threshold(
            2 * overlap - F.col("pivot.n_shared"), 2 * size, percent
        )
    else:
        is_close = _meets_jaccard_threshold(
            overlap, size + F.col("pivot.size"), percent
        )
    matches = (
        overlaps.groupBy("set", "size", "copies", "pivot").count().filter(is_close)
    )
    largest_family_matches = first_per_group(matches, ["set"], [F.desc("pivot")])
    return largest_family_matches.select(
        "set", "copies", F.col("pivot.set").alias("core")
    )


def _build_core_links(cores: DataFrame) -> DataFrame:
    """Return ``(node, other, links)`` for links within cores, in the format of ``_verify_tile``."""
    totals = cores.groupBy("core").agg(
        F.min("set").alias("other"), F.sum("copies").alias("all")
    )
    return join_skewed(cores, totals, "core", rows="all", deal_by="set").select(
        F.col("set").alias("node"),
        "other",
        (F.col("all") - F.col("copies")).alias("links"),
    )


def _with_blocks(classes: DataFrame, cores: DataFrame) -> DataFrame:
    """Add ``core`` and ``block``, splitting large families and cores across multiple tasks."""
    with_cores = (
        classes.join(cores.drop("copies"), "set", "left")
        .withColumn("family", F.coalesce("core", "family"))
        .fillna({"core": NO_CORE})
    )
    load = F.greatest(F.size("shared") / BLOCK_SHINGLES, F.lit(1 / BLOCK_SETS))
    n_blocks = F.greatest(F.ceil(F.sum(load)), F.floor(F.sqrt(F.count("*")) / 3))
    families = with_cores.groupBy("family").agg(
        n_blocks.alias("parts"), F.count("*").alias("n")
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("digest"), F.col("parts")))
    joined = join_skewed(with_cores, families, "family", rows="n", deal_by="set")
    return joined.select(
        "set", "size", "copies", "shared", "core", block.alias("block")
    )


def _extract_prefixes(classes: DataFrame, percent: int) -> DataFrame:
    """Extract the prefix that must contain a set's first two shingles shared with any match."""
    min_overlap = F.floor((percent * F.col("size") + 99) / 100)
    prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 2).cast("int"))
    return classes.select(
        "set",
        "core",
        "block",
        "size",
        F.size("shared").alias("n_shared"),
        prefix.alias("prefix"),
    ).withColumn("length", F.size("prefix").cast("long"))


def _max_candidate_size(percent: int) -> Column:
    """Return a match's maximum size if the second common shingle is at ``second`` or later."""
    max_overlap = F.least(F.col("n_shared") - F.col("second") + 1, "n_shared").cast(
        "long"
    )
    return (F.floor(max_overlap * (100 + percent) / percent) - F.col("size")).alias(
        "reach"
    )


def choose_prefix_boundary(prefixes: DataFrame) -> int:
    """Return the maximum length of a small prefix, chosen to minimise the estimated cost.

    A set's scan cost is the total length of its shingles' inverted lists. With subset enumeration,
    each subset costs one row plus the number of blocks containing the set's rarest shingle. Only
    one row per prefix length is collected to the driver.
    """
    entries = prefixes.select(
        "set", "block", "length", F.explode("prefix").alias("shingle")
    )
    list_sizes = entries.groupBy("shingle").agg(
        F.count_distinct("block").alias("blocks"), F.count("*").alias("sets")
    )
    n_subsets = F.col("length") * (F.col("length") - 1) / 2
    saving = F.sum("blocks") - n_subsets * (SUBSET_COST + F.min("blocks"))
    savings_by_length = (
        join_skewed(entries, list_sizes, "shingle", rows="sets", deal_by="set")
        .groupBy("set", "length")
        .agg(saving.alias("saving"))
        .groupBy("length")
        .sum("saving")
    )
    lengths, savings = zip((0, 0.0), *sorted(savings_by_length.collect()))
    return lengths[np.cumsum(savings).argmax()]


def _generate_candidates(
    prefixes: DataFrame, percent: int, boundary: int, materialize: Materializer
) -> DataFrame:
    """Return ``(set, other)`` for each block that may contain a match, in both directions."""
    is_small = F.col("length") <= boundary
    entries = prefixes.select("*", F.posexplode("prefix").alias("second", "shingle"))
    subsets = (
        entries.filter(is_small)
        .withColumn("earlier", F.explode(F.slice("prefix", 1, F.col("second"))))
        .withColumns(
            {"shingle": F.xxhash64("earlier", "shingle"), "scans": F.lit(True)}
        )
    )
    # Small sets are also indexed by single shingle, but those postings only match large sets.
    postings = (
        entries.withColumns({"scans": ~is_small, "common": F.lit(1)})
        .unionByName(subsets.drop("earlier").withColumn("common", F.lit(2)))
        .select(
            "set",
            "core",
            "block",
            "size",
            "shingle",
            "scans",
            "common",
            _max_candidate_size(percent),
        )
    )
    # Replicate each inverted list per core, excluding that core's own blocks.
    shingle_window = Window.partitionBy("shingle")
    inverted_lists = materialize(
        postings.groupBy("shingle", "core", F.col("block").alias("other"))
        .agg(
            F.count("*").alias("sets"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.bool_or("scans").alias("any_scans"),
        )
        .withColumns(
            {
                "readers": F.collect_set("core").over(shingle_window),
                "all": F.sum("sets").over(shingle_window),
            }
        )
        .withColumn("reader", F.explode("readers"))
        .filter((F.col("reader") != F.col("core")) | (F.col("core") == NO_CORE))
        .withColumn("list", F.xxhash64("shingle", "reader"))
        .drop("shingle", "core", "readers", "reader")
    )
    postings = postings.withColumn("list", F.xxhash64("shingle", "core"))
    join_sizes = inverted_lists.groupBy("list").agg(F.sum("all").alias("meetings"))
    return (
        SaltedJoin(join_sizes, "list", "meetings")
        .join(postings, inverted_lists, by="set")
        .filter((F.col("block") != F.col("other")) | (F.col("sets") > 1))
        .filter(F.col("scans") | F.col("any_scans"))
        .filter(
            (F.col("least_size") <= F.col("reach"))
            & (F.col("size") <= F.col("most_reach"))
        )
        .groupBy("set", "other")
        .agg(F.sum("common").alias("common"))
        .filter(F.col("common") >= 2)
        .drop("common")
    )


def _count_overlaps(
    shared: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the sets indexed by ``left`` and ``right``."""
    set_indices = pc.list_parent_indices(shared).to_numpy()
    shingles = shared.flatten().to_numpy()
    order = shingles.argsort()
    set_indices = set_indices[order]
    shingles = shingles[order]
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_repeated = ~(is_run_start[:-1] & is_run_start[1:])
    set_indices = set_indices[is_repeated]
    col_indices = np.cumsum(is_run_start[:-1][is_repeated]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_cols = col_indices.max(initial=-1) + 1
    for start in range(0, n_cols, TILE_COLUMNS):
        chunk = slice(*col_indices.searchsorted([start, start + TILE_COLUMNS]))
        incidence = np.zeros(
            (len(shared), min(TILE_COLUMNS, n_cols - start)), np.float32
        )
        incidence[set_indices[chunk], col_indices[chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _verify_tile(percent: int, tile: pa.Table) -> pa.Table:
    """Return ``(node, other, links)``: each linked set, its local root and its linked doc count."""
    blocks, sizes, copies = (
        tile[name].to_numpy() for name in ("block", "size", "copies")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    overlaps = _count_overlaps(tile["shared"].combine_chunks(), left, right)
    is_linked = 100 * overlaps >= percent * (
        sizes[left, None] + sizes[right] - overlaps
    )
    rows, columns = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    src, dst = left[rows], right[columns]
    link_counts = np.bincount(src, copies[dst], len(tile))
    link_counts += np.bincount(dst, copies[src], len(tile))
    roots = tile["set"].take(find_local_roots(len(tile), src, dst))
    result = pa.table(
        {"node": tile["set"], "other": roots, "links": link_counts.astype(np.int64)}
    )
    return result.filter(link_counts > 0)


def _find_verified_links(
    classes: DataFrame, percent: int, boundary: int | None, materialize: Materializer
) -> DataFrame:
    """Generate candidates, group them into tiles and run ``_verify_tile`` on each tile."""
    prefixes = _extract_prefixes(classes, percent)
    boundary = choose_prefix_boundary(prefixes) if boundary is None else boundary

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(percent, tile)

    return (
        _generate_candidates(prefixes, percent, boundary, materialize)
        .join(classes.hint("merge"), "set")
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .groupBy("low", "high")
        .applyInArrow(verify, "node long, other long, links long")
    )


def _label_linked_classes(
    classes: DataFrame, links: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Return ``(digest, copies, n_links, first)`` for equivalence classes with linked documents."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    members_match = _meets_jaccard_threshold(
        F.size("shared"), 2 * F.col("size"), percent
    )
    intra_class_links = (
        F.when(members_match, F.col("copies") - 1).otherwise(0).alias("own")
    )
    linked_classes = materialize(
        classes.select(
            F.col("set").alias("node"), "digest", "copies", "first", intra_class_links
        )
        .join(link_counts, "node", "left")
        .join(label_connected_components(links.select("node", "other")), "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
        .withColumn("n_links", F.col("own") + F.zeroifnull("links"))
        .filter(F.col("n_links") > 0)
    )
    components = linked_classes.groupBy("label").agg(
        F.min("first").alias("first"), F.count("*").alias("n")
    )
    labelled = join_skewed(
        linked_classes.drop("first"), components, "label", rows="n", deal_by="node"
    )
    return labelled.select("digest", "copies", "n_links", "first")


def _find_duplicate_components(
    docs: DataFrame, width: int, percent: int, boundary: int | None, count_links: bool
) -> DataFrame:
    """Assign documents to components and return ``(doc_id, text_key, size, n_links, first)``.

    ``first`` is the smallest key in the connected component. If ``count_links`` is false,
    ``n_links`` only indicates whether the document has any links.
    """
    if not 50 < percent <= 100 or width < 1:
        raise ValueError(
            "percent must be above 50 and at most 100, and width must be positive"
        )
    docs = docs.select("doc_id", "text")
    doc_sort_key = F.struct(*id_order(), "text_key")
    with workspace(docs.sparkSession) as materialize:
        isolated_docs = materialize(_find_isolated_docs(docs, width, percent))
        shingle_sets = _build_shingle_sets(
            filter_by_doc_key(docs, isolated_docs, "anti"), width
        )
        shingle_sets = materialize(
            shingle_sets.withColumn("row", F.monotonically_increasing_id())
        )
        members = materialize(
            shingle_sets.select("row", "size", *DOC_KEY).join(
                _extract_shared_shingles(shingle_sets, percent, materialize),
                ["row", "size"],
                "left",
            )
        )
        candidates = members.filter(F.col("digest").isNotNull())
        classes = materialize(
            candidates.groupBy("digest", "size", "shared")
            .agg(F.count("*").alias("copies"), F.min(doc_sort_key).alias("first"))
            .withColumn(
                "family", F.array_min(F.transform("shared", lambda s: s % 2**HASH_BITS))
            )
            .withColumn("set", F.monotonically_increasing_id())
        )
        cores = materialize(_find_cores(classes, percent, cliques=count_links))
        blocked_classes = materialize(_with_blocks(classes, cores))
        links = materialize(
            _find_verified_links(blocked_classes, percent, boundary, materialize).union(
                _build_core_links(cores)
            )
        )
        linked_classes = _label_linked_classes(classes, links, percent, materialize)
        labelled = join_skewed(
            candidates,
            linked_classes,
            "digest",
            rows="copies",
            deal_by="row",
            how="left",
        )
        return materialize_compressed(
            labelled.unionByName(
                members.filter(F.col("digest").isNull()), allowMissingColumns=True
            )
            .select(*DOC_KEY, "size", "n_links", "first")
            .distinct()
            .unionByName(isolated_docs, allowMissingColumns=True)
            .withColumns(
                {
                    "n_links": F.zeroifnull("n_links"),
                    "first": F.coalesce("first", doc_sort_key),
                }
            )
        )


def mark_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the component) and ``n_links``.

    Each document is represented by its distinct ``width``-word shingles, with A-Z lowercased. A
    shorter text is a single shingle. A null text or one without words has no shingles and no links.
    Duplicate rows link to each other, and rows with null ids link normally. Shingles are compared
    by hash.

    Exact duplicates, documents that differ only in unique shingles, and tight clusters of near
    duplicates require linear work. Less similar members of a large group are compared in tiles
    distributed across executors, because each of their links must be counted.

    Args:
        docs: Input documents.
        width: Number of words per shingle.
        percent: Minimum Jaccard similarity, as a percentage, for two documents to link.
        boundary: Maximum length of a small prefix, chosen by estimated cost if omitted. Does not
            affect the result.
    """
    return join_by_doc_key(
        docs,
        _find_duplicate_components(docs, width, percent, boundary, count_links=True),
        lambda result: {
            "n_shingles": result["size"],
            "component_id": result["first"]["doc_id"],
            "n_links": result["n_links"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one unchanged row, with the smallest id, per ``mark_near_duplicates`` component.

    Links are not counted, so all documents linked to a large group's pivot require linear work.
    """
    components = _find_duplicate_components(
        docs, width, percent, None, count_links=False
    )
    representatives = components.filter(
        F.col("first") == F.struct(*id_order(), "text_key")
    )
    return filter_by_doc_key(docs, representatives, "semi", once=True)
