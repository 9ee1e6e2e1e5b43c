"""Exact similarity joins on click vectors.

An *owner* (a host or a query) has a vector of clicks over *items* (its queries or its URLs). One
popular item can have millions of owners, so candidate pairs are not generated from every item.
Items are ordered globally by ``reach``, their number of owners. If two owners share ``n`` items,
then each has at least ``n`` items from the rarest shared one upwards. Only such items need to
generate candidates, which excludes every owner's most popular ones. This is prefix filtering, as in
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). It misses no pair.

A *hot* item can still be the rarest item of many owners. These are joined on a finer key: hosts on
the item and a second item, queries on the item and its weight in their vector.

Entries and pairs are shuffled many times, so they use numeric IDs for owners and items. Owner names
are joined back only onto the final results.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtrail.operators.clicks import count_clicks_by
from termtrail.operators.joins import SaltedJoin, join_skewed, prepare_lookup
from termtrail.operators.ranking import score_rank_order, top_k, with_running_totals
from termtrail.storage.scratch import checkpoint

# The next three settings affect only performance. Number of seed neighbours scored first per item.
SEED_PARTNERS = 64
# Number of angular grid levels, each four times as fine as the previous one.
GRID_LEVELS = 8
# Maximum number of hot items that a host can have and still be joined on item pairs.
MAX_PAIRED_ITEMS = 32
# Cosine tolerance, larger than any floating-point or score-rounding error.
ROUNDING_MARGIN = 1e-8


def find_similar_hosts(
    links: DataFrame,
    min_shared: int = 3,
    min_jaccard: Fraction = Fraction(1, 5),
    crowded_reach: int = 30,
) -> DataFrame:
    """Return all host pairs whose query sets meet ``min_shared`` and ``min_jaccard``.

    ``links`` is the output of ``count_links``. Queries with more than ``crowded_reach`` hosts are
    treated as hot; this threshold affects only performance, never the result.
    """

    def meets_thresholds(shared: Column, size_sum: Column) -> Column:
        numerator, denominator = min_jaccard.as_integer_ratio()
        return (shared >= min_shared) & (
            shared * denominator >= (size_sum - shared) * numerator
        )

    entries, names = _build_shared_item_entries(links, "host", "query", min_shared)
    max_overlap = F.col("room")
    size = F.col("vector.size")
    smaller = larger = entries
    if min_shared >= 2:
        smaller, larger = _build_candidate_join_sides(entries, crowded_reach)
    # Prune on each side's best case: a same-size match for the smaller, a subset for the larger.
    smaller = smaller.filter(meets_thresholds(max_overlap, 2 * size))
    larger = larger.filter(meets_thresholds(max_overlap, size + max_overlap))
    size_sum = F.col("a.size") + F.col("b.size")
    pairs = _meetings(smaller, larger).filter(
        (F.col("a") < F.col("b"))
        & meets_thresholds(F.least("a_room", "b_room"), size_sum)
    )
    shared = F.col("shared")
    similar = (
        _compute_overlaps(pairs, entries)
        .filter(meets_thresholds(shared, size_sum))
        .select(
            F.least("a.owner", "b.owner").alias("host_a"),
            F.greatest("a.owner", "b.owner").alias("host_b"),
            shared,
            (shared / (size_sum - shared)).alias("jaccard"),
        )
    )
    return _with_names(similar, names, "host_a", "host_b")


def _build_candidate_join_sides(
    entries: DataFrame, crowded_reach: int
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of the candidate join, using pairs of hot items as keys where feasible.

    If the rarest item that two owners share is hot, so is the next. An owner with many hot items
    would produce too many item pairs, so it is joined to all other owners on single items.
    """

    def with_join_key(rows: DataFrame, subkey: Column) -> DataFrame:
        return rows.select(
            F.xxhash64("item", subkey).alias("item"), "owner", "vector", "room"
        )

    is_hot = F.col("reach") > crowded_reach
    hot = entries.filter(is_hot)
    cold = entries.filter(~is_hot)
    heavy_owners = hot.filter(F.col("room") == MAX_PAIRED_ITEMS + 1).select(
        "owner", "size"
    )
    heavy_owners, join = prepare_lookup(heavy_owners, "owner", rows="size")
    heavy, light = (
        join(hot, heavy_owners, by="item", how=how) for how in ("semi", "anti")
    )
    second_items = light.select("owner", "item", "room").toDF(
        "owner", "second", "second_room"
    )
    item_pairs = (
        light.join(second_items, "owner")
        .filter(F.col("second_room") < F.col("room"))
        .withColumn("room", F.col("second_room") + 1)
    )
    common = with_join_key(item_pairs, F.col("second")).union(
        with_join_key(cold, F.lit(0))
    )
    return (
        common.union(with_join_key(heavy, F.lit(1))).union(
            with_join_key(light, F.lit(2))
        ),
        common.union(with_join_key(hot, F.lit(1))).union(
            with_join_key(heavy, F.lit(2))
        ),
    )


def find_related_queries(
    clicks: DataFrame, k: int = 5, min_shared: int = 2, crowded_reach: int = 100
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours by cosine similarity of clicks per URL.

    Two queries must share at least ``min_shared`` URLs. URLs with up to ``crowded_reach`` queries
    generate candidate pairs directly; the rest go through ``_find_hot_item_pairs``. That threshold
    affects only performance, never the result.
    """
    valid_clicks = clicks.filter((F.col("query") != "") & (F.col("url") != ""))
    entries, names = _build_shared_item_entries(
        count_clicks_by(valid_clicks, "query", "url"), "query", "url", min_shared
    )
    in_prefix = F.col("room") >= min_shared
    is_hot = F.col("reach") > crowded_reach

    cold = entries.filter(in_prefix & ~is_hot)
    pairs = _meetings(cold, cold).filter(F.col("a") < F.col("b")).select("a", "b")
    if not entries.filter(in_prefix & is_hot).isEmpty():
        pairs = pairs.unionByName(
            _find_hot_item_pairs(entries.filter(is_hot), k, min_shared)
        )
    nearest = _find_nearest_neighbours(pairs, entries, k, min_shared).select(
        F.col("a.owner").alias("query"),
        "rank",
        F.col("b.owner").alias("related"),
        F.col("shared").alias("shared_urls"),
        "cosine",
    )
    return _with_names(nearest, names, "query", "related")


def _find_hot_item_pairs(hot_entries: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return up to ``k + 1`` pairs per owner, covering its top matches that share only hot items.

    For such a pair the cosine depends only on the clicks on hot items and on the two norms. Owners
    that match on these are equivalent (same ``twins`` key): they have the same nearest neighbours,
    and as neighbours they differ only by name. The search therefore runs for one representative per
    group, and only each group's first ``k + 1`` owners are candidates; the extra one allows for a
    self-match.
    """
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item", "clicks")) for seed in (1, 2)
    ]
    owners = checkpoint(
        hot_entries.groupBy("owner", "vector")
        .agg(F.array(*fingerprint).alias("fingerprint"), F.count("*").alias("items"))
        .filter(F.col("items") >= min_shared)
        .select(
            "owner",
            "vector",
            "items",
            F.struct("fingerprint", "vector.norm").alias("twins"),
        )
    )
    candidates = top_k(owners, ["twins"], ["owner"], k + 1).select(
        "owner", "items", "rank"
    )
    entries = checkpoint(
        join_skewed(hot_entries, candidates, "owner", rows="items", deal_by="item")
    )
    nearest = _bounded_search(entries, F.col("rank") == 1, k + 1, min_shared)

    groups = owners.groupBy("twins").agg(
        F.min("owner").alias("first"), F.count("*").alias("count")
    )
    matches = groups.join(nearest, F.col("first") == F.col("a.owner")).select(
        "twins", "count", "b"
    )
    owner_matches = join_skewed(owners, matches, "twins", rows="count", deal_by="owner")
    return owner_matches.select(F.col("vector").alias("a"), "b").filter(
        F.col("a") != F.col("b")
    )


def _cell_width() -> Column:
    return 2 / F.pow(F.lit(4), "level")


def _assign_grid_cells(entries: DataFrame, tolerance: Column) -> DataFrame:
    """Key entries by item and each cell of their ``level`` within ``tolerance`` of their angle."""
    first, last = (
        F.floor((F.col("angle") + sign * tolerance) / _cell_width()) for sign in (-1, 1)
    )
    cells = entries.withColumn(
        "cell", F.explode(F.sequence(F.greatest(first, F.lit(0)), last))
    )
    return cells.withColumn("item", F.struct("item", "level", "cell"))


def _bounded_search(
    entries: DataFrame, is_probe: Column, k: int, min_shared: int
) -> DataFrame:
    """Run ``_find_nearest_neighbours`` on pruned candidates for the owners matching ``is_probe``.

    The upper bound on a pair's cosine uses the actual clicks on the join item and assumes a perfect
    match on the more popular items. Each entry then reduces to a 2D vector, and the bound is the
    product of the two ``radius`` values and the cosine of the ``angle`` difference. A few nearby
    seeds with large radii give a lower bound on an owner's ``k``-th best cosine. A better neighbour
    can lie only in a narrow range of angles and radii, so the owner is joined only with the grid
    cells that cover that range.
    """
    residual_norm = F.sqrt(F.greatest(F.col("squares") - F.pow("clicks", 2), F.lit(0)))
    radius = F.least(F.sqrt("squares") / F.col("norm"), F.lit(1))
    polar_entries = entries.filter(F.col("room") >= min_shared).withColumns(
        {"angle": F.atan2(residual_norm, "clicks"), "radius": radius}
    )
    levels = polar_entries.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(GRID_LEVELS - 1)))
    )
    grid_index = _assign_grid_cells(
        levels.filter(F.acos("radius") <= _cell_width()), F.lit(0)
    )
    seeds = top_k(
        grid_index,
        ["item"],
        [score_rank_order("radius"), F.xxhash64("owner")],
        SEED_PARTNERS,
    )
    seeds = seeds.filter((F.col("level") == 0) | (F.col("rank") <= k))
    seed_pairs = _meetings(_assign_grid_cells(levels.filter(is_probe), F.lit(0)), seeds)
    lower_bounds = (
        _find_nearest_neighbours(seed_pairs, entries, k, min_shared)
        .filter(F.col("rank") == k)
        .select(
            "a.owner", F.col("a.size").alias("rows"), F.col("cosine").alias("floor")
        )
    )
    tolerance = F.acos(
        F.least((F.zeroifnull("floor") - ROUNDING_MARGIN) / F.col("radius"), F.lit(1))
    )
    level = F.least(
        F.floor(F.log(4.0, F.try_divide(F.lit(2), tolerance))), F.lit(GRID_LEVELS - 1)
    )
    probes = join_skewed(
        polar_entries.filter(is_probe),
        lower_bounds,
        "owner",
        "rows",
        "item",
        how="left",
    )
    probes = _assign_grid_cells(
        probes.withColumn("level", level.cast("int")), tolerance
    )

    a_residual_sq, b_residual_sq = (
        F.col(f"{side}_squares") - F.pow(f"{side}_clicks", 2) for side in "ab"
    )
    max_dot = F.col("a_clicks").cast("double") * F.col("b_clicks") + F.sqrt(
        a_residual_sq * b_residual_sq
    )
    upper_bound = max_dot / (F.col("a_norm") * F.col("b_norm")) + ROUNDING_MARGIN
    candidates = _meetings(probes, grid_index).filter(
        upper_bound >= F.zeroifnull("a_floor")
    )
    return _find_nearest_neighbours(candidates, entries, k, min_shared)


def _build_shared_item_entries(
    counts: DataFrame, owner_col: str, item_col: str, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return the vector entries for items with multiple owners, and an owner ID-to-name lookup.

    ``owner`` and ``item`` are numeric IDs, and owner IDs sort in the same order as owner names.
    ``vector`` describes the owner's whole vector and sorts by its size. ``room`` counts the
    owner's items from this one up to its most popular: its maximum overlap with an owner whose
    rarest shared item is this one. ``squares`` is the sum of squared clicks on those items.
    """
    counts = checkpoint(
        counts.select(owner_col, item_col, "clicks").toDF("name", "item_name", "clicks")
    )
    items = (
        counts.groupBy("item_name")
        .agg(F.count("*").alias("reach"))
        .filter(F.col("reach") > 1)
        .withColumn("item", F.monotonically_increasing_id())
    )
    # Checkpoint so the sort does not read the shuffle a second time to sample its range bounds.
    owners = checkpoint(
        counts.groupBy("name")
        .agg(
            F.count("*").alias("size"), F.sqrt(F.sum(F.pow("clicks", 2))).alias("norm")
        )
        .filter(F.col("size") >= min_shared)
    )
    owners = owners.orderBy("name").withColumn("owner", F.monotonically_increasing_id())
    owners, join_owners = prepare_lookup(owners, "name", rows="size")
    entries = join_skewed(counts, items, "item_name", rows="reach", deal_by="name")
    entries = join_owners(entries, owners, by="item").drop("name", "item_name")
    with_totals = with_running_totals(
        entries,
        ["owner"],
        [F.desc("reach"), "item"],
        room=F.lit(1),
        squares=F.pow("clicks", 2),
    )
    entries = checkpoint(with_totals).withColumn(
        "vector", F.struct("size", "owner", "norm")
    )
    return entries, owners.select("owner", "name")


def _with_names(rows: DataFrame, names: DataFrame, *columns: str) -> DataFrame:
    """Replace the owner IDs in ``columns`` with owner names.

    These are plain joins, so adaptive query execution splits a frequent owner's skewed partition.
    """
    joined = rows
    for column in columns:
        joined = joined.join(names.toDF(column, f"{column}_name"), column)
    return joined.withColumns({c: F.col(f"{c}_name") for c in columns}).select(
        *rows.columns
    )


def _meetings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join entries on ``item``, salting hot items to spread them across tasks.

    The vectors are named ``a`` and ``b``, and the other columns get those names as prefixes.
    """

    def prefix_columns(entries: DataFrame, side: str) -> DataFrame:
        renames = {
            column: f"{side}_{column}" for column in entries.columns if column != "item"
        }
        return entries.withColumnsRenamed(renames | {"vector": side})

    sides = left.select("item", F.lit(1).alias("left")).union(
        right.select("item", F.lit(0))
    )
    pair_counts = sides.groupBy("item").agg(
        (F.sum("left") * F.sum(1 - F.col("left"))).alias("pairs")
    )
    return SaltedJoin(pair_counts, "item", rows="pairs").join(
        prefix_columns(right, "b"), prefix_columns(left, "a"), by="b_owner"
    )


def _compute_overlaps(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the ``shared`` item count and ``dot`` product of each distinct pair.

    The items of the smaller vector, ``a``, are looked up in the larger, so no vector is ever
    collected. Pairs are shuffled as two IDs; their sizes and norms are restored from the entries.
    """
    pair_ids = pairs.select(
        F.least("a", "b").owner.alias("owner"),
        F.greatest("a", "b").owner.alias("other"),
    ).distinct()
    owner_entries = entries.select(
        "owner", "item", "clicks", F.col("vector").alias("a")
    )
    salted_join = SaltedJoin(entries.filter(F.col("room") == 1), "owner", rows="size")
    return (
        salted_join.join(owner_entries, pair_ids, by="item")
        .join(
            owner_entries.toDF("other", "item", "other_clicks", "b"), ["other", "item"]
        )
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("shared"),
            F.sum(F.col("clicks").cast("double") * F.col("other_clicks")).alias("dot"),
        )
    )


def _find_nearest_neighbours(
    pairs: DataFrame, entries: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return the ``k`` nearest neighbours ``b`` of each vector ``a`` on either side of a pair."""
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    scored = (
        _compute_overlaps(pairs, entries)
        .filter(F.col("shared") >= min_shared)
        .withColumn("cosine", F.col("dot") / (F.col("a.norm") * F.col("b.norm")))
        .select("shared", "cosine", F.inline(F.array_distinct(both_directions)))
    )
    return top_k(scored, ["a"], [score_rank_order("cosine"), "b.owner"], k)
