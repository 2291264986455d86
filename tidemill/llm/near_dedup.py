"""Near-duplicate clustering using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document under every (coordinate, value) of its signature. Near duplicates collide on
   at least T coordinates, so a document can skip its T - 1 longest posting lists: any match also
   shares one of the remaining lists, its prefix (Li, Lu and Lu, "Efficient Merging and Filtering
   Algorithms for Approximate String Searches", 2008). This keeps boilerplate out of the join.
3. Group prefix lists by their most representative member, the leader. Each candidate group is
   partitioned into tiles of bounded size, which count collisions and verify matches on the full
   sets. The leader is replicated to every tile, so a large group of near duplicates is connected in
   linear time. Only members left unconnected to the leader are then compared with the other tiles;
   see `near_misses` for the case where there are many of these unmatched members.
4. Emit one edge per tile member rather than all pairs, and compute the connected components.
"""

from collections.abc import Iterator

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.frames import (
    ROW_KEY,
    select_valid_texts,
    reads_columns,
    bloom_filter_join,
    settle,
    materializes,
    with_variant,
)
from tidemill.llm.minhash import MinHasher, SimilarityConfig
from tidemill.llm.near_misses import split_by_first_shared_shingle
from tidemill.llm.tasks import map_groups, make_row_udf
from tidemill.operators.columns import select_columns, select_once
from tidemill.operators.graph import connected_components

# Fixed overhead added to each member's shingle count, so short texts cannot overload a tile.
_MEMBER_WEIGHT = 256

# A group is read once per block of unmatched members. Groups with more blocks are split first.
_MAX_UNMATCHED_BLOCKS = 3

_POSTING_LIST_KEY = ["coordinate", "value"]
_MEMBER_COLUMNS = [*ROW_KEY, "prefix", "text"]


@reads_columns("doc_id", "text")
def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Cluster documents that are connected, directly or transitively, by similar shingle sets.

    Adds `n_shingles`, `component_id` (the smallest `doc_id` in the cluster) and `kept` (whether
    that is the row's own id). ASCII letters are lowercased. A text shorter than the shingle size
    yields one shingle. `tile_shingles` is the approximate number of shingles that a task compares
    at a time, and does not affect the result.

    A null text or one without words has no shingles and matches nothing. Rows with a null id are
    excluded from matching and kept, with null `n_shingles` and `component_id`. Other rows that
    share an id are treated as one document with the matches of all its texts, and are kept or
    dropped together. Empty input produces empty output. Other columns pass through unless an output
    column has the same name.
    """
    clusters = _cluster_texts(
        select_valid_texts(docs), MinHasher(similarity), tile_shingles
    )
    doc_id = F.col("doc_id")
    component_id = F.coalesce("smallest", doc_id)
    return select_columns(
        with_variant(docs).join(clusters.hint("merge"), ROW_KEY, "left"),
        *docs.columns,
        n_shingles=F.when(doc_id.isNotNull(), F.zeroifnull("size")),
        component_id=component_id,
        kept=component_id.eqNullSafe(doc_id),
    )


@reads_columns("doc_id", "text")
def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, without adding columns.

    Rows with the same id and text are also deduplicated, keeping an arbitrary one. Rows with a null
    id or no words are always kept. Empty input produces empty output.
    """
    rows = with_variant(docs)
    duplicates = _find_duplicate_texts(
        select_valid_texts(docs), MinHasher(similarity), tile_shingles
    )
    deduplicated = bloom_filter_join(rows, duplicates, ROW_KEY, "anti")
    if not (repeated_keys := duplicates.filter("is_first").select(*ROW_KEY)).isEmpty():
        deduplicated = deduplicated.unionByName(
            bloom_filter_join(rows, repeated_keys, ROW_KEY).dropDuplicates(ROW_KEY)
        )
    return deduplicated.select(*docs.columns)


@materializes("surplus")
def _find_duplicate_texts(
    texts: DataFrame, hasher: MinHasher, tile_shingles: int
) -> DataFrame:
    """Return the keys with rows to drop: all rows, or all but one if `is_first` in the cluster."""
    is_first = F.coalesce("smallest", "doc_id") == F.col("doc_id")
    clusters = _cluster_texts(texts, hasher, tile_shingles).withColumn(
        "is_first", is_first
    )
    return clusters.filter("NOT is_first OR n_rows > 1").select(*ROW_KEY, "is_first")


@materializes("duplicate-groups")
def _cluster_texts(
    texts: DataFrame, hasher: MinHasher, tile_shingles: int
) -> DataFrame:
    """Cluster the texts that contain words.

    Returns each text's shingle set `size`, its `n_rows`, and the `smallest` connected id, if any.
    """
    sketches = settle(_compute_sketches(texts, hasher), "sketches")
    first_row = F.min(F.struct(*ROW_KEY, "n_shingles", "signature")).alias("first")
    distinct_sets = settle(
        sketches.groupBy("digest").agg(first_row).select("digest", "first.*"), "sets"
    )
    exact_matches = sketches.select("digest", F.col("doc_id").alias("src")).join(
        distinct_sets, "digest"
    )

    groups = _assign_candidate_groups(
        _compute_prefixes(distinct_sets, hasher.min_collisions), tile_shingles
    )
    members = settle(bloom_filter_join(texts, groups, ROW_KEY), "members")
    members = members.select(*_MEMBER_COLUMNS, "weight", F.inline("groups"))
    tile_roots = settle(_link_within_tiles(members, hasher), "tiles")
    edges = (
        exact_matches.select("src", "doc_id")
        .union(tile_roots.select("doc_id", "root"))
        .union(_link_across_tiles(members, tile_roots, hasher, tile_shingles))
        .toDF("src", "dst")
    )

    sizes = sketches.groupBy(*ROW_KEY).agg(
        F.max("n_shingles").alias("size"), F.count("*").alias("n_rows")
    )
    return sizes.join(_find_min_linked_ids(edges), "doc_id", "left")


def _compute_sketches(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Compute the size, 128-bit digest and MinHash signature of each non-empty shingle set."""

    def compute_sketch(text: bytes) -> tuple | None:
        shingles = hasher.shingles(text)
        if not shingles.size:
            return None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.data),
            hasher.signature(shingles),
        )

    sketch_udf = make_row_udf(
        compute_sketch, "n_shingles bigint, digest binary, signature array<bigint>"
    )
    rows = select_once(texts, *ROW_KEY, sketch=sketch_udf("text"))
    return rows.filter(F.col("sketch").isNotNull()).select(*ROW_KEY, "sketch.*")


@materializes("prefixes")
def _compute_prefixes(sets: DataFrame, min_collisions: int) -> DataFrame:
    """Return the prefix posting `lists` of each shingle set that has enough shared postings.

    Singleton lists are omitted: they would sort first in every prefix and yield no candidate pairs.
    """
    posting = F.posexplode("signature").alias(*_POSTING_LIST_KEY)
    postings = sets.select(*ROW_KEY, "n_shingles", posting)
    list_lengths = postings.groupBy(*_POSTING_LIST_KEY).agg(
        F.count("*").alias("length")
    )
    shared_postings = bloom_filter_join(
        postings, settle(list_lengths.filter("length > 1"), "lists"), _POSTING_LIST_KEY
    )
    lists_per_set = shared_postings.groupBy(*ROW_KEY, "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("length", "coordinate", "value"))).alias(
            "lists"
        ),
        F.sum(F.floor(1024 * F.log2("length"))).alias("typicality"),
    )
    prefix_size = F.array_size("lists") - (min_collisions - 1)
    return lists_per_set.filter(prefix_size > 0).withColumn(
        "lists", F.slice("lists", 1, prefix_size)
    )


@materializes("groups")
def _assign_candidate_groups(prefixes: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each set's `prefix` coordinates, its `weight`, and its posting lists' `groups`."""
    postings = prefixes.select(*ROW_KEY, "typicality", F.inline("lists"))
    leader = F.max(F.struct("typicality", *ROW_KEY)).dropFields("typicality")
    n_postings = F.count("*").alias("n")
    leaders = postings.groupBy(*_POSTING_LIST_KEY).agg(
        leader.alias("leader"), n_postings
    )
    leaders_per_set = (
        postings.join(settle(leaders.filter("n > 1"), "leaders"), _POSTING_LIST_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("leader").alias("leaders"))
    )
    memberships = select_columns(
        leaders_per_set.join(prefixes, ROW_KEY).withColumn(
            "leader", F.explode("leaders")
        ),
        *ROW_KEY,
        prefix=F.col("lists.coordinate"),
        weight=F.col("n_shingles") + _MEMBER_WEIGHT,
        group=F.concat_ws("/", "leader.doc_id", "leader.variant"),
        is_leader=F.col("leader") == F.struct(*ROW_KEY),
    )
    memberships = settle(memberships, "memberships")
    tile_counts = memberships.groupBy("group").agg(
        _n_blocks(tile_shingles, F.lit(True)).alias("n_tiles")
    )
    return (
        memberships.join(settle(tile_counts, "group-sizes"), "group")
        .groupBy(*ROW_KEY, "prefix", "weight")
        .agg(F.collect_list(F.struct("group", "n_tiles", "is_leader")).alias("groups"))
    )


def _n_blocks(tile_shingles: int, condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed to hold the rows matching `condition`."""
    weight = F.when(condition, F.col("weight"))
    return F.least(F.ceil(F.sum(weight) / tile_shingles), F.count(weight))


def _assign_blocks(n_blocks_col: str, is_partitioned: Column) -> Column:
    """Explode a row into its hashed block id if `is_partitioned`, otherwise into all block ids."""
    hashed_block = F.array(F.pmod(F.xxhash64(*ROW_KEY), n_blocks_col))
    return F.explode(
        F.when(is_partitioned, hashed_block).otherwise(
            F.sequence(F.lit(0), F.col(n_blocks_col) - 1)
        )
    )


def _link_within_tiles(members: DataFrame, hasher: MinHasher) -> DataFrame:
    """Find each member's `root` in its tile, setting `is_stray` if not connected to the leader."""
    tile = _assign_blocks("n_tiles", ~F.col("is_leader"))
    partitioned = members.select(
        "group", tile.alias("tile"), "is_leader", *_MEMBER_COLUMNS
    )

    def cluster_tile(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        _, doc_ids, variants, prefixes, texts = _deduplicate_members(rows)
        for doc_id, variant, root in zip(
            doc_ids, variants, hasher.link(texts, prefixes, 0)
        ):
            yield key[0], doc_id, variant, doc_ids[root], root > 0

    schema = "group string, doc_id bigint, variant int, root bigint, is_stray boolean"
    return map_groups(
        partitioned,
        ["group", "tile"],
        [F.desc("is_leader"), *ROW_KEY],
        cluster_tile,
        schema,
    )


def _link_across_tiles(
    members: DataFrame, tile_roots: DataFrame, hasher: MinHasher, tile_shingles: int
) -> DataFrame:
    """Find edges in multi-tile groups by comparing each block of unmatched members to each tile."""
    unmatched = tile_roots.filter("is_stray").select("group", *ROW_KEY, "is_stray")
    is_probe = F.explode(
        F.when(F.col("is_stray"), F.lit([False, True])).otherwise(F.lit([False]))
    )
    multi_tile_members = members.filter("n_tiles > 1").join(
        unmatched, ["group", *ROW_KEY], "left"
    )
    roles = multi_tile_members.select(
        "group", is_probe.alias("is_probe"), "weight", *_MEMBER_COLUMNS
    )

    def compute_block_counts(rows: DataFrame) -> DataFrame:
        block_counts = rows.groupBy("group").agg(
            _n_blocks(tile_shingles, F.col("is_probe")).alias("n_blocks"),
            _n_blocks(tile_shingles, ~F.col("is_probe")).alias("n_tiles"),
        )
        return settle(block_counts.filter("n_blocks > 0 AND n_tiles > 0"), "shapes")

    block_counts = compute_block_counts(roles)
    if not (
        oversized := block_counts.filter(F.col("n_blocks") > _MAX_UNMATCHED_BLOCKS)
    ).isEmpty():
        subgroups = split_by_first_shared_shingle(
            roles.join(oversized, "group", "semi"), hasher
        )
        roles = settle(
            roles.join(oversized, "group", "anti").unionByName(subgroups), "roles"
        )
        block_counts = compute_block_counts(roles)

    partitioned = (
        roles.join(block_counts, "group")
        .withColumn("block", _assign_blocks("n_blocks", F.col("is_probe")))
        .withColumn("tile", _assign_blocks("n_tiles", ~F.col("is_probe")))
        .select("group", "block", "tile", "is_probe", *_MEMBER_COLUMNS)
    )

    def find_edges(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        is_probe, doc_ids, _, prefixes, texts = _deduplicate_members(rows)
        roots = hasher.link(texts, prefixes[: sum(is_probe)], sum(is_probe))
        edges = ((doc_id, doc_ids[root]) for doc_id, root in zip(doc_ids, roots))
        return (edge for edge in edges if edge[0] != edge[1])

    group_keys = ["group", "block", "tile"]
    sort_keys = [F.desc("is_probe"), *ROW_KEY]
    return map_groups(
        partitioned, group_keys, sort_keys, find_edges, "src bigint, dst bigint"
    )


def _deduplicate_members(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Deduplicate a tile's rows and transpose them into columns."""
    return zip(*{row[:3]: row for row in rows}.values())


def _find_min_linked_ids(edges: DataFrame) -> DataFrame:
    """Map each connected `doc_id` to the `smallest` id in its component."""
    labels = settle(
        connected_components(edges).toDF("doc_id", "component"), "components"
    )
    min_ids = settle(
        labels.groupBy("component").agg(F.min("doc_id").alias("smallest")), "firsts"
    )
    return labels.join(min_ids, "component").drop("component")
