"""Group near-duplicate documents with a chosen-path set similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).

1. Deduplicate identical shingle sets, so exact copies add no further work.
2. Build several independent trees, in which each node selects a MinHash token to split on.
3. Compare all pairs within small nodes: filter on sketches, then verify on the full sets.
4. Nodes that are still large at the last level contain highly similar sets. Merge overlapping ones
   into dense regions, and compute each region's exact connectivity without enumerating its pairs.
5. Take the connected components of the resulting edges as the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import split_text_batches
from tillhouse.llm.minwise import N_TOKENS, ChosenPathSearch, compute_one_bit_sketches
from tillhouse.llm.tables import (
    select_id_and_text,
    bloom_filter_join,
    text_or_empty,
    anti_join_on_keys,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_skewed, union_by_name
from tillhouse.scratch import materialize

_MAX_SETS_PER_BLOCK = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    search: ChosenPathSearch | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Documents match if the Jaccard similarity of their word shingle sets meets the threshold (by
    default, 5-word shingles and 80 percent). Every match is verified on the full sets.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    A text that is null or has no words has an empty set and matches nothing. Each input row
    produces one output row and is matched on its own text, even if its id is duplicated. A row with
    a null id is kept only if all ids in its component are null. Other columns are ignored.
    """
    members = _assign_components(
        select_id_and_text(docs, id_col, text_col), search or ChosenPathSearch()
    )
    return members.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def remove_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one document per :func:`find_near_duplicate_groups` group, preserving all columns.

    If different texts share the group's smallest id, only one of them is kept. Rows with the same
    id and text are either all kept or all dropped.
    """
    members = _assign_components(
        select_id_and_text(docs, id_col, text_col), search or ChosenPathSearch()
    )
    doc_id = col(id_col).cast("long")
    row_hash = xxhash64(doc_id, text_or_empty(text_col))
    return anti_join_on_keys(
        docs, members.filter("tag != first.tag"), doc_id=doc_id, tag=row_hash
    )


def _assign_components(texts: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Return each row's id and text hash (``tag``) and component representative (``first``)."""
    texts = texts.withColumn("tag", xxhash64("doc_id", "text"))
    sketches = materialize(
        _compute_sketches(texts, search).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    set_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("set_id"))
    )
    sets = sketches.withColumnRenamed("row", "set_id")

    small_node_members, large_node_members = _grow_trees(
        sets.join(set_ids, "set_id", "left_semi"), search
    )
    regions = _find_dense_regions(large_node_members)
    pairs = materialize(
        _find_candidate_pairs(small_node_members, regions, sets, search)
    )
    candidate_ids = union_by_name(
        [pairs.selectExpr("explode(array(a, b)) AS set_id"), regions.select("set_id")]
    )
    shingle_sets = _load_shingle_sets(
        texts, sets.join(candidate_ids, "set_id", "left_semi"), search
    )
    edges = [
        _verify_candidate_pairs(pairs, shingle_sets, search),
        *_find_region_edges(regions, shingle_sets, search),
    ]
    components = connected_components(union_by_name(edges)).withColumnRenamed(
        "node", "set_id"
    )

    members = join_skewed(
        join_skewed(sketches, set_ids, "digest", "left"), components, "set_id", "left"
    )
    component = coalesce("component", "set_id", "row").alias("component")
    members = materialize(members.select("doc_id", "tag", "n_shingles", component))
    sort_key = struct(isnull("doc_id"), "doc_id", "tag")
    representatives = members.groupBy("component").agg(F.min(sort_key).alias("first"))
    return join_skewed(members, representatives, "component", "left")


def _compute_sketches(texts: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Reduce each document to a digest, sketch and tree paths, a few hundred bytes in total."""
    n_trees = search.n_trees()

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = list(search.shingle_sets(batch["text"]))
            signatures = search.tokens(sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "tag": batch["tag"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "bits": list(compute_one_bit_sketches(signatures)),
                    "paths": list(
                        search.paths(signatures, n_trees).reshape(len(sets), -1)
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, tag long, n_shingles long, digest binary, bits array<long>, paths array<int>",
    )


def _grow_trees(
    sets: DataFrame, search: ChosenPathSearch
) -> tuple[DataFrame, DataFrame]:
    """Build all trees at once and return the members of small nodes and of large leaf nodes.

    After the first level, most sets are singletons or in a small node. The rest descend all
    remaining levels in one pass; splitting a small node only produces redundant subsets of it.
    """
    tree_index = explode(sequence(lit(0), lit(search.n_trees() - 1))).alias("tree")
    members = sets.select("set_id", "paths", tree_index).selectExpr(
        "set_id",
        "bigint(tree) AS node",
        *(
            f"paths[tree * {search.depth} + {i}] AS branch_{i}"
            for i in range(search.depth)
        ),
    )
    small_node_members = []
    for levels in filter(None, (range(1), range(1, search.depth))):
        branch_cols = [f"branch_{level}" for level in levels]
        nodes = array(
            *(xxhash64("node", *branch_cols[: n + 1]) for n in range(len(branch_cols)))
        )
        members = members.select(
            *(name for name in members.columns if name not in ("node", *branch_cols)),
            posexplode(nodes).alias("step", "node"),
        )
        node_sizes = members.groupBy("node").count().filter("count > 1")
        with_node_size = materialize(join_skewed(members, node_sizes, "node"))
        is_small = col("count") <= search.small_node
        small_node_members.append(
            with_node_size.filter(is_small).select("set_id", "node")
        )
        members = with_node_size.filter(
            ~is_small & (col("step") == len(levels) - 1)
        ).drop("count", "step")
    return union_by_name(small_node_members), members


def _find_dense_regions(members: DataFrame) -> DataFrame:
    """Merge overlapping large leaf nodes and return each set's ``region`` and node ``count``."""
    representatives = members.groupBy("node").agg(F.min("set_id").alias("head"))
    regions = connected_components(
        join_skewed(members, representatives, "node", "left").select("set_id", "head")
    )
    node_counts = members.groupBy("set_id").count()
    return node_counts.join(
        regions.toDF("set_id", "region"), "set_id", "left"
    ).withColumn("region", coalesce("region", "set_id"))


def _find_candidate_pairs(
    members: DataFrame, regions: DataFrame, sets: DataFrame, search: ChosenPathSearch
) -> DataFrame:
    """Return small-node pairs ``a < b`` with similar sketches, excluding same-region pairs."""
    nodes = members.groupBy("node").agg(
        sort_array(collect_list("set_id")).alias("members")
    )
    pairs = (
        nodes.select("members")
        .distinct()
        .select("members", posexplode("members").alias("place", "a"))
        .selectExpr("a", "explode(slice(members, place + 2, size(members))) AS b")
        .distinct()
    )
    sketches = sets.join(regions, "set_id", "left").select("set_id", "bits", "region")
    for side in "ab":
        pairs = join_skewed(
            pairs, sketches.toDF(side, f"bits_{side}", f"region_{side}"), side, "left"
        )
    hamming_distance = sum(
        expr(f"bit_count(bits_a[{i}] ^ bits_b[{i}])") for i in range(N_TOKENS // 64)
    )
    candidates = pairs.filter(hamming_distance <= search.max_differing_bits())
    return candidates.filter("(region_a = region_b) IS NOT TRUE").select("a", "b")


def _load_shingle_sets(
    texts: DataFrame, candidates: DataFrame, search: ChosenPathSearch
) -> DataFrame:
    """Rescan the corpus to compute ``shingles`` for the few sets that have a candidate match."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = [
                shingles.view(np.int64)
                for shingles in search.shingle_sets(batch["text"])
            ]
            yield pa.record_batch({"set_id": batch["set_id"], "shingles": sets})

    join_keys = ["doc_id", "tag"]
    candidates = materialize(candidates.select(*join_keys, "set_id").fillna(0))
    candidate_texts = bloom_filter_join(
        texts.fillna(0), candidates, join_keys
    ).dropDuplicates(join_keys)
    return materialize(
        candidate_texts.mapInArrow(shingle_batches, "set_id long, shingles array<long>")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, search: ChosenPathSearch
) -> DataFrame:
    """Verify each set against its candidates, of which there are at most ``small_node`` per tree."""
    tile_members = pairs.selectExpr(
        "a AS tile", "stack(2, a, true, b, false) AS (set_id, is_probe)"
    )
    return _verify_tiles(
        join_skewed(tile_members.distinct(), shingle_sets, "set_id", "left"), search
    )


def _find_region_edges(
    regions: DataFrame, shingle_sets: DataFrame, search: ChosenPathSearch
) -> list[DataFrame]:
    """Return edges that give each region the same connectivity as an all-pairs comparison.

    Each region is hash-partitioned into blocks, and its most representative set (the hub) is
    replicated to every block. This connects a near-duplicate cluster of any size in linear time.
    Only sets left unconnected to the hub are then compared across blocks, and only against blocks
    that could contain a match.
    """
    members = _filter_by_shared_shingles(regions.join(shingle_sets, "set_id"), search)
    hubs = members.groupBy("region").agg(
        F.min(struct(expr("size - shared"), -col("count"), "set_id")).set_id.alias(
            "hub"
        ),
        F.min("size").alias("least"),
        _block_count(search).alias("blocks"),
    )
    block_members = join_skewed(members, hubs, "region", "left").withColumn(
        "block",
        expr(
            "explode(if(set_id = hub, sequence(0, blocks - 1),"
            " array(pmod(xxhash64(set_id), blocks))))"
        ),
    )
    block_members = materialize(block_members)
    tiles = block_members.selectExpr(
        "set_id", "struct(region, block) AS tile", "true AS is_probe"
    )
    block_edges = materialize(
        _verify_tiles(join_skewed(tiles, shingle_sets, "set_id", "left"), search)
    )

    # Within a block, each set (including the hub) points to the smallest id in its component.
    multi_block_members = block_members.filter("blocks > 1")
    unconnected = materialize(
        multi_block_members.filter(_can_meet_threshold(search) & expr("set_id != hub"))
        .join(block_edges, expr("set_id = a"), "left")
        .withColumn("root", coalesce("b", "set_id"))
        .filter("root != hub")
        .join(block_edges.toDF("hub", "root"), ["hub", "root"], "left_anti")
    )
    if unconnected.isEmpty():
        return [block_edges]
    tiles = _build_cross_block_tiles(unconnected, multi_block_members, search)
    return [
        block_edges,
        _verify_tiles(join_skewed(tiles, shingle_sets, "set_id", "left"), search),
    ]


def _filter_by_shared_shingles(
    members: DataFrame, search: ChosenPathSearch
) -> DataFrame:
    """Add ``size`` and ``shared`` shingle counts, and drop members that share too few to match.

    A shingle unique to one member cannot appear in any intersection. This prunes, in linear time,
    the many documents that have one passage in common and little else.
    """
    by_shingle = members.select("set_id", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unshared_shingles = by_shingle.agg(
        expr("if(count(1) = 1, min(set_id), NULL) AS set_id")
    ).dropna()
    unshared_counts = unshared_shingles.groupBy("set_id").agg(
        count("*").alias("unshared")
    )
    with_size = members.withColumn("size", size("shingles").cast("long")).drop(
        "shingles"
    )
    with_counts = with_size.join(unshared_counts, "set_id", "left").selectExpr(
        "set_id", "region", "count", "size", "size - coalesce(unshared, 0) AS shared"
    )
    return materialize(with_counts.filter(f"100 * shared >= {search.percent} * size"))


def _build_cross_block_tiles(
    unconnected: DataFrame, block_members: DataFrame, search: ChosenPathSearch
) -> DataFrame:
    """Batch the unconnected sets and pair each batch with every block that could hold a match."""
    batch_counts = unconnected.groupBy("region").agg(
        _block_count(search).alias("batches")
    )
    probes = join_skewed(unconnected, batch_counts, "region", "left").selectExpr(
        "set_id", "region", "size", "shared", "pmod(xxhash64(set_id), batches) AS batch"
    )
    blocks = block_members.groupBy("region", "block").agg(F.min("size").alias("least"))
    probes = join_skewed(probes, blocks, "region", when=_can_meet_threshold(search))
    targets = block_members.join(
        probes.select("region", "block", "batch").distinct(), ["region", "block"]
    )
    return union_by_name(
        side.selectExpr(
            "set_id", "struct(region, block, batch) AS tile", f"{is_probe} AS is_probe"
        )
        for side, is_probe in ((probes, True), (targets, False))
    )


def _can_meet_threshold(search: ChosenPathSearch) -> Column:
    """Check whether a set has enough ``shared`` shingles to match a set of size >= ``least``."""
    return expr(
        f"100 * shared >= {search.percent} * (size + greatest(least - shared, 0))"
    )


def _block_count(search: ChosenPathSearch) -> Column:
    """Return the number of blocks a group needs, given the per-block shingle and set limits."""
    required_blocks = greatest(
        F.sum("size") / search.block_shingles, count("*") / _MAX_SETS_PER_BLOCK
    )
    return ceil(required_blocks)


def _verify_tiles(tile_members: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Compare every probe against every set in its ``tile`` and return spanning edges."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            _find_tile_edges(rows, search)
            for _, rows in groupby(_iter_tile_members(batches), itemgetter(0))
        )
        while edge_batch := list(islice(edges, 256)):
            yield pa.record_batch(
                list(np.concatenate(edge_batch, axis=1)), names=["a", "b"]
            )

    tile_members = tile_members.select(
        col("tile").cast("string"), "set_id", "is_probe", "shingles"
    )
    tile_members = tile_members.repartition("tile").sortWithinPartitions("tile")
    return tile_members.mapInArrow(verify_partition, "a long, b long")


def _iter_tile_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, bool, np.ndarray]]:
    for batch in batches:
        *metadata_columns, shingles = batch.columns
        sets = (row.values.to_numpy() for row in shingles)
        yield from zip(
            *(column.to_pylist() for column in metadata_columns), sets, strict=True
        )


def _find_tile_edges(
    tile_members: Iterator[tuple], search: ChosenPathSearch
) -> tuple[np.ndarray, np.ndarray]:
    _, ids, is_probe, sets = zip(*tile_members, strict=True)
    return search.spanning_links(np.array(ids), sets, np.flatnonzero(is_probe))
