"""Near-duplicate detection using an inverted-index join on MinHash coordinates.

1. Documents with identical shingle sets are deduplicated to one *node*, so exact copies add no more work.
2. Each node is indexed by every (coordinate, value) of its signature, and posting list lengths are
   counted. Two nodes with enough matching coordinates must share a list in their *prefixes*, a node's
   shortest posting lists. This prefix filter skips lists that result only from shared boilerplate.
3. The most typical node of each prefix list is its *leader*. Lists with the same leader form a
   *neighbourhood*, so a text is shuffled once for all of them. Neighbourhoods are split into blocks of
   bounded size.
4. Each task counts hash collisions among a block and its leader, and verifies candidates on the full
   shingle sets. It emits only component merges, not all matching pairs. The leader connects the blocks
   of a large component.
5. Only *residual* nodes, those outside their neighbourhood's largest component, are then compared across
   blocks. Nodes that share too few shingles with other components to reach the threshold are pruned.

Posting list and component sizes are never capped. Only the last step can be superlinear: it scales with
the residual node count times the neighbourhood size, and it also runs on pairs of bounded blocks.
Only size-checked key tables are broadcast, so join memory stays bounded on each machine.
"""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plugcast.cluster import (
    broadcast_if_small,
    materialize,
    hint_shuffle_join,
    repartition_for_compute,
)
from plugcast.llm.components import connected_components
from plugcast.llm.frames import (
    join_lookup,
    document_key,
    join_aggregate,
    unique_column_name,
)
from plugcast.llm.minhash import MinHashSimilarity
from plugcast.llm.texts import map_texts, iter_text_batches

_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "signature": pa.list_(pa.int64()),
    }
)
_EDGES_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})
_SHINGLE_POSTINGS_SCHEMA = pa.schema(
    {"shingle": pa.int64(), "root": pa.int64(), "nodes": pa.list_(pa.int64())}
)

# Maximum average number of shingles per block. Blocks of long texts hold fewer nodes to stay within it.
_BLOCK_SHINGLES = 2_000_000
# Each key takes nearly 200 bytes in a hash table, so this limits a broadcast to a few tens of megabytes.
_BROADCAST_KEYS = 200_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_size: int = 64,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every document.

    ``component_id`` is the smallest ``doc_id`` in the connected component of similar texts, and ``kept``
    is true if it equals the document's own id. Null texts and texts without words never match. Rows with
    the same id are evaluated by their own texts, and a null id is kept only if its component has no other
    id. ``block_size`` controls how the work is partitioned and does not affect the result.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        component_id = F.coalesce(match["keeper"]["doc_id"], "doc_id")
        n_shingles = F.coalesce(match["n_shingles"], F.lit(0))
        is_representative = component_id.eqNullSafe(F.col("doc_id"))
        return {
            "n_shingles": n_shingles,
            "component_id": component_id,
            "kept": is_representative,
        }

    return join_lookup(
        docs,
        document_key(),
        broadcast_if_small(_find_representatives(docs, similarity, block_size)),
        build_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_size: int = 64,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, even if that row has exact duplicates.

    All rows without words are kept. Texts are shuffled only if the keys to drop exceed the broadcast limit.
    """
    representatives = _find_representatives(docs, similarity, block_size)
    key_col = unique_column_name(docs, "key")

    def select_keys(condition: str) -> DataFrame:
        return broadcast_if_small(
            representatives.where(condition).select(F.col("key").alias(key_col)),
            _BROADCAST_KEYS,
        )

    keyed = docs.withColumn(key_col, document_key())
    unique = keyed.join(select_keys("key != keeper OR count > 1"), key_col, "left_anti")
    duplicated = keyed.join(
        select_keys("key = keeper AND count > 1"), key_col, "left_semi"
    )
    return unique.union(duplicated.dropDuplicates([key_col])).drop(key_col)


def _find_representatives(
    docs: DataFrame, similarity: MinHashSimilarity, block_size: int
) -> DataFrame:
    """Return the row ``count``, ``n_shingles`` and smallest component key for each ``key`` with words."""
    sketches = materialize(_compute_sketches(docs, similarity), "sketches")
    first_doc = F.min(
        F.struct(F.isnull("key.doc_id").alias("no_id"), "key", "node", "n_shingles")
    )
    nodes = (
        sketches.groupBy("fingerprint")
        .agg(first_doc.alias("first"))
        .select("fingerprint", "first.*")
    )
    nodes = materialize(nodes, "nodes")

    duplicates = materialize(
        sketches.select("node").join(hint_shuffle_join(nodes), "node", "left_anti"),
        "copies",
    )
    deduplicated = sketches.join(
        broadcast_if_small(duplicates, _BROADCAST_KEYS), "node", "left_anti"
    )
    members = _build_neighbourhoods(
        materialize(_build_prefixes(deduplicated, similarity), "prefixes"), similarity
    )
    sizes = hint_shuffle_join(nodes.select("node", "n_shingles"))
    members = materialize(members.join(sizes, "node"), "neighbourhoods")
    texts = materialize(
        _get_node_texts(
            docs, nodes.join(hint_shuffle_join(members), "node", "left_semi")
        ),
        "candidate-texts",
    )
    members = _with_block_count(members, block_size)

    leader_tiles = _build_leader_tiles(members.withColumn("root", F.col("node")))
    roots = connected_components(_search(leader_tiles, texts, similarity))
    if not members.where("blocks > 1").isEmpty():
        split_members = materialize(
            _with_largest_component(_with_root(members.where("blocks > 1"), roots)),
            "divided",
        )
        exclusive_counts = _count_exclusive_shingles(
            split_members, texts, similarity, block_size
        )
        tiles = _build_residual_tiles(
            materialize(
                _filter_link_candidates(split_members, exclusive_counts, similarity),
                "linkable",
            ),
            block_size,
        )
        roots = connected_components(roots.union(_search(tiles, texts, similarity)))

    nodes = _with_root(nodes, roots)
    representatives = nodes.groupBy("root").agg(
        F.min(F.struct("no_id", "key"))["key"].alias("keeper")
    )
    nodes = join_aggregate(
        nodes.select("fingerprint", "n_shingles", "root"),
        hint_shuffle_join(representatives),
        ["root"],
    )
    keys = (
        sketches.groupBy("key", "fingerprint")
        .count()
        .join(hint_shuffle_join(nodes), "fingerprint")
    )
    return materialize(keys.select("key", "count", "n_shingles", "keeper"), "keepers")


def _compute_sketches(docs: DataFrame, similarity: MinHashSimilarity) -> DataFrame:
    def compute_sketch(text: str | None) -> tuple | None:
        shingles = similarity.shingles(text)
        if not len(shingles):
            return None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            similarity.signature(shingles),
        )

    node_id = F.monotonically_increasing_id().alias("node")
    sketches = docs.select(
        document_key().alias("key"),
        node_id,
        map_texts(compute_sketch, _SKETCH_TYPE).alias("sketch"),
    )
    return sketches.where("sketch IS NOT NULL").select("key", "node", "sketch.*")


def _build_prefixes(sketches: DataFrame, similarity: MinHashSimilarity) -> DataFrame:
    """Return each node's postings in non-singleton lists, excluding the ``min_matches - 1`` longest lists.

    ``list`` is a numeric posting list id; the id modulo the number of coordinates gives its coordinate.
    ``typicality`` is the total length of a node's lists, and is highest for the original of edited copies.
    """
    postings = sketches.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    value = F.pmod("value", F.lit(2**62 // similarity.coordinates))
    list_id = value * similarity.coordinates + F.col("coordinate")
    postings = postings.select("node", list_id.alias("list"))
    shared = join_aggregate(
        postings,
        hint_shuffle_join(postings.groupBy("list").count().where("count > 1")),
        ["list"],
    )
    lists_by_length = F.sort_array(F.collect_list(F.struct("count", "list")))["list"]
    shared = shared.groupBy("node").agg(
        lists_by_length.alias("lists"), F.sum("count").alias("typicality")
    )
    prefix = F.slice(
        "lists", 1, F.greatest(F.size("lists") - similarity.min_matches + 1, F.lit(0))
    )
    return shared.select("node", "typicality", F.explode(prefix).alias("list"))


def _build_neighbourhoods(
    prefixes: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return one row per node and ``leader``, with the ``prefix`` coordinates of that leader's lists."""
    leader = F.max_by("node", F.struct("typicality", "node")).alias("leader")
    leaders = (
        prefixes.groupBy("list")
        .agg(leader, F.count("*").alias("length"))
        .where("length > 1")
    )
    members = join_aggregate(prefixes, hint_shuffle_join(leaders), ["list"]).groupBy(
        "leader", "node"
    )
    return members.agg(
        F.collect_list((F.col("list") % similarity.coordinates).cast("int")).alias(
            "prefix"
        )
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    node_keys = broadcast_if_small(nodes.select("key", "node"), _BROADCAST_KEYS)
    texts = docs.select(document_key().alias("key"), F.col("text").cast("string"))
    return texts.join(node_keys, "key").select("node", "text").dropDuplicates(["node"])


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(hint_shuffle_join(roots), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _block_count(block_size: int, condition: str = "true") -> Column:
    weight = F.greatest(F.lit(1 / block_size), F.col("n_shingles") / _BLOCK_SHINGLES)
    # Integer sums are order-independent, so a recomputed task produces the same blocks.
    return F.ceil(
        F.sum(F.when(F.expr(condition), F.floor(weight * 2**20)).otherwise(0)) / 2**20
    )


def _with_block_count(members: DataFrame, block_size: int) -> DataFrame:
    counts = members.groupBy("leader").agg(_block_count(block_size).alias("blocks"))
    return join_aggregate(members, hint_shuffle_join(counts), ["leader"])


def _block_id(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count))


def _tile_rows(
    rows: DataFrame, tile_cols: Sequence[str], is_probe: bool, is_indexed: bool
) -> DataFrame:
    prefix = F.col("prefix") if is_probe else F.array().cast("array<int>")
    tile_key = F.array("leader", *tile_cols).alias("tile")
    return rows.select(
        tile_key,
        "node",
        "root",
        prefix.alias("prefix"),
        F.lit(is_indexed).alias("posted"),
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    members = members.withColumn("block", _block_id("blocks"))
    leaders = members.selectExpr(
        "leader", "block", "leader AS node", "leader AS root"
    ).distinct()
    non_leaders = members.where("node != leader")
    return _tile_rows(non_leaders, ["block"], True, True).union(
        _tile_rows(leaders, ["block"], False, True)
    )


def _with_largest_component(members: DataFrame) -> DataFrame:
    """Filter to neighbourhoods with multiple components and add the largest component's root as ``main``."""
    sizes = members.groupBy("leader", "root").count().groupBy("leader")
    largest = sizes.agg(
        F.max_by("root", F.struct("count", "root")).alias("main"),
        F.count("*").alias("roots"),
    )
    return join_aggregate(
        members, hint_shuffle_join(largest.where("roots > 1")), ["leader"]
    )


def _count_exclusive_shingles(
    members: DataFrame, texts: DataFrame, similarity: MinHashSimilarity, block_size: int
) -> DataFrame:
    """Return a per-node ``count`` of shingles that do not occur in any member of another component.

    Each node is diffed against the leader of its largest neighbourhood, so a near duplicate's cost scales
    with its edits rather than its length. Leader shingles are treated as shared by all components.
    """

    def build_postings(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_pylist()
        roots = block["root"].to_pylist()
        shingle_sets = [
            similarity.shingles(text).view(np.int64) for text in _get_tile_texts(block)
        ]
        leader_shingles = shingle_sets[nodes.index(block["tile"][0][0].as_py())]
        index = {shingle: {"shingle": shingle} for shingle in leader_shingles.tolist()}
        for node, root, shingles in zip(nodes, roots, shingle_sets):
            for shingle in np.setdiff1d(
                shingles, leader_shingles, assume_unique=True
            ).tolist():
                entry = index.setdefault(
                    shingle, {"shingle": shingle, "root": root, "nodes": []}
                )
                if entry.get("root") == root:
                    entry["nodes"].append(node)
                else:
                    index[shingle] = {"shingle": shingle}
        return pa.Table.from_pylist(list(index.values()), _SHINGLE_POSTINGS_SCHEMA)

    largest_neighbourhood = F.max_by(
        F.struct("leader", "prefix"), F.struct("blocks", "leader")
    ).alias("home")
    assignments = (
        members.groupBy("node", "root", "n_shingles")
        .agg(largest_neighbourhood)
        .select("*", "home.*")
    )
    tiles = _build_leader_tiles(_with_block_count(assignments, block_size))
    postings = materialize(
        _map_tiles(tiles, texts, build_postings, _SHINGLE_POSTINGS_SCHEMA),
        "shingle-holders",
    )
    is_exclusive = F.expr(
        "min(root) = max(root) AND count(root) = count(*) AS is_private"
    )
    exclusive_shingles = (
        postings.groupBy("shingle").agg(is_exclusive).where("is_private")
    )
    exclusive_postings = join_aggregate(
        postings, hint_shuffle_join(exclusive_shingles), ["shingle"]
    )
    return (
        exclusive_postings.select(F.explode("nodes").alias("node"))
        .groupBy("node")
        .count()
    )


def _filter_link_candidates(
    members: DataFrame, exclusive_counts: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Drop residual nodes that cannot reach the similarity threshold with a member of another component.

    The Jaccard upper bound assumes a match that contains all of the node's non-exclusive shingles, plus
    only as many others as needed to reach the size of the neighbourhood's smallest set.
    """
    min_sizes = members.groupBy("leader").agg(F.min("n_shingles").alias("smallest"))
    residuals = join_aggregate(
        members.where("root != main"), hint_shuffle_join(min_sizes), ["leader"]
    )
    residuals = residuals.join(hint_shuffle_join(exclusive_counts), "node", "left")
    max_overlap = F.expr("n_shingles - coalesce(count, 0)")
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_overlap, F.lit(0)
    )
    candidates = residuals.where(100 * max_overlap >= similarity.percent * min_union)
    return members.where("root = main").union(candidates.select(members.columns))


def _build_residual_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Pair each residual block with itself, later residual blocks and the largest component's blocks."""
    counts = members.groupBy("leader").agg(
        _block_count(block_size, "root != main").alias("loose"),
        _block_count(block_size, "root = main").alias("settled"),
    )
    members = join_aggregate(
        members, hint_shuffle_join(counts.where("loose > 0")), ["leader"]
    )
    block = F.when(
        F.expr("root = main"), F.col("loose") + _block_id("settled")
    ).otherwise(_block_id("loose"))
    members = materialize(members.withColumn("block", block), "stragglers")

    index_side = members.where("block > 0")
    index_side = index_side.selectExpr(
        "*", "explode(sequence(0, least(block, loose) - 1)) AS other"
    )
    probe_side = members.where("block < least(loose, loose + settled - 1)")
    probe_side = probe_side.selectExpr(
        "*", "explode(sequence(block + 1, loose + settled - 1)) AS other"
    )
    return (
        _tile_rows(members.where("block < loose"), ["block", "block"], True, True)
        .union(_tile_rows(probe_side, ["block", "other"], True, False))
        .union(_tile_rows(index_side, ["other", "block"], False, True))
    )


def _search(
    tile_rows: DataFrame, texts: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return the edges between components found within each tile (one block or a pair of blocks)."""

    def search_tile(tile: pa.Table) -> pa.Table:
        is_probe = [bool(prefix) for prefix in tile["prefix"].to_pylist()]
        tile = tile.append_column("probes", [is_probe])
        tile = tile.sort_by([("probes", "ascending"), ("node", "ascending")])
        roles = (tile["prefix"].to_pylist(), tile["posted"].to_pylist())
        edges = similarity.links(_get_tile_texts(tile), tile["root"].to_numpy(), *roles)
        return pa.Table.from_pylist(
            [{"node": node, "root": root} for node, root in edges], _EDGES_SCHEMA
        )

    return _map_tiles(tile_rows, texts, search_tile, _EDGES_SCHEMA)


def _map_tiles(
    rows: DataFrame, texts: DataFrame, func: Callable, schema: pa.Schema
) -> DataFrame:
    tiles = repartition_for_compute(
        rows.join(hint_shuffle_join(texts), "node"), ["tile"]
    ).groupBy("tile")
    return tiles.applyInArrow(func, from_arrow_schema(schema))


def _get_tile_texts(tile: pa.Table) -> list[str]:
    return list(chain.from_iterable(iter_text_batches(tile["text"].combine_chunks())))
