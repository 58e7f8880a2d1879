"""Exact top-k inner-product search with M-trees (Ciaccia, Patella and Zezula, 1997).

A root page partitions the vectors into regions (``metric_root``). Each region is hash-partitioned into
shards of bounded size, and each shard is bulk-loaded into a tree whose pages are the rows of an index
table. An extra coordinate gives all vectors in a shard the same norm, which reduces maximum inner-product
search to nearest-neighbour search, where the triangle inequality applies.

A query first searches one shard of its best-scoring region. Its k-th score there is a lower bound
(``floor``) for the final results, and is used to prune the regions and pages that cannot reach it.
Queries are cogrouped with each shard in blocks and run a best-first search, and the per-shard results are
merged into one ranking.

Pruning is most effective on clustered vectors. On uniformly distributed high-dimensional vectors nearly
every page is read, as with any exact metric index.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plugcast.cluster import materialize, repartition_for_compute
from plugcast.llm.metric_root import (
    BOUND_TOLERANCE,
    RootPage,
    as_matrix,
    assign_regions,
    sample_routing_vectors,
)

# Page 0 is the root. In leaf pages, ``targets`` are vector ids and ``copies`` count duplicate rows. In
# internal pages, ``targets`` are child pages, all of whose vectors lie within ``radii`` of the entry's vector.
_PAGES_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "page": pa.int64(),
        "is_leaf": pa.bool_(),
        "squared_length": pa.float64(),
        "vectors": pa.list_(pa.list_(pa.int64())),
        "targets": pa.list_(pa.int64()),
        "copies": pa.list_(pa.int64()),
        "radii": pa.list_(pa.float64()),
        "parent_distances": pa.list_(pa.float64()),
    }
)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

_MAX_SCORE = 2**63 - 1
_FANOUT = 16


class MetricTreeIndex(NamedTuple):
    """The ``root`` page, the number of ``shards`` per region, and the table of all shards' ``pages``.

    A shard's region is its id modulo the number of regions.
    """

    root: RootPage
    shards: np.ndarray
    pages: DataFrame


def quantize(embedding: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, clamped to int64, or null if any is null or not finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame,
    shard_size: int = 4096,
    page_size: int = 128,
    max_routers: int = 1024,
) -> MetricTreeIndex:
    """Build an M-tree index over rows of ``vec_id`` and ``vector`` (an integer array).

    The root's routing vectors are a sample of at most ``max_routers`` rows; the sample affects search
    performance but never the results. Oversized regions, such as many duplicates of one vector, are split
    by id. Rows with a null id, vector or component are dropped. Vectors with fewer dimensions than the
    others are zero-padded.
    """
    entries_df = _filter_valid_vectors(vectors)
    n_rows = entries_df.count()
    routers = sample_routing_vectors(
        entries_df, n_rows, min(n_rows // shard_size, max_routers)
    )
    root, entries_df = assign_regions(
        entries_df.groupBy("vec_id", "vector").count(), routers
    )
    shards = np.ceil(root.sizes / shard_size).clip(min=1).astype(np.int64)
    entries_df = entries_df.withColumn("shard", _assign_shard(shards))

    def load_shard(entries: pa.Table) -> pa.Table:
        return bulk_load(entries.sort_by("vec_id"), page_size)

    pages_df = (
        repartition_for_compute(entries_df, ["shard"])
        .groupBy("shard")
        .applyInArrow(load_shard, from_arrow_schema(_PAGES_SCHEMA))
    )
    return MetricTreeIndex(root, shards, materialize(pages_df, "metric-tree"))


def top_k(
    index: MetricTreeIndex, queries: DataFrame, k: int, block_size: int = 1024
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    ``queries`` has the same schema and validation rules as the indexed rows. Rows with the query's own id
    are excluded, and ties are broken by the smaller id. Duplicate indexed rows are separate candidates,
    but duplicate queries are deduplicated; different queries with the same id share one ranking. Scores
    are clamped to the int64 range. An empty index returns no rows.
    """
    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("region", index.root.likeliest_region())
    )
    queries = materialize(
        queries.withColumn("first_shard", _assign_shard(index.shards)), "queries"
    )
    default_floor = F.lit(-_MAX_SCORE)
    visits = queries.withColumns(
        {"floor": default_floor, "shards": F.array("first_shard")}
    )
    first_hits_df = materialize(_search(index, visits, k, block_size), "first-hits")

    floors_df = (
        _rank_hits(first_hits_df)
        .where(F.col("rank") == k)
        .selectExpr("query_id AS vec_id", "score AS floor")
    )
    queries = queries.join(floors_df, "vec_id", "left").withColumn(
        "floor", F.coalesce("floor", default_floor)
    )
    queries = materialize(
        queries.withColumn("regions", index.root.open_regions()), "routes"
    )
    visits = queries.withColumn("region", F.explode("regions"))
    visits = visits.withColumn(
        "shards", F.array_remove(_region_shards(index.shards), F.col("first_shard"))
    )
    # Spark pushes down the rank filter, so each task shuffles only its top k hits per query.
    return _rank_hits(first_hits_df.union(_search(index, visits, k, block_size))).where(
        F.col("rank") <= k
    )


def _search(
    index: MetricTreeIndex, visits: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return each query's top hits in each of its ``shards`` of one ``region``, pruning by ``floor``.

    A shard is replicated once per block of queries, and is not shuffled at all if its region has no queries.
    """
    n_blocks = np.zeros_like(index.shards)
    for region, n_searches in (
        visits.groupBy("region").agg(F.sum(F.size("shards"))).collect()
    ):
        n_blocks[region] = math.ceil(n_searches / index.shards[region] / block_size)
    block_count = F.lit(n_blocks)[(F.col("shard") % len(n_blocks)).cast("int")]
    pages_df = index.pages.where(block_count > 0).withColumn(
        "block", F.explode(F.sequence(F.lit(0), block_count - 1))
    )
    queries_df = visits.select(
        "vec_id", "vector", "floor", F.explode("shards").alias("shard")
    )
    queries_df = queries_df.withColumn(
        "block", F.pmod(F.xxhash64(F.lit("block"), "vec_id", "vector"), block_count)
    )

    def search_shard(shard_pages: pa.Table, query_block: pa.Table) -> pa.Table:
        if not shard_pages.num_rows or not query_block.num_rows:
            return _HITS_SCHEMA.empty_table()
        tree = MetricTree(shard_pages)
        hits = [
            {"query_id": query["vec_id"], "vec_id": vec_id, "score": score}
            for query in query_block.to_pylist()
            for vec_id, score in tree.search(
                query["vector"], k, query["vec_id"], query["floor"]
            )
        ]
        return pa.Table.from_pylist(hits, _HITS_SCHEMA)

    grouped_pages, grouped_queries = (
        repartition_for_compute(df, ["shard", "block"]).groupBy("shard", "block")
        for df in (pages_df, queries_df)
    )
    return grouped_pages.cogroup(grouped_queries).applyInArrow(
        search_shard, from_arrow_schema(_HITS_SCHEMA)
    )


def _rank_hits(hits_df: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score")


def _assign_shard(shards: np.ndarray) -> Column:
    """Hash each row to one of the shards of its ``region``."""
    region = F.col("region")
    return region + len(shards) * F.pmod(
        F.xxhash64("vec_id", "vector"), F.lit(shards)[region]
    )


def _region_shards(shards: np.ndarray) -> Column:
    region = F.col("region")
    return F.sequence(
        region, len(shards) * F.lit(shards)[region] - 1, F.lit(len(shards))
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return rows.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def bulk_load(entries: pa.Table, page_size: int) -> pa.Table:
    """Build one shard's pages: sample routing vectors, assign each entry to the nearest one, and recurse."""
    vectors = as_matrix(entries["vector"])
    ids = entries["vec_id"].to_numpy()
    row_counts = entries["count"].to_numpy()
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    shard_fields = {
        "shard": entries["shard"][0].as_py(),
        "squared_length": squared_norms.max(),
    }
    rng, pages = np.random.default_rng(0), []

    def build_subtree(members: np.ndarray, parent_distances: np.ndarray) -> int:
        page = shard_fields | {"page": len(pages), "is_leaf": len(members) <= page_size}
        pages.append(page)
        if page["is_leaf"]:
            entry_indices = np.arange(len(members))
            page |= {
                "targets": ids[members],
                "copies": row_counts[members],
                "radii": np.zeros(len(members)),
            }
        else:
            routers = rng.choice(
                len(members), min(_FANOUT, math.ceil(len(members) / page_size)), False
            )
            member_points = points[members]
            distances = np.stack(
                [
                    np.linalg.norm(member_points - router, axis=1)
                    for router in member_points[routers]
                ]
            )
            assignments = distances.argmin(axis=0)
            # Duplicate vectors all map to one router and would recurse forever, so fall back to round-robin.
            # The bounds hold for any assignment.
            if np.bincount(assignments).max() > 0.9 * len(members):
                assignments = np.arange(len(members)) % len(routers)
            children = [
                (members[assignments == i], distances[i, assignments == i])
                for i in np.unique(assignments)
            ]
            entry_indices = routers[np.unique(assignments)]
            radii = [router_distances.max() for _, router_distances in children]
            page |= {
                "targets": [build_subtree(*child) for child in children],
                "copies": [],
                "radii": radii,
            }
        page |= {
            "vectors": list(vectors[members[entry_indices]]),
            "parent_distances": parent_distances[entry_indices],
        }
        return page["page"]

    build_subtree(np.arange(len(ids)), np.zeros(len(ids)))
    return pa.Table.from_pylist(pages, _PAGES_SCHEMA)


class _Page(NamedTuple):
    is_leaf: bool
    vectors: np.ndarray
    targets: np.ndarray
    copies: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class MetricTree:
    """In-memory M-tree for one shard. ``comparisons`` counts the inner products computed by all searches."""

    def __init__(self, pages: pa.Table):
        self.squared_length = pages["squared_length"][0].as_py()
        self.pages, self.comparisons = {}, 0
        for row in pages.to_struct_array():
            arrays = (row[name].values.to_numpy() for name in _Page._fields[2:])
            page = _Page(
                row["is_leaf"].as_py(), as_matrix(row["vectors"].values), *arrays
            )
            self.pages[row["page"].as_py()] = page

    def search(
        self,
        vector: list[int],
        k: int,
        exclude_id: int | None = None,
        floor: int = -_MAX_SCORE,
    ) -> list[tuple[int, int]]:
        """Return the ids and scores of the top ``k`` entries. Entries scoring below ``floor`` may be omitted.

        Pages are visited best-first, in ascending order of their distance lower bound.
        """
        n_dims = self.pages[0].vectors.shape[1]
        query = np.array((vector + [0] * n_dims)[:n_dims], np.int64)
        squared_norm_sum = self.squared_length + np.square(query, dtype=float).sum()
        if squared_norm_sum > _MAX_SCORE:
            # Use Python integers to avoid int64 overflow.
            query = query.astype(object)
        tolerance = BOUND_TOLERANCE * (1 + math.sqrt(2 * squared_norm_sum))

        def score_to_radius(score: int) -> float:
            return (
                math.sqrt(max(squared_norm_sum - 2 * score, 0)) + tolerance
                if score > -_MAX_SCORE
                else math.inf
            )

        top_hits = []
        search_radius = score_to_radius(floor)
        page_queue = [(0.0, 0.0, 0)]
        while page_queue and page_queue[0][0] <= search_radius:
            _, router_distance, page_id = heapq.heappop(page_queue)
            page = self.pages[page_id]
            # Prune entries by the triangle inequality on the routing vector, without reading their vectors.
            (candidates,) = (
                np.abs(page.parent_distances - router_distance) - page.radii
                <= search_radius
            ).nonzero()
            scores = page.vectors.take(candidates, axis=0) @ query
            distances = np.sqrt(np.abs(squared_norm_sum - 2 * scores.astype(float)))
            lower_bounds = distances - page.radii[candidates]
            self.comparisons += len(candidates)
            for i in (lower_bounds <= search_radius).nonzero()[0].tolist():
                target = int(page.targets[candidates[i]])
                if not page.is_leaf:
                    heapq.heappush(
                        page_queue, (max(lower_bounds[i], 0.0), distances[i], target)
                    )
                elif target != exclude_id:
                    hit = (max(min(int(scores[i]), _MAX_SCORE), -_MAX_SCORE), -target)
                    for _ in range(min(page.copies[candidates[i]], k)):
                        (heapq.heappush if len(top_hits) < k else heapq.heappushpop)(
                            top_hits, hit
                        )
            if len(top_hits) == k > 0:
                search_radius = min(search_radius, score_to_radius(top_hits[0][0]))
        return [
            (-negated_id, score) for score, negated_id in sorted(top_hits, reverse=True)
        ]
