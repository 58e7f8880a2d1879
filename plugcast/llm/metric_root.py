"""Root page of a distributed M-tree, the only page that is replicated to every task.

Each entry is a *region*: the vectors that share the same nearest routing vector. A region's covering
radius gives an upper bound on its scores, so a query is routed only to regions that could improve its
results. The number of regions is capped to bound the page size; the size of each region is unbounded.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.cluster import materialize

# Relative tolerance added to bounds so that floating-point rounding never prunes a tie.
BOUND_TOLERANCE = 1e-6

_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class RootPage:
    """The routing vector, covering radius, maximum vector norm and row count of each region."""

    routers: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    sizes: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each query and region."""
        queries, routers = _pad_to_same_width(queries, self.routers)
        query_norms = np.linalg.norm(queries, axis=1)[:, None]
        router_norms = np.linalg.norm(routers, axis=1)
        projections = queries @ routers.T / np.maximum(query_norms, 1)
        # With the query scaled to the region's maximum norm, the bound falls with its distance from the covering ball.
        distances = np.sqrt(
            np.abs(self.longest**2 + router_norms**2 - 2 * self.longest * projections)
        )
        ball_distances = np.maximum(distances - self.radii, 0)
        distance_bounds = self.longest - ball_distances**2 / np.maximum(
            2 * self.longest, 1
        )
        tolerance = BOUND_TOLERANCE * (self.longest + router_norms)
        return query_norms * (
            np.minimum(projections + self.radii, distance_bounds) + tolerance
        )

    def likeliest_region(self) -> Column:
        """Return the non-empty region whose routing vector scores highest against the ``vector`` column."""

        def find_best_region(queries: np.ndarray) -> pa.Array:
            queries, routers = _pad_to_same_width(queries, self.routers)
            return pa.array(
                np.where(self.sizes > 0, queries @ routers.T, -np.inf).argmax(axis=1),
                pa.int32(),
            )

        return _map_vectors(find_best_region, "int")

    def open_regions(self) -> Column:
        """Return the non-empty regions in which ``vector`` could score at least ``floor``."""

        def find_candidate_regions(
            queries: np.ndarray, min_scores: np.ndarray
        ) -> pa.Array:
            # Scores are clamped to the int64 range, so all scores below it tie.
            upper_bounds = np.maximum(self.ceilings(queries), -(2.0**63))
            is_candidate = (upper_bounds >= min_scores[:, None]) & (self.sizes > 0)
            return pa.array(
                [np.flatnonzero(row).astype(np.int32) for row in is_candidate],
                pa.list_(pa.int32()),
            )

        return _map_vectors(find_candidate_regions, "array<int>", "floor")


def assign_regions(df: DataFrame, routers: np.ndarray) -> tuple[RootPage, DataFrame]:
    """Return the root page for ``routers`` and the materialized rows with each ``vector``'s ``region``."""

    def find_nearest_router(vectors: np.ndarray) -> pa.Array:
        vectors, centres = _pad_to_same_width(vectors, routers)
        region = (
            (np.square(centres).sum(axis=1) - 2 * vectors @ centres.T)
            .argmin(axis=1)
            .astype(np.int32)
        )
        norms = (
            np.linalg.norm(offsets, axis=1)
            for offsets in (vectors - centres[region], vectors)
        )
        return pa.StructArray.from_arrays(
            [region, *norms], ["region", "distance", "length"]
        )

    assigned_df = df.withColumn(
        "place",
        _map_vectors(find_nearest_router, "region int, distance double, length double"),
    )
    assigned_df = materialize(assigned_df.select(*df.columns, "place.*"), "regions")
    region_stats = np.zeros((len(routers), 3))
    stats_df = assigned_df.groupBy("region").agg(
        F.max("distance"), F.max("length"), F.count("*")
    )
    for region, *stats in stats_df.collect():
        region_stats[region] = stats
    return RootPage(routers, *region_stats.T), assigned_df.drop("distance", "length")


def sample_routing_vectors(df: DataFrame, n_rows: int, sample_size: int) -> np.ndarray:
    """Return a hash-based sample of at most ``sample_size`` vectors, plus the origin.

    Outliers far from every sampled vector are assigned to the origin, which keeps the other radii small.
    """
    sample_key = F.pmod(
        F.xxhash64(F.lit("router"), "vec_id", "vector"), F.lit(max(n_rows, 1))
    )
    sampled_rows = (
        df.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "vector")
        .limit(sample_size)
        .select("vector")
        .collect()
    )
    vectors = sorted({(), *(tuple(row.vector) for row in sampled_rows)})
    return as_matrix(pa.array(vectors, pa.list_(pa.int64())))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert the vectors to a matrix with one row per vector, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix.astype(float), [(0, 0), (0, width - matrix.shape[1])])
        for matrix in matrices
    ]


def _map_vectors(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: str
) -> Column:
    """Apply ``func`` in batches to the ``vector`` column (as a matrix) and ``extra_cols``, using an Arrow UDF."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                vectors, *columns = batch.slice(start, _VECTOR_BATCH_SIZE).flatten()
                yield func(
                    as_matrix(vectors), *(column.to_numpy() for column in columns)
                )

    return F.arrow_udf(map_batches, return_type)(F.struct("vector", *extra_cols))
