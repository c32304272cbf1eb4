"""Semantic deduplication: cluster embeddings by cosine similarity and keep one per cluster.

Spherical k-means partitions n vectors into about sqrt(n) cells. Each vector is assigned to several
of its nearest cells (multi-probe), so pairs that straddle a cell boundary are still compared.
Cosine similarities are computed within each cell by blocked matrix multiplication.
"""

from collections.abc import Iterator
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    mode,
    size,
    struct,
    when,
    xxhash64,
)

from membermix.llm.arrays import to_list_array, flatten_lists, concat_ranges
from membermix.llm.corpus import hash_sample, deduplicate_by_id, checkpoint_to_storage
from membermix.llm.linking import all_links, with_class
from membermix.runtime import repartition_if_needed

# Centroids are broadcast, so cap them at this many values (32 MB). Past the cap, cells get larger.
MAX_CENTROID_VALUES = 1 << 23

# Number of vectors sampled to tune the probe count (cells per vector).
TUNING_SAMPLE_SIZE = 1000

# Cosine similarity is cheap, so a cell is split into blocks only above this many vectors.
BLOCK_VECTORS = 8192

_MAX_SCORES_PER_BATCH = 1 << 22


def cluster_by_cosine_similarity(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    iterations: int = 3,
) -> DataFrame:
    """Return one row per `vec_id`, with `n_links`, `component_id` and a `kept` flag.

    Two vectors are linked if they share a cell and the double-precision cosine similarity of their
    `embedding` is at least `threshold`. The probe count is tuned so that a pair at the threshold is
    found with probability `recall`; more similar pairs have higher recall. `component_id` is the
    smallest id in the connected component, and that vector is kept. Cells are fitted with
    `iterations` k-means iterations over all vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and
    vectors of different dimensions are never linked. Duplicate ids are reduced to their maximum
    embedding, and rows with a null id are dropped. Other columns are ignored, and empty input
    gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    vectors_by_id = deduplicate_by_id(vectors, "vec_id", "embedding").withColumnRenamed(
        "embedding", "payload"
    )
    digest = when(_is_finite_nonzero(col("payload")), _hash_vector(col("payload")))
    vectors_by_id = vectors_by_id.withColumn("digest", digest)
    distinct_vectors = (
        vectors_by_id.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("payload").alias("payload"),
        )
    )
    distinct_vectors = checkpoint_to_storage(
        distinct_vectors.withColumn("weight", size("payload"))
    )
    nodes = repartition_if_needed(distinct_vectors.drop("digest"))
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        fit_spherical_k_means(nodes, iterations)
    )
    n_probes = _tune_probe_count(nodes, centroids_bc.value, threshold, recall)

    @arrow_udf("array<long>")
    def nearest_cells(payload: pa.Array) -> pa.Array:
        return _matrix_to_list_array(
            _find_nearest_centroids(
                _to_unit_vectors(payload, centroids_bc.value),
                centroids_bc.value,
                n_probes,
            )
        )

    def is_similar(left: pa.Table, right: pa.Table, _: np.ndarray) -> np.ndarray:
        return (
            _pairwise_cosine_similarity(left["payload"], right["payload"]) >= threshold
        )

    nodes = checkpoint_to_storage(nodes.withColumn("groups", nearest_cells("payload")))
    links = all_links(nodes, is_similar, BLOCK_VECTORS)
    components = checkpoint_to_storage(
        with_class(distinct_vectors.select("node", "digest", "copies"), links)
    )
    component_id = coalesce("component", "vec_id")
    return vectors_by_id.join(components, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )


def fit_spherical_k_means(nodes: DataFrame, iterations: int) -> np.ndarray:
    """Fit unit-norm centroids to the vectors in `payload`, using their most common dimension."""
    n_vectors, width = nodes.agg(count("*"), mode("weight", deterministic=True)).first()
    if not n_vectors:
        return np.ones((1, 1), np.float32)
    n_cells = max(1, min(isqrt(n_vectors), MAX_CENTROID_VALUES // width))
    centroids = np.zeros((n_cells, width), np.float32)
    centroids = _to_unit_vectors(_sample_vectors(nodes, n_cells, seed=0), centroids)
    for _ in range(iterations):
        centroids = _update_centroids(nodes, centroids)
    return centroids


def _sample_vectors(nodes: DataFrame, sample_size: int, seed: int) -> pa.ChunkedArray:
    sampled = hash_sample(
        nodes.select("node", lit(seed).alias("seed")), sample_size, "node", "seed"
    )
    return sampled.join(nodes, "node").toArrow().sort_by("node")["payload"]


def _tune_probe_count(
    nodes: DataFrame, centroids: np.ndarray, threshold: float, recall: float
) -> int:
    """Return the smallest probe count reaching `recall` on synthetic pairs at `threshold`."""
    unit_vectors = _to_unit_vectors(
        _sample_vectors(nodes, TUNING_SAMPLE_SIZE, seed=1), centroids
    )
    noise = np.random.default_rng(0).normal(size=unit_vectors.shape)
    noise = _l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    rotated = threshold * unit_vectors + sqrt(1 - threshold**2) * noise
    for n_probes in range(min(2, len(centroids)), len(centroids)):
        cells = _find_nearest_centroids(unit_vectors, centroids, n_probes)
        rotated_cells = _find_nearest_centroids(rotated, centroids, n_probes)
        if (cells[:, :, None] == rotated_cells[:, None]).any(
            axis=(1, 2)
        ).mean() >= recall:
            return n_probes
    return len(centroids)


def _update_centroids(nodes: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Move each centroid to the normalized mean of its cell. Empty cells keep their centroid."""
    centroids_bc = nodes.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids_bc.value.shape)
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch["payload"], centroids_bc.value)
            np.add.at(
                sums,
                _find_nearest_centroids(unit_vectors, centroids_bc.value, 1)[:, 0],
                unit_vectors,
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": flat_indices, "total": sums.flat[flat_indices]})

    partial_sums = nodes.select("payload").mapInArrow(
        compute_partial_sums, "place long, total double"
    )
    totals = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    centroids_bc.unpersist()
    sums = np.zeros_like(centroids)
    sums.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.copy(), where=norms > 0)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _hash_vector(vector: Column) -> Column:
    return struct(xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high"))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows of `width` doubles, each scaled by a power of two to avoid overflow."""
    values, rows = flatten_lists(vectors)
    lengths = pc.list_value_length(vectors).to_numpy()
    columns = concat_ranges(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(vectors), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(
    vectors: pa.Array | pa.ChunkedArray, centroids: np.ndarray
) -> np.ndarray:
    return _l2_normalize(_to_scaled_matrix(vectors, centroids.shape[1]))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    k = min(k, len(centroids))
    blocks = np.array_split(
        unit_vectors, 1 + len(unit_vectors) * len(centroids) // _MAX_SCORES_PER_BATCH
    )
    top_k = (
        np.argpartition(block @ centroids.T, -k)[:, -k:].copy() for block in blocks
    )
    return np.concatenate(list(top_k))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _pairwise_cosine_similarity(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Return the left-by-right cosine similarity matrix, with zero where dimensions differ."""
    widths = [pc.list_value_length(side).to_numpy() for side in (left, right)]
    similarities = np.zeros((len(left), len(right)))
    for width in np.intersect1d(*widths):
        rows, columns = (np.flatnonzero(side_widths == width) for side_widths in widths)
        a = _to_scaled_matrix(left.take(rows), width)
        b = _to_scaled_matrix(right.take(columns), width)
        norm_products = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        similarities[np.ix_(rows, columns)] = a @ b.T / norm_products
    return similarities
