"""An inverted file (IVF) index that stores randomly rotated vectors in column blocks."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    desc,
    exists,
    forall,
    get,
    pmod,
    size,
    xxhash64,
)

from skyledger.llm.dimension_scan import Vectors
from skyledger.llm.frames import bounded_sample, int_array_literal, materialize

# Size limits for the broadcast model and its training sample.
MAX_LISTS = 2_048
MAX_DIMENSIONS = 4_096
MAX_SAMPLE_NUMBERS = 8_000_000

_ROW_BATCH_SIZE = 1_024
_K_MEANS_ITERATIONS = 10


@dataclass(frozen=True)
class Space:
    """Index parameters shared by all tasks: list centroids, rotation matrix and block width."""

    centroids: np.ndarray
    rotation: np.ndarray
    block_width: int

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, sorted by ascending centroid distance."""
        return np.argsort(
            _relative_centroid_distances(vectors, self.centroids), axis=1, kind="stable"
        )

    def blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Centre and rotate the vectors, then split them into float32 column blocks."""
        rotated = (vectors - np.median(self.centroids, axis=0)) @ self.rotation
        starts = range(0, rotated.shape[1], self.block_width)
        return [
            rotated[:, start : start + self.block_width].astype(np.float32)
            for start in starts
        ]


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the ``segments`` DataFrame with vector and segment counts per list."""

    space: Space
    segments: DataFrame
    list_sizes: np.ndarray
    segment_counts: np.ndarray


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with an id and a null-free, finite, non-zero vector."""
    vector = col("vector")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    return vectors.filter(
        col("id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )


def build_index(
    df: DataFrame,
    *,
    sample_rows: int = 32_768,
    segment_rows: int = 4_096,
    block_width: int = 16,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Build an IVF index over the n valid rows, with about sqrt(n) inverted lists.

    Centroids are fitted with k-means on at most ``sample_rows`` vectors. Each list is
    hash-partitioned by id into segments of about ``segment_rows`` rows, so even a list of identical
    vectors is split. The segments are materialized in shared scratch storage.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros, contains a null
    or non-finite value, or differs from the most common length. Exact duplicates are indexed once,
    while different vectors with the same id are all indexed. Other columns are ignored. Empty input
    produces an empty index.
    """
    vectors = select_valid_vectors(df, id_column, vector_column)
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    dimensions, num_vectors = length_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} dimensions")
    vectors = vectors.filter(size("vector") == dimensions)

    sample_size = min(sample_rows, MAX_SAMPLE_NUMBERS // dimensions)
    sample_table = bounded_sample(
        vectors, "id", sample_size, num_vectors, seed
    ).toArrow()
    sample = as_matrix(sample_table["vector"], dimensions)
    num_lists = min(math.isqrt(num_vectors), len(sample), MAX_LISTS)
    centroids = (
        _fit_k_means(sample.astype(np.float64), num_lists)
        if num_lists
        else np.zeros((1, dimensions))
    )
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )
    space = Space(centroids, rotation, block_width)
    broadcast_space = df.sparkSession.sparkContext.broadcast(vars(space))

    @arrow_udf("int")
    def assign_list(column: pa.Array) -> pa.Array:
        list_ids = _find_nearest_centroids(
            as_matrix(column, dimensions), broadcast_space.value["centroids"]
        )
        return pa.array(list_ids, pa.int32())

    def build_segment(key: tuple, group: pa.Table) -> pa.Table:
        original_vectors = as_matrix(group["vector"], dimensions)
        blocks = [
            block.tobytes()
            for block in Space(**broadcast_space.value).blocks(original_vectors)
        ]
        return pa.table(
            {
                "list": [key[0]],
                "segment": [key[1]],
                "ids": [group["id"].to_numpy()],
                "originals": [original_vectors.ravel()],
                "blocks": [blocks],
            }
        )

    assigned_df = materialize(
        vectors.withColumn("list", assign_list("vector")), "vectors"
    )
    counts_by_list = dict(
        assigned_df.groupBy("list").agg(count_distinct("id")).collect()
    )
    list_sizes = np.array(
        [counts_by_list.get(list_id, 0) for list_id in range(len(centroids))]
    )
    segment_counts = -(-list_sizes // segment_rows)
    segment_id = pmod(xxhash64("id"), get(int_array_literal(segment_counts), "list"))
    schema = (
        "list int, segment long, ids array<long>, "
        f"originals {vectors.schema['vector'].dataType.simpleString()}, blocks array<binary>"
    )
    partitioned_df = assigned_df.withColumn("segment", segment_id).repartition(
        "list", "segment"
    )
    by_segment = partitioned_df.distinct().groupBy("list", "segment")
    segments = materialize(by_segment.applyInArrow(build_segment, schema), "index")
    return VectorIndex(space, segments, list_sizes, segment_counts)


def read_segment(segment: pa.Table | pa.RecordBatch) -> Vectors:
    """Deserialize the vectors stored in a single segment row of the index."""
    ids = segment["ids"][0].values.to_numpy()
    blocks = [
        np.frombuffer(block, np.float32) for block in segment["blocks"][0].as_py()
    ]
    original_vectors = segment["originals"][0].values.to_numpy().reshape(len(ids), -1)
    return Vectors(
        ids, original_vectors, [block.reshape(len(ids), -1) for block in blocks]
    )


def as_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow column of vectors to a matrix with one row per vector."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy().reshape(-1, dimensions)


def _relative_centroid_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Compute squared distances to the centroids, omitting each vector's constant squared norm."""
    return (centroids**2).sum(axis=1) - vectors @ (2 * centroids.T)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, len(vectors) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [
            _relative_centroid_distances(batch, centroids).argmin(axis=1)
            for batch in batches
        ]
    )


def _fit_k_means(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run a few iterations of Lloyd's algorithm. It need not converge: recall is calibrated later."""
    centroids = sample[:num_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _find_nearest_centroids(sample, centroids)
        sizes = np.bincount(assignments, minlength=num_clusters)
        sums = np.stack(
            [np.bincount(assignments, column, num_clusters) for column in sample.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
