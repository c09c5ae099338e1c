"""Approximate nearest neighbour search using adaptive dimension sampling within probed IVF lists.

The queries that probe a list are hash-partitioned into blocks, and each block is paired with each
segment of that list to form a bounded scan task. Probes are counted first to choose the join
strategy: small query sets are broadcast to avoid shuffling the index, and large ones use a shuffle
join. Each query's nearest lists are searched first, and the resulting search radius is used to
prune candidates early in its remaining lists.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    percentile,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.dimension_scan import Vectors, scan
from skyledger.llm.frames import bounded_sample, int_array_literal
from skyledger.llm.vector_index import (
    Space,
    VectorIndex,
    as_matrix,
    read_segment,
    select_valid_vectors,
)
from skyledger.operators import skew
from skyledger.sources.scratch import checkpoint

log = logging.getLogger(__name__)

QUERIES_PER_BLOCK = 2_048

# Number of vector elements that count as one row towards the broadcast row limit.
_NUMBERS_PER_NARROW_ROW = 8

_MATCHES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "probe": pa.int32(),
    }
)


def search(
    index: VectorIndex,
    queries: DataFrame,
    *,
    k: int = 10,
    recall: float = 0.97,
    probes: int | None = None,
    pruning_margin: float = 2.1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision Euclidean distance between the original vectors, with ties
    broken by the smaller id. Rows with the query's own id are excluded. Each query searches
    ``probes`` lists (chosen by :func:`calibrate_probes` by default), or more if needed to return
    ``k`` rows when that many exist.

    Queries that fail the index's vector validation return no rows, as does an empty index or input.
    Queries are deduplicated by id, keeping the minimum vector. The ``probe`` column holds the
    zero-based position of the matched row's list in the query's probe order.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    dimensions = len(index.space.rotation)
    valid_queries = select_valid_vectors(queries, id_column, vector_column).where(
        size("vector") == dimensions
    )
    valid_queries = checkpoint(
        valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    probes = probes or calibrate_probes(index, valid_queries, k, recall)
    broadcast_space = queries.sparkSession.sparkContext.broadcast(vars(index.space))
    routed_queries = checkpoint(
        valid_queries.withColumn(
            "lists", _lists_to_probe(index, broadcast_space, probes, k)
        )
    )

    is_initial = col("probe") <= probes // 8
    initial_probes = (
        _explode_probes(routed_queries)
        .where(is_initial)
        .withColumn("radius", lit(math.inf))
    )
    initial_matches = checkpoint(
        _select_top_k(
            _scan_lists(index, broadcast_space, initial_probes, k, pruning_margin), k
        )
    )
    radii = initial_matches.where(col("rank") == k).selectExpr(
        "query_id AS id", "score AS radius"
    )
    remaining_probes = _explode_probes(
        routed_queries.join(radii, "id", "left").fillna(math.inf, "radius")
    ).where(~is_initial)
    return _select_top_k(
        _scan_lists(
            index, broadcast_space, remaining_probes, k, pruning_margin
        ).unionByName(initial_matches.drop("rank")),
        k,
    )


def calibrate_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 100,
) -> int:
    """Return the minimum number of lists to probe to reach ``recall`` on a sample of queries.

    Ground-truth neighbours for at most ``sample_size`` queries are computed by brute force,
    scanning all lists with approximate pruning disabled.
    """
    sample = bounded_sample(
        queries, "id", sample_size, queries.count(), seed=1
    ).toArrow()
    if not len(sample):
        return 1
    vectors = as_matrix(sample["vector"], len(index.space.rotation))
    query_block = Vectors(sample["id"].to_numpy(), vectors, index.space.blocks(vectors))
    probe_rank_by_list = np.argsort(index.space.nearest_lists(vectors), axis=1).astype(
        np.int32
    )

    def scan_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_single_rows(batches):
            radii = np.full(len(query_block.ids), math.inf)
            (query_indices, ids, scores), _ = scan(
                query_block, read_segment(segment), k, radii, math.inf
            )
            probe_ranks = probe_rank_by_list[query_indices, segment["list"][0].as_py()]
            yield pa.record_batch(
                [query_block.ids[query_indices], ids, scores, probe_ranks],
                schema=_MATCHES_SCHEMA,
            )

    ground_truth = _select_top_k(
        index.segments.mapInArrow(scan_segments, from_arrow_schema(_MATCHES_SCHEMA)), k
    )
    probe_stats = ground_truth.agg(percentile("probe", recall), F.count("*")).first()
    probes = math.ceil(probe_stats[0] or 0) + 1
    log.info(
        "%d lists hold %.0f%% of %d true neighbours",
        probes,
        100 * recall,
        probe_stats[1],
    )
    return probes


def _lists_to_probe(
    index: VectorIndex, broadcast_space: Broadcast, probes: int, k: int
) -> Column:
    """Select the ``probes`` nearest non-empty lists, adding more until they exceed ``k`` rows."""
    list_sizes = index.list_sizes
    dimensions = len(index.space.rotation)

    @arrow_udf("array<int>")
    def route_queries(column: pa.Array) -> pa.Array:
        vectors = as_matrix(column, dimensions)
        probe_lists = []
        for batch in np.array_split(vectors, len(vectors) // 1_024 + 1):
            for list_ids in Space(**broadcast_space.value).nearest_lists(batch):
                list_ids = list_ids[list_sizes[list_ids] > 0]
                min_probes = np.searchsorted(list_sizes[list_ids].cumsum(), k + 1) + 1
                probe_lists.append(list_ids[: max(probes, min_probes)].astype(np.int32))
        return pa.array(probe_lists, pa.list_(pa.int32()))

    return route_queries("vector")


def _explode_probes(routed_queries: DataFrame) -> DataFrame:
    return routed_queries.select("*", posexplode("lists").alias("probe", "list")).drop(
        "lists"
    )


def _scan_lists(
    index: VectorIndex,
    broadcast_space: Broadcast,
    query_probes: DataFrame,
    k: int,
    pruning_margin: float,
) -> DataFrame:
    """Return up to ``k`` matches per segment for each pair of query and probed ``list``."""
    dimensions = len(index.space.rotation)

    def scan_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in _iter_single_rows(batches):
            queries = pa.RecordBatch.from_struct_array(task["asking"][0].values)
            vectors = as_matrix(queries["vector"], dimensions)
            query_block = Vectors(
                queries["id"].to_numpy(),
                vectors,
                Space(**broadcast_space.value).blocks(vectors),
            )
            radii = queries["radius"].to_numpy()
            probe_ranks = queries["probe"].to_numpy()
            (query_indices, ids, scores), _ = scan(
                query_block, read_segment(task), k, radii, pruning_margin
            )
            yield pa.record_batch(
                [
                    query_block.ids[query_indices],
                    ids,
                    scores,
                    probe_ranks[query_indices],
                ],
                schema=_MATCHES_SCHEMA,
            )

    return _build_scan_tasks(index, query_probes).mapInArrow(
        scan_segments, from_arrow_schema(_MATCHES_SCHEMA)
    )


def _build_scan_tasks(index: VectorIndex, query_probes: DataFrame) -> DataFrame:
    """Join each segment with every query block (the ``asking`` column) that probes its list."""
    query_counts = dict(query_probes.groupBy("list").count().collect())
    num_blocks = int_array_literal(
        -(-query_counts.get(list_id, 0) // QUERIES_PER_BLOCK)
        for list_id in range(len(index.list_sizes))
    )
    num_blocks = get(num_blocks, "list")
    num_segments = get(int_array_literal(index.segment_counts), "list")
    queries_agg = collect_list(struct("id", "vector", "radius", "probe")).alias(
        "asking"
    )
    query_blocks = query_probes.groupBy(
        "list", pmod(xxhash64("id"), num_blocks).alias("block")
    ).agg(queries_agg)
    probed_segments = index.segments.where(col("list").isin(list(query_counts)))
    row_weight = len(index.space.rotation) // _NUMBERS_PER_NARROW_ROW + 1
    if sum(query_counts.values()) * row_weight <= skew.MAX_BROADCAST_ROWS:
        return probed_segments.join(broadcast(query_blocks), "list")
    query_blocks = query_blocks.withColumn(
        "segment", _explode_range(num_segments)
    ).hint("merge")
    probed_segments = probed_segments.withColumn("block", _explode_range(num_blocks))
    return probed_segments.join(query_blocks, ["list", "segment", "block"])


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked_df = matches.withColumn("rank", row_number().over(rank_window))
    return ranked_df.where(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score", "probe"
    )
