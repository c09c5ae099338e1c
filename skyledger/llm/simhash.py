"""Near-duplicate detection with SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

A covering family for Hamming radius r has 2 ** (r + 1) - 1 bit masks, built so that any r bits are
all excluded from at least one mask. Two fingerprints within the radius therefore match under some
mask and share a bucket in that hash table, which guarantees there are no false negatives.

Fingerprints in a bucket differ only in the bits its mask excludes. An oversized bucket is split by
applying another covering family to those bits, which preserves the guarantee and roughly halves the
number of bits that can differ. All comparisons therefore run within buckets of bounded size.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    struct,
)

from skyledger.llm.frames import (
    int_array_literal,
    document_key,
    materialize,
    unwrap_rows,
    wrap_rows,
)
from skyledger.operators.components import connected_components
from skyledger.operators.skew import broadcast_if_small, prepare_skew_join_lookup
from skyledger.sources.scratch import checkpoint

HASH_SEED = 42

# The number of masks doubles with each bit of the radius.
MAX_RADIUS = 6
# A bucket with more distinct fingerprints than this is split.
MAX_BUCKET = 2_048

_ALL_BITS = (1 << 64) - 1
_SHINGLE_BATCH_SIZE = 60_000


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component is
    identified by its smallest document id. See :func:`fingerprint` for tokenization details.

    Returns one row per input row, including duplicates. Null, empty and blank texts have
    fingerprint 0 and are linked as usual. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored. Empty input produces an empty result.
    """
    members = _assign_components(
        documents, shingle_words, radius, id_column, text_column
    )
    component_ids = members.groupBy("component").agg(
        F.min("key.id").alias("component_id")
    )
    return members.join(prepare_skew_join_lookup(component_ids), "component").select(
        col("key.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the
    text. If several rows share that id and text, an arbitrary one is kept.
    """
    members = _assign_components(
        documents, shingle_words, radius, id_column, text_column
    )
    min_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
    representatives = members.groupBy("component").agg(
        min_key.alias("leader"), count("*").alias("size")
    )
    # Only track keys to drop, and retained keys that occur more than once.
    duplicate_keys = (
        members.join(
            prepare_skew_join_lookup(representatives.filter("size > 1")), "component"
        )
        .groupBy("key", (col("key") == col("leader")).alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
        .drop("count")
    )
    duplicate_keys = checkpoint(duplicate_keys)
    keyed_df = wrap_rows(documents, key=document_key(col(id_column), col(text_column)))
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "left_anti"
    )
    retained_keys = duplicate_keys.filter("stays").select("key")
    if not retained_keys.isEmpty():
        duplicates_df = keyed_df.join(
            broadcast_if_small(retained_keys), "key", "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            duplicates_df.dropDuplicates(["key"])
        )
    return unwrap_rows(deduplicated_df)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Compute the SimHash of an entire UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    ``shingle_words`` words (or all words, if there are fewer) is joined with spaces and hashed with
    XXH64. An output bit is set if it is set in more than half of the hashes.
    """
    words = (text or b"").lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def to_hex(fingerprints: Column) -> Column:
    """Format each fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprints), 16, "0"))


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build masks extending ``fixed_mask`` so that any ``radius`` other bits are excluded by one.

    Each free bit is assigned a non-zero binary vector of length radius + 1. The mask for a non-zero
    vector v includes the bits whose dot product with v is odd. Any ``radius`` vectors lie in a
    hyperplane, so some v has an even dot product with all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    bit_labels = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return [
        fixed_mask
        | sum(1 << bit for bit, label in bit_labels if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connectivity as linking all pairs within ``radius``.

    Each bucket emits a spanning forest rather than all pairs, so it has fewer edges than members.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {MAX_RADIUS}")
    bucket_keys = ["mask", "masked"]
    entries, masks = fingerprints.select(
        "fingerprint", lit(0).alias("parent")
    ).distinct(), [0]
    bucket_dfs = []
    while masks:
        entries = checkpoint(entries).select(
            "fingerprint", _refine_masks(masks, radius)
        )
        entries = entries.withColumn(
            "masked", col("fingerprint").bitwiseAND(col("mask"))
        )
        is_splittable = 64 - bit_count("mask") > radius
        bucket_sizes = entries.groupBy(*bucket_keys).count().filter("count > 1")
        candidate_buckets = bucket_sizes.select(
            *bucket_keys,
            ((col("count") > max_bucket_size) & is_splittable).alias("crowded"),
        )
        entries = checkpoint(
            entries.join(broadcast_if_small(candidate_buckets), bucket_keys)
        )
        members = collect_list("fingerprint").alias("members")
        bucket_dfs.append(
            entries.filter("NOT crowded")
            .groupBy(*bucket_keys)
            .agg(members)
            .select("members")
        )
        entries = entries.filter("crowded").select(
            "fingerprint", col("mask").alias("parent")
        )
        entries = entries.distinct()
        masks = [row.parent for row in entries.select("parent").distinct().collect()]

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                yield _build_spanning_edges(
                    batch["members"][start : start + 512], radius
                )

    return (
        reduce(DataFrame.union, bucket_dfs)
        .mapInArrow(generate_edges, "a long, b long")
        .distinct()
    )


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    radius: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component`` (one member's fingerprint)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    text = col(text_column)
    fingerprints = documents.select(
        document_key(col(id_column), text).alias("key"),
        compute_fingerprints(text.cast("binary")).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    components = connected_components(build_fingerprint_edges(fingerprints, radius))
    components = broadcast_if_small(components.withColumnRenamed("node", "fingerprint"))
    joined_df = fingerprints.join(components, "fingerprint", "left")
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))


def _refine_masks(parent_masks: list[int], radius: int) -> Column:
    """Explode into one signed ``mask`` per covering mask of the bits that ``parent`` excludes."""
    families = np.array(
        [build_covering_masks(radius, parent & _ALL_BITS) for parent in parent_masks],
        np.uint64,
    )
    family_size = families.shape[1]
    start = (
        array_position(int_array_literal(parent_masks), col("parent")) - 1
    ) * family_size + 1
    masks = int_array_literal(families.view(np.int64).ravel())
    return explode(F.slice(masks, start.cast("int"), family_size)).alias("mask")


def _build_spanning_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Link each fingerprint to the root of its connected component within the bucket."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(sizes.cumsum(), sizes)
    roots = np.arange(len(fingerprints))
    left = roots.copy()
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_end[left]]
        differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
            np.uint64
        )
        matched = left[np.bitwise_count(differing_bits) <= radius]
        roots = _union_sets(roots, matched, matched + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair in a union-find forest with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
