"""Weighted source mixing using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. Block j (zero-based) of a source with weight w is
released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned to the
released block with the earliest deadline. After any t slots, each source's block count differs
from w * t by less than one.

Weights are never rounded. :mod:`skyledger.llm.pfair` computes the schedule on Spark for one period
or up to the last deadline, whichever comes first. Documents are assigned to blocks by rank.
"""

import enum
import math
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
)

from skyledger.llm import pfair
from skyledger.llm.frames import (
    int_array_literal,
    rows_per_slice,
    uniform,
    unwrap_rows,
    with_rank,
    with_sliced_rank,
    wrap_rows,
)
from skyledger.operators.skew import broadcast_if_small
from skyledger.sources.scratch import checkpoint

SCHEDULE_COLUMNS = (
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
)


class Sources(enum.Enum):
    """Use ``Sources.OTHERS`` as a weights key to pool all unlisted sources into one group."""

    OTHERS = "others"


Weights = Mapping[str | None | Sources, float] | DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    block_size: int = 8,
    size_column: str | None = None,
    slots: int | None = None,
    epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Assign each document a position in the mix and flag whether it is ``selected``.

    Adds the source's ``weight``, the ``block`` of ``block_size`` documents, that block's
    ``release``, ``deadline`` and ``slot``, and the sort key ``position``. The mix is ``slots``
    blocks long; by default it ends where the first source would be exhausted. A small source may be
    read up to ``epochs`` times, which adds rows with a later ``epoch``. If it is still exhausted,
    its remaining slots stay empty.

    ``weights`` is a mapping, or a DataFrame with one row per ``source`` and its ``weight``. Any
    number of sources is supported, since only the distinct weights are collected to the driver.

    With a ``size_column``, such as a token count, blocks and weights are measured in that unit
    instead of documents. A document then belongs to the block it starts in and has a minimum size
    of 1.

    No documents are dropped: surplus documents get a slot past the end, and those from unweighted
    sources get a null slot. A null source matches the key ``None``. Text content is not inspected.
    Duplicate rows and rows with null ids each get a position; rows with equal ids are consecutive,
    in arbitrary order. Empty input produces empty output. Surplus blocks also get exact slots, so a
    source with a billionth of the total weight requires a schedule of a billion slots.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be at least 1")
    tiers, members_df = _build_tiers(
        _build_weight_table(documents.sparkSession, weights), seed
    )
    wrapped_df = wrap_rows(
        documents,
        group=_source_join_key(col(source_column)),
        draw=uniform(id_column, seed=seed),
        size=_document_size(size_column),
    )
    if isinstance(weights, Mapping) and Sources.OTHERS in weights:
        listed_sources_df = _build_weight_table(documents.sparkSession, weights).select(
            col("group").alias("named")
        )
        wrapped_df = wrapped_df.join(
            broadcast(listed_sources_df), col("group") == col("named"), "left"
        )
        wrapped_df = wrapped_df.withColumn(
            "group", coalesce("named", lit(Sources.OTHERS.value))
        )

    sources_df = checkpoint(
        wrapped_df.groupBy("group")
        .agg(F.count("*").alias("count"), F.sum("size").alias("total"))
        .join(members_df, "group", "full")
        .fillna(0, ["count", "total", "weight"])
    )
    num_blocks = expr(f"(total * {epochs:d} + {block_size - 1:d}) div {block_size:d}")
    tier_stats = (
        sources_df.groupBy("tier").agg(F.max(num_blocks), F.sum("count")).collect()
    )
    max_blocks = {tier: count for tier, count, _ in tier_stats if tier is not None}
    assign_slots = _make_slot_assigner(
        documents.sparkSession, tiers, [max_blocks[tier] for tier in sorted(max_blocks)]
    )
    if slots is None:
        slots = (
            assign_slots(sources_df.withColumn("block", num_blocks))
            .agg(F.min("slot"))
            .first()[0]
            or 0
        )

    num_slices = expr(
        f"count div {rows_per_slice(sum(count for *_, count in tier_stats)):d} + 1"
    )
    scheduled_df = (
        with_sliced_rank(
            wrapped_df.join(broadcast_if_small(sources_df), "group"), num_slices
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("rank", col("rank") + col("epoch") * col("total"))
        .withColumn("block", expr(f"rank div {block_size:d}"))
        .transform(assign_slots)
        .withColumn("position", col("slot") * block_size + col("rank") % block_size)
        .withColumn("selected", coalesce(col("slot") < slots, lit(False)))
        .filter(col("selected") | (col("epoch") == 0))
    )
    return unwrap_rows(scheduled_df, *SCHEDULE_COLUMNS, "selected")


def select_mixed_documents(
    documents: DataFrame,
    weights: Weights,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str | None = None,
    **options,
) -> DataFrame:
    """Return the documents selected by :func:`mix_sources`, unchanged and sorted by position."""
    columns = {
        "doc_id": col(id_column),
        "source": col(source_column),
        "size": _document_size(size_column),
    }
    mixed_df = mix_sources(
        wrap_rows(documents, **columns), weights, size_column="size", **options
    )
    return unwrap_rows(mixed_df.filter("selected").orderBy("position"))


def compute_tempered_weights(
    documents: DataFrame,
    *,
    exponent: float = 0.7,
    block_size: int = 8,
    size_column: str | None = None,
    source_column: str = "source",
) -> DataFrame:
    """Compute each ``source``'s ``weight`` as a target block count, downsampling large sources.

    Sources up to the mean source size are used in full, so a tiny source never ends the mix early.
    Larger sources contribute mean * (size / mean) ** ``exponent``.
    """
    by_source = documents.groupBy(col(source_column).cast("string").alias("source"))
    sizes_df = checkpoint(
        by_source.agg(F.sum(_document_size(size_column)).alias("size"))
    )
    total_size, num_sources = sizes_df.agg(F.sum("size"), F.count("*")).first()
    size = col("size")
    mean = total_size / num_sources if num_sources else 1
    target_size = least(size, mean * (size / mean) ** exponent)
    return sizes_df.select("source", ceil(target_size / block_size).alias("weight"))


def compute_schedule_length(weights_df: DataFrame) -> int:
    """Return the total slots needed for the block counts from :func:`compute_tempered_weights`."""
    return weights_df.agg(F.sum("weight")).first()[0] or 0


def to_integer_shares(weights: list[float]) -> list[int]:
    """Convert weights to slots per period: the smallest integers in the same proportions."""
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights):
        raise ValueError("weights must be finite and not negative")
    fractions = [_to_fraction(weight) for weight in weights]
    scale = math.lcm(*(fraction.denominator for fraction in fractions))
    shares = [int(fraction * scale) for fraction in fractions]
    divisor = math.gcd(*shares) or 1
    return [share // divisor for share in shares]


def _to_fraction(weight: float) -> Fraction:
    """Return a simple fraction that round-trips to the same float, such as 3/10 for 0.3."""
    if weight == int(weight):
        return Fraction(int(weight))
    weight, max_denominator = float(weight), 10
    while (
        float(fraction := Fraction(weight).limit_denominator(max_denominator)) != weight
    ):
        max_denominator *= 10
    return fraction


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert ``weights`` to a DataFrame with ``group`` and ``weight`` columns."""
    if isinstance(weights, DataFrame):
        return weights.select(_source_join_key(col("source")).alias("group"), "weight")
    rows = [
        (
            (name.value, None, float(weight))
            if name is Sources.OTHERS
            else (None, name, float(weight))
        )
        for name, weight in weights.items()
    ]
    df = spark.createDataFrame(rows, "pool string, source string, weight double")
    return df.select(
        coalesce("pool", _source_join_key(col("source"))).alias("group"), "weight"
    )


def _build_tiers(weights_df: DataFrame, seed: int) -> tuple[pfair.Tiers, DataFrame]:
    """Return tiers by descending weight, and each group's ``tier``, ``member`` and ``weight``."""
    weights_df = weights_df.filter(col("weight") != 0).toDF("name", "given")
    histogram = dict(
        sorted(weights_df.groupBy("given").count().collect(), reverse=True)
    )
    tiers = pfair.Tiers(to_integer_shares(list(histogram)), list(histogram.values()))
    tier_lookup_df = weights_df.sparkSession.createDataFrame(
        [
            (weight, tier, tiers.shares[tier] / tiers.period)
            for tier, weight in enumerate(histogram)
        ],
        f"given {weights_df.schema['given'].dataType.simpleString()}, group int, weight double",
    )
    members_df = weights_df.join(broadcast(tier_lookup_df), "given").withColumns(
        {"draw": uniform("name", seed=seed), "size": lit(1)}
    )
    ranked_df = with_rank(members_df, tiers.members, "name").select(
        "name", "group", "rank", "weight"
    )
    return tiers, ranked_df.toDF("group", "tier", "member", "weight")


def _make_slot_assigner(
    spark: SparkSession, tiers: pfair.Tiers, block_counts: list[int]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``release``, ``deadline`` and ``slot`` to each row.

    Rows are matched by ``tier``, ``member`` and ``block``. The schedule covers
    ``block_counts[tier]`` blocks for each member of a tier, plus the first block that any source
    cannot supply.
    """
    last_deadlines = [
        tiers.deadline(tier, count - 1) for tier, count in enumerate(block_counts)
    ]
    exhaustion_deadline = min(
        (tiers.deadline(tier, count) for tier, count in enumerate(block_counts)),
        default=0,
    )
    length = min(tiers.period, max([exhaustion_deadline, *last_deadlines]))
    turns_per_tier = [
        min(share, count + 1) for share, count in zip(tiers.shares, block_counts)
    ]
    schedule_df = broadcast_if_small(
        pfair.build_schedule(spark, tiers, length, turns_per_tier)
    )
    offset = expr("block div turns") * length

    def assign_slots(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("turns", get(int_array_literal(turns_per_tier), "tier"))
            .withColumn("turn", col("block") % col("turns"))
            .join(schedule_df, ["tier", "member", "turn"], "left")
            .withColumns(
                {name: col(name) + offset for name in ("release", "deadline", "slot")}
            )
        )

    return assign_slots


def _document_size(size_column: str | None) -> Column:
    return greatest(col(size_column).cast("long"), lit(1)) if size_column else lit(1)


def _source_join_key(source: Column) -> Column:
    """Build a join key that keeps source names distinct from null and ``Sources.OTHERS``."""
    return coalesce(concat(lit("="), source.cast("string")), lit("null"))
