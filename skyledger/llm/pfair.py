"""Compute the exact earliest-deadline-first (EDF) schedule of a source mix by slot range.

Sources with equal weights have identical scheduling windows, so they form a tier and are scheduled
round-robin. The scheduler state is then one count per tier, and integer weights that sum to n
produce fewer than sqrt(2n) tiers.

Ranges are combined following Dekel and Sahni (1983). Each range is first scheduled with only the
blocks released within it. This gives upper bounds on the counts: a block that gets no slot in that
pass cannot get one when earlier blocks also compete. The bounds are used to propagate counts between
ranges without iterating over slots. Each range is then scheduled from its starting counts.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Number of slots a task holds in memory at once. Does not affect the resulting schedule.
RANGE_SLOTS = 50_000

SCHEDULE_COLUMNS = ("tier", "member", "turn", "release", "deadline", "slot")


@dataclass(frozen=True)
class Tiers:
    """Sources grouped by weight.

    Tier i has ``members[i]`` sources, each with ``shares[i]`` slots per period. Deadline ties are
    broken by tier, then by member.
    """

    shares: list[int]
    members: list[int]

    @cached_property
    def period(self) -> int:
        return sum(share * members for share, members in zip(self.shares, self.members))

    def release(self, tier: int, turn: int) -> int:
        return turn * self.period // self.shares[tier]

    def deadline(self, tier: int, turn: int) -> int:
        return -(-(turn + 1) * self.period // self.shares[tier])

    def turns(
        self, start: int, end: int, counts: list[int]
    ) -> Iterator[tuple[int, ...]]:
        """Yield a range's ``SCHEDULE_COLUMNS`` rows, given per-tier counts of scheduled blocks."""
        pending = sorted(
            (self.release(tier, count // self.members[tier]), tier, count)
            for tier, count in enumerate(counts)
        )
        ready = []
        for slot in range(start, end):
            while pending and pending[0][0] <= slot:
                release, tier, count = heapq.heappop(pending)
                deadline = self.deadline(tier, count // self.members[tier])
                heapq.heappush(ready, (deadline, tier, count, release))
            if ready:
                deadline, tier, count, release = heapq.heappop(ready)
                turn, member = divmod(count, self.members[tier])
                yield tier, member, turn, release, deadline, slot
                next_release = self.release(tier, (count + 1) // self.members[tier])
                heapq.heappush(pending, (next_release, tier, count + 1))

    def limits(self, start: int, end: int) -> list[int]:
        """Return per-tier counts at ``end``, assuming there is no backlog at ``start``."""
        counts = [
            -(-start * s // self.period) * m for s, m in zip(self.shares, self.members)
        ]
        for tier, *_ in self.turns(start, end, counts.copy()):
            counts[tier] += 1
        return counts

    def carried(self, counts: list[int], end: int, limits: list[int]) -> list[int]:
        """Advance counts to ``end``: include all due blocks, then fill free slots in EDF order."""
        turns_due = [end * share // self.period for share in self.shares]
        counts = [
            max(count, n * m) for count, n, m in zip(counts, turns_due, self.members)
        ]
        free_slots = end - sum(counts)
        for tier in sorted(
            range(len(turns_due)), key=lambda tier: self.deadline(tier, turns_due[tier])
        ):
            early_blocks = min(free_slots, limits[tier] - counts[tier])
            counts[tier] += early_blocks
            free_slots -= early_blocks
        return counts


def build_schedule(
    spark: SparkSession, tiers: Tiers, length: int, wanted: list[int]
) -> DataFrame:
    """Return ``SCHEDULE_COLUMNS`` for the first ``length`` slots.

    Only the first ``wanted[i]`` turns of tier i are included.
    """
    step = RANGE_SLOTS
    num_partitions = max(
        min(-(-length // step), 4 * spark.sparkContext.defaultParallelism), 1
    )
    counts_type = pa.struct({"start": pa.int64(), "counts": pa.list_(pa.int64())})
    schedule_type = pa.struct(dict.fromkeys(SCHEDULE_COLUMNS, pa.int64()))

    def iter_ranges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, list[int] | None]]:
        for batch in batches:
            for index in range(len(batch)):
                (row,) = batch.slice(index, 1).to_pylist()
                yield row["start"], min(row["start"] + step, length), row.get("counts")

    def to_record_batch(rows: list[tuple], row_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    def compute_limits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, end, _ in iter_ranges(batches):
            yield to_record_batch([(start, tiers.limits(start, end))], counts_type)

    def propagate_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [0] * len(tiers.shares)
        for start, end, limits in iter_ranges(batches):
            yield to_record_batch([(start, counts)], counts_type)
            counts = tiers.carried(counts, end, limits)

    def schedule_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, end, counts in iter_ranges(batches):
            rows = tiers.turns(start, end, counts)
            yield to_record_batch(
                [row for row in rows if row[2] < wanted[row[0]]], schedule_type
            )

    return (
        spark.range(0, length, step, num_partitions)
        .toDF("start")
        .mapInArrow(compute_limits, "start long, counts array<long>")
        .repartition(1)
        .sortWithinPartitions("start")
        .mapInArrow(propagate_counts, "start long, counts array<long>")
        .repartition(num_partitions)
        .mapInArrow(
            schedule_ranges, ", ".join(f"{name} long" for name in SCHEDULE_COLUMNS)
        )
    )
