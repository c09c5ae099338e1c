"""Pack documents into training sequences using cutting-stock patterns.

Each document is split into full-length chunks and a remainder (the tail). The histogram of tail
lengths is passed to :mod:`skyledger.llm.cutting_stock`, whose patterns provide one slot per tail.
Tails are ranked within each length, and the n-th tail is assigned the n-th slot of that length.
Only the histogram is collected to the driver. Placement is computed without the token data, and
full chunks are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    rpad,
    struct,
    substr,
    when,
)

from skyledger.llm.cutting_stock import Pattern, plan_patterns
from skyledger.llm.frames import int_array_literal, materialize, uniform, with_rank
from skyledger.llm.tokens import (
    ID_TYPE,
    get_default_tokenizer_path,
    make_encoder,
    load_vocabulary,
)
from skyledger.operators.skew import broadcast_if_small

# Tail lengths are rounded up to bucket sizes to keep the linear program small at any capacity.
# Rounding adds less than 1/_STEPS_PER_SEQUENCE of a sequence and 1/_STEPS_PER_LENGTH of the tail.
_STEPS_PER_SEQUENCE = 256
_STEPS_PER_LENGTH = 32

_ID_BYTES = ID_TYPE.itemsize
_BATCH_TOKENS = 1_000_000


def pack_documents(
    documents: DataFrame,
    *,
    capacity: int = 1024,
    tokenizer: str | None = None,
    end_id: int = 0,
    max_padding: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split documents into chunks and pack them into sequences of at most ``capacity`` tokens.

    Each text is encoded with the ``tokenizer`` file, terminated with ``end_id`` and split at
    multiples of ``capacity``. Tails stay intact unless the best plan would pad more than the
    fraction ``max_padding`` of a sequence. In that case the affected tails are concatenated and
    split again at sequence boundaries.

    Returns one row per chunk: ``doc_id``, ``start`` within the document, ``length``, ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.
    Sequences have no gaps and are numbered from 0: packed tails first, then single full chunks in
    input order.

    Null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null id are all
    packed. Tails of the same size are ranked by a hash of id and content. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = documents.select(
        col(id_column).alias("doc_id"), col(text_column).cast("binary").alias("text")
    )
    chunked = _tokenize_and_chunk(
        texts, tokenizer or get_default_tokenizer_path(), end_id, capacity
    ).withColumns(
        {"row": monotonically_increasing_id(), "draw": uniform("doc_id", "tail")}
    )
    chunked = materialize(chunked, "tokens", compression="zstd")
    tails, num_tail_sequences = _pack_tails(chunked, capacity, max_padding)
    chunks = tails.unionByName(
        _assign_full_chunks(chunked, capacity, num_tail_sequences)
    )
    return chunks.select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids`` and per-chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * _ID_BYTES, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_chunk(
    texts: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into ``full`` chunks and a ``tail``.

    ``task`` is the partition id, and ``full_before`` counts the partition's preceding full chunks.
    """
    vocabulary = texts.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer))
    chunk_bytes = capacity * _ID_BYTES
    columns = {
        "doc_tokens": pa.int64(),
        "full": pa.list_(pa.binary()),
        "tail": pa.binary(),
        "task": pa.int32(),
        "full_before": pa.int64(),
    }

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encoder(*vocabulary.value)
        end_bytes = np.array([end_id], ID_TYPE).tobytes()
        partition_id = TaskContext.get().partitionId()
        full_chunk_count = 0
        for batch in batches:
            rows, buffered_tokens = [], 0
            for rows_read, text in enumerate(batch["text"], start=1):
                ids = (
                    encode((text.as_py() or b"").decode(errors="replace")).tobytes()
                    + end_bytes
                )
                *full_chunks, tail = (
                    ids[i : i + chunk_bytes]
                    for i in range(0, len(ids) + 1, chunk_bytes)
                )
                rows.append(
                    (
                        len(ids) // _ID_BYTES,
                        full_chunks,
                        tail,
                        partition_id,
                        full_chunk_count,
                    )
                )
                full_chunk_count += len(full_chunks)
                buffered_tokens += len(ids) // _ID_BYTES
                if buffered_tokens >= _BATCH_TOKENS or rows_read == len(batch):
                    out = pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(columns))
                    )
                    yield out.add_column(
                        0, "doc_id", batch["doc_id"][rows_read - len(rows) : rows_read]
                    )
                    rows, buffered_tokens = [], 0

    return texts.mapInArrow(
        chunk_partition,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, doc_tokens long, "
        "full array<binary>, tail binary, task int, full_before long",
    )


def _assign_full_chunks(
    chunked: DataFrame, capacity: int, first_sequence_id: int
) -> DataFrame:
    """Assign each full chunk its own sequence, using per-task counts to avoid shuffling chunks."""
    chunk_count = F.sum(expr(f"doc_tokens div {capacity:d}"))
    counts_by_task = dict(chunked.groupBy("task").agg(chunk_count).collect())
    ordered_counts = (
        counts_by_task.get(task, 0) for task in range(max(counts_by_task, default=0))
    )
    task_offset = get(
        int_array_literal(accumulate(ordered_counts, initial=first_sequence_id)), "task"
    )
    return chunked.select("*", posexplode("full").alias("number", "ids")).select(
        "doc_id",
        "doc_tokens",
        "ids",
        (col("number").cast("long") * capacity).alias("start"),
        lit(capacity).cast("long").alias("length"),
        (task_offset + col("full_before") + col("number")).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )


def _pack_tails(
    chunked: DataFrame, capacity: int, max_padding: float
) -> tuple[DataFrame, int]:
    """Assign tails to sequences and return the resulting chunks and the sequence count."""
    length = col("length")
    rank = col("rank")
    run = col("run")
    size = get(
        int_array_literal(_reserved_size(n, capacity) for n in range(capacity)),
        length.cast("int"),
    )
    tails = (
        chunked.select("row", "draw", (col("doc_tokens") % capacity).alias("length"))
        .filter(length > 0)
        .withColumn("group", size.cast("int"))
    )
    histogram = dict(tails.groupBy("group").count().collect())
    demand = [histogram.get(size, 0) for size in range(capacity + 1)]
    placement_table, num_sequences = _build_placement_table(
        plan_patterns(np.array(demand)), capacity, max_padding
    )

    global_offset = (
        run["first_spot"]
        + floor((rank - run["first_rank"]) / run["together"]) * run["stride"]
    )
    free_space = capacity - col("spot") % capacity
    tail_offset = col("skipped")
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        "spot", desc("group"), rank
    )
    placements = (
        with_rank(tails.withColumn("size", lit(1)), demand, "row")
        .join(broadcast(chunked.sparkSession.createDataFrame(placement_table)), "group")
        .withColumn(
            "run", element_at(F.filter("runs", lambda r: r["first_rank"] <= rank), -1)
        )
        .withColumn("spot", global_offset)
        .withColumn("skipped", explode(array(lit(0), free_space)))
        .filter(tail_offset < length)
        .withColumn(
            "length",
            when(tail_offset == 0, least(length, free_space)).otherwise(
                length - free_space
            ),
        )
        .withColumn("sequence_id", expr(f"(spot + skipped) div {capacity:d}"))
        .withColumn("offset", F.sum(length).over(sequence_window) - length)
        .select("row", "skipped", "length", "sequence_id", "offset")
    )
    chunks = chunked.join(broadcast_if_small(placements), "row").select(
        "doc_id",
        "doc_tokens",
        substr("tail", tail_offset * _ID_BYTES + 1, length * _ID_BYTES).alias("ids"),
        (col("doc_tokens") - col("doc_tokens") % capacity + tail_offset).alias("start"),
        "length",
        "sequence_id",
        "offset",
    )
    return chunks, num_sequences


def _reserved_size(length: int, capacity: int) -> int:
    """Round a tail length up to its bucket size, the number of tokens reserved for it."""
    max_step = max(
        min(length // _STEPS_PER_LENGTH, -(-capacity // _STEPS_PER_SEQUENCE)), 1
    )
    step = 1 << max_step.bit_length() - 1
    return min(-(-length // step) * step, capacity)


def _build_placement_table(
    plan: Counter[Pattern], capacity: int, max_padding: float
) -> tuple[pa.Table, int]:
    """Return a lookup table of slot ``runs`` per tail size, and the number of sequences needed.

    Offsets are global token positions across all concatenated sequences. A run starts at offset
    ``first_spot`` and advances by ``stride`` after every ``together`` ranks. Tails in a pattern use
    the start offset of their sequence. If the pattern exceeds ``max_padding``, its tails are laid
    out contiguously instead, each at its own offset.
    """

    def exceeds_max_padding(pattern: Pattern) -> bool:
        return sum(pattern) < (1 - max_padding) * capacity

    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    slot_counts: Counter[int] = Counter()
    global_offset = 0
    for pattern in sorted(plan, key=exceeds_max_padding):
        for size, copies in Counter(pattern).items():
            ranks_per_offset, stride = (
                (1, size) if exceeds_max_padding(pattern) else (copies, capacity)
            )
            runs.setdefault(size, []).append(
                (slot_counts[size], global_offset, ranks_per_offset, stride)
            )
            slot_counts[size] += plan[pattern] * copies
            if exceeds_max_padding(pattern):
                global_offset += plan[pattern] * copies * size
        if not exceeds_max_padding(pattern):
            global_offset += plan[pattern] * capacity
    run_type = pa.struct(
        dict.fromkeys(["first_rank", "first_spot", "together", "stride"], pa.int64())
    )
    columns = {
        "group": pa.array(runs, pa.int32()),
        "runs": pa.array(runs.values(), pa.list_(run_type)),
    }
    return pa.table(columns), -(-global_offset // capacity)
