"""Convert raw files as they land."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.parsing import cut_measures, judged_lines
from skyledger.schema import READING_COLUMNS
from skyledger.sources.loads import (
    LOAD_ID_SCHEMA,
    LoadLog,
    with_loaded_at,
    collect_years,
)
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.store import Store
from skyledger.streaming.running import start


def start_conversion(
    lines: DataFrame,
    store: Store,
    quarantine: Quarantine,
    progress_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream valid lines to the store and invalid lines to the quarantine, exactly once.

    Each micro-batch is tracked as a load and resumed on retry. Unlike Spark's file sink, this needs
    no metadata log inside the store, so batch jobs and other readers can still use it.
    Each batch is read and validated once for both outputs.
    """
    load_log = LoadLog(store.spark, f"{progress_dir}/loads")

    def convert_batch(batch: DataFrame, batch_id: int) -> None:
        if load_log.is_finished(batch_id):
            return
        load = load_log.begin(batch_id)
        validated_lines = judged_lines(batch).persist()
        try:
            readings = cut_measures(validated_lines.filter("reason IS NULL")).select(
                *READING_COLUMNS
            )
            pending_readings = load.still_to_write(
                readings,
                lambda: store.read(LOAD_ID_SCHEMA, years=collect_years(readings)),
            )
            store.append(with_loaded_at(pending_readings), regroup=load.resumed)
            rejected = validated_lines.filter("reason IS NOT NULL").select(
                *batch.columns, "reason"
            )
            quarantine.append(
                load.still_to_write(rejected, lambda: quarantine.read(LOAD_ID_SCHEMA))
            )
        finally:
            validated_lines.unpersist()
        load_log.finish(load)

    return start(
        lines.writeStream.foreachBatch(convert_batch), f"{progress_dir}/stream", every
    )
