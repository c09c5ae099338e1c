"""Resumable conversion of an entire raw folder. Safe to interrupt at any point and rerun."""

import logging
from collections.abc import Iterator
from itertools import islice

from skyledger.operators.parsing import clean_readings
from skyledger.schema import READING_COLUMNS
from skyledger.sources.loads import (
    LOAD_ID_SCHEMA,
    Load,
    LoadLog,
    with_loaded_at,
    collect_years,
)
from skyledger.sources.raw_folder import MAX_FILES_BY_NAME, RawFolder, iter_file_batches
from skyledger.sources.store import Store

log = logging.getLogger(__name__)


class ResumableConversion:
    """Converts files in batches (loads), writing each valid line exactly once.

    A load's files are logged before its rows are written, and the load is marked as finished
    afterwards. Each run first resumes any unfinished loads, then processes files not yet assigned
    to a load. Files from finished loads are never reread.
    """

    def __init__(
        self,
        raw: RawFolder,
        store: Store,
        progress_dir: str,
        files_per_load: int = MAX_FILES_BY_NAME,
    ):
        self.raw = raw
        self.store = store
        self.loads = LoadLog(raw.spark, progress_dir)
        self.files_per_load = files_per_load

    def run(self, max_loads: int | None = None) -> int:
        """Process pending loads, up to ``max_loads`` if set, and return the number completed."""
        completed_count = 0
        for load in islice(self.open_loads(), max_loads):
            self.write(load)
            self.loads.finish(load)
            completed_count += 1
            log.info("finished load %d", load.entry.version)
        return completed_count

    def open_loads(self) -> Iterator[Load]:
        """Yield unfinished loads, then new ones, which are logged lazily as they are consumed."""
        yield from self.loads.unfinished()
        for files in iter_file_batches(
            self.loads.not_begun(self.raw.names()), self.files_per_load
        ):
            yield self.loads.begin(files=files)

    def write(self, load: Load) -> None:
        """Append the rows of a load that are not already in the store."""
        readings = clean_readings(self.raw.read_files(self.loads.files(load))).select(
            *READING_COLUMNS
        )
        pending_readings = load.still_to_write(
            readings,
            lambda: self.store.read(LOAD_ID_SCHEMA, years=collect_years(readings)),
        )
        self.store.append(with_loaded_at(pending_readings), regroup=load.resumed)
