"""Convert requested raw files into the ORC store."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from skyledger.operators.deliveries import requested_files
from skyledger.operators.merging import readings_to_store
from skyledger.operators.parsing import clean_lines, rejected_lines
from skyledger.session import small_file_settings
from skyledger.sources.loads import with_loaded_at
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.raw_folder import MAX_FILES_BY_NAME, RawFolder, iter_file_batches
from skyledger.sources.scratch import checkpoint
from skyledger.sources.store import Layout, Store

log = logging.getLogger(__name__)

_MAX_LOGGED_NAMES = 5


@dataclass(frozen=True)
class ConversionReport:
    """File counts for a conversion, with DataFrames listing all absent and unreadable files.

    Empty files count as usable.
    """

    usable_files: int
    absent_files: int
    absent: DataFrame
    unreadable_files: int
    unreadable: DataFrame


def convert(
    spark: SparkSession,
    years: Iterable[int],
    stations: DataFrame | Iterable[str],
    raw_dir: str,
    store_dir: str,
    *,
    gzipped: bool = False,
    fail_on_short_line: bool = False,
    quarantine_dir: str | None = None,
    layout: Layout = Layout.BY_STATION,
    compression: str = "none",
    regroup: bool = True,
) -> ConversionReport:
    """Append the valid lines of ``<raw_dir>/<year>/<station>-<year>`` to the store.

    ``stations`` is a list of ids or a DataFrame with a ``station_id`` column. Missing files are
    reported and skipped; if no file is usable, nothing is written. All files go through one scan
    and one write. The job is not idempotent: rerunning it appends duplicate rows.

    With ``gzipped``, file names end in ".gz". Each file is first validated with a full read.
    Truncated files are reported and skipped entirely, so that a partial transfer is not mistaken
    for a complete year.

    ``regroup`` repartitions the data to write one new file per partition. Disabling it avoids the
    shuffle, which suits large loads, at the cost of extra output files when several raw files map
    to the same partition.
    """
    if not isinstance(stations, DataFrame):
        stations = spark.createDataFrame(
            [(name,) for name in stations], "station_id string"
        )
    raw = RawFolder(spark, raw_dir, ".gz" if gzipped else "")
    file_status = checkpoint(raw.probe(requested_files(stations, years)))
    with small_file_settings(spark):
        files = (
            _validate_gzip_files(raw, file_status)
            if gzipped
            else file_status.withColumn("usable", col("found"))
        )
        report = _build_report(files)
        for lines in raw.scans(files.filter("usable")) if report.usable_files else ():
            valid_lines = clean_lines(lines, fail_on_short_line=fail_on_short_line)
            readings = with_loaded_at(readings_to_store(valid_lines, regroup=regroup))
            Store(spark, store_dir, layout, compression).append(readings, regroup=False)
            if quarantine_dir is not None:
                Quarantine(spark, quarantine_dir).append(rejected_lines(lines))
    return report


def _validate_gzip_files(raw: RawFolder, file_status: DataFrame) -> DataFrame:
    """Add a ``usable`` column that flags gzip files that exist and can be read in full."""
    batches = iter_file_batches(file_status.filter("found"), MAX_FILES_BY_NAME)
    validated_batches = (
        checkpoint(raw.intact(batch).select("name")) for batch in batches
    )
    valid_files = reduce(
        DataFrame.union, validated_batches, file_status.select("name").limit(0)
    )
    flagged_files = file_status.join(
        valid_files.withColumn("usable", lit(True)), "name", "left"
    )
    return checkpoint(flagged_files.fillna(False, "usable"))


def _build_report(file_status: DataFrame) -> ConversionReport:
    found, usable = col("found"), col("usable")
    skip_conditions = {"absent": ~found, "unreadable": found & ~usable}
    usable_count, *skip_counts = file_status.agg(
        *map(count_if, [usable, *skip_conditions.values()])
    ).first()
    log.info("%d usable files", usable_count)
    skipped = {}
    for (reason, condition), count in zip(skip_conditions.items(), skip_counts):
        files = file_status.filter(condition).select("file_path")
        skipped |= {reason: files, f"{reason}_files": count}
        if count:
            examples = [
                row.file_path
                for row in files.orderBy("file_path").take(_MAX_LOGGED_NAMES)
            ]
            log.warning(
                "skipping %d %s files, such as %s", count, reason, ", ".join(examples)
            )
    return ConversionReport(usable_count, **skipped)
