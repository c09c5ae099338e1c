"""The ORC store of readings."""

import re
from collections.abc import Container
from dataclasses import dataclass
from enum import Enum
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, some, xxhash64

from skyledger.operators.merging import repartition_and_sort_for_store
from skyledger.operators.skew import broadcast_if_small
from skyledger.schema import (
    MEASURES,
    LEGACY_COLUMN_NAMES,
    READING_COLUMNS,
    STATION_YEAR,
    YEAR_USAF,
    reading_schema,
)
from skyledger.session import small_file_settings, scoped_settings
from skyledger.sources import filesystem, local_orc
from skyledger.sources.empty import empty_frame
from skyledger.sources.loads import create_append_writer, collect_years
from skyledger.sources.rewrites import Rewrite, RewriteManager
from skyledger.sources.scratch import checkpoint

_FILE_COLUMN = "stored_in"
_YEAR_FOLDER = re.compile(r"year=(-?[0-9]+)")
_UNESCAPED_IN_FOLDER_NAMES = re.compile(r"[A-Za-z0-9]+")

# A station-year takes only a few kilobytes per column, but ORC defaults to 256 KB buffers.
_SMALL_FILE_BUFFER_BYTES = 16 * 2**10

# Only Spark's DataSource V2 ORC reader can compute aggregates from file footer statistics.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.orc.aggregatePushdown": "true",
}

# Maximum files a rewrite reads by explicit path. Above this, it scans and filters their partitions.
MAX_REWRITTEN_BY_NAME = 10_000

# A ``YearRange`` or any other collection of years; None means all years.
Years = Container[int] | None


class Layout(Enum):
    """The partition columns of a store."""

    # ``year=Y/usaf=S``: one station can be read without opening other stations' files.
    BY_STATION = ("year", "usaf")
    # ``year=Y``: large files, for stores with very many stations.
    BY_YEAR = ("year",)


@dataclass(frozen=True)
class Store:
    """A folder of partitioned ORC files, always read with an explicit schema.

    Any ORC reader can read it. Deleting rows rewrites the affected files and archives the old ones
    under ``_rewrites``; see :mod:`skyledger.sources.rewrites`.

    ``typed`` stores hold the measures as integers instead of strings. ``typed`` and ``layout`` are
    only needed for a new store; they are detected for an existing one. Legacy files, with
    camel-case columns and no ``loaded_at``, are read alongside new ones and count as the oldest.
    """

    spark: SparkSession
    path: str
    layout: Layout = Layout.BY_STATION
    compression: str = "none"
    typed: bool = False

    def append(self, df: DataFrame, *, regroup: bool = True) -> None:
        """Append rows as new files, including any columns outside the reading schema.

        ``regroup`` repartitions the rows before writing. Disable it to skip the shuffle when each
        partition's rows are already co-located, as when they come straight from station files.
        """
        self._rewrites.finish()
        self._write(df, self.path, regroup)

    def replace_station_years(self, df: DataFrame, *, regroup: bool = True) -> None:
        """Overwrite all stored rows for the station-years present in ``df``.

        Files with no matching rows are untouched, and other rows in affected files are preserved.
        """
        with self._rewrites.begin() as rewrite:
            staging_dir = rewrite.entry.folder("new")
            self._prepare(rewrite, df, staging_dir, regroup)
            self._take_out(rewrite, self._scan(staging_dir, self._folders(staging_dir)))

    def move_station_years(self, station_years: DataFrame, target: "Store") -> None:
        """Move all rows of the given station-years to another store in a single rewrite."""
        with self._rewrites.begin() as rewrite:
            staging_dir = f"{target.path}/_arriving/{rewrite.entry.attempt}"
            keys_to_move, affected_files = self._take_out(rewrite, station_years)
            df = self._rows_in(affected_files, keys_to_move)
            rows_to_move = df.join(keys_to_move, STATION_YEAR, "left_semi").select(
                *df.columns
            )
            target._prepare(rewrite, rows_to_move, staging_dir, regroup=True)

    def years(self) -> list[int]:
        """Return the years that have rows, using only partition folder names."""
        self._rewrites.finish()
        return sorted(self._years_in(self.path))

    def read(
        self, *extra_columns: str, years: Years = None, usaf: str | None = None
    ) -> DataFrame:
        """Return the readings, listing and scanning only the partitions for ``years`` and ``usaf``.

        ``extra_columns`` are DDL definitions such as ``"loaded_at timestamp_ntz"``; they are null
        for files that lack them. The DataFrame is valid until the next rewrite moves its files.
        """
        self._rewrites.finish()
        by_station = self._layout() is Layout.BY_STATION
        folders = self._folders(self.path, years, usaf if by_station else None)
        df = self._scan(self.path, folders, extra_columns).drop(_FILE_COLUMN)
        return df if usaf is None else df.filter(col("usaf") == usaf)

    def read_around(self, station_years: DataFrame, *extra_columns: str) -> DataFrame:
        """Like ``read``, but limited to the partitions that contain the given station-years."""
        self._rewrites.finish()
        return self._scan_around(station_years, extra_columns).drop(_FILE_COLUMN)

    def is_typed(self) -> bool:
        """Return whether the measures are stored as integers."""
        is_new_typed_store = self.typed and not self._years_in(self.path)
        return is_new_typed_store or filesystem.exists(self.spark, self._typed_marker)

    def has_footer_maxima(self) -> bool:
        """Return whether every file holds numeric measures for a single year and usaf."""
        return self._layout() is Layout.BY_STATION and self.is_typed()

    def footer_maxima(self, measure: str, years: Years = None) -> DataFrame:
        """Return the non-null ``max_<measure>`` per year and usaf from footer statistics alone."""
        if not self.has_footer_maxima():
            raise ValueError(f"{self.path} is not a typed store by station")
        self._rewrites.finish()
        max_value = F.max(measure).alias(f"max_{measure}")
        with small_file_settings(self.spark), scoped_settings(
            self.spark, _AGGREGATE_PUSHDOWN_SETTINGS
        ):
            df = self._files(self.path, self._folders(self.path, years))
            maxima = checkpoint(df.groupBy(*YEAR_USAF).agg(max_value))
        return _fill_null_usaf(maxima).dropna()

    def _measure_type(self) -> str:
        return "int" if self.is_typed() else "string"

    @property
    def _typed_marker(self) -> str:
        return f"{self.path}/_typed"

    @property
    def _rewrites(self) -> RewriteManager:
        return RewriteManager(self.spark, self.path)

    def _years_in(self, root: str, year_filter: Years = None) -> list[int]:
        matches = map(_YEAR_FOLDER.fullmatch, filesystem.children(self.spark, root))
        years = [int(match[1]) for match in matches if match]
        return [year for year in years if year_filter is None or year in year_filter]

    def _layout(self) -> Layout:
        for year in self._years_in(self.path):
            for name in filesystem.children(
                self.spark, f"{self.path}/year={year}", limit=1
            ):
                return Layout.BY_STATION if name.startswith("usaf=") else Layout.BY_YEAR
        return self.layout

    def _write(self, df: DataFrame, root: str, regroup: bool) -> None:
        measure_type = self._measure_type()
        if {dtype for name, dtype in df.dtypes if name in MEASURES} != {measure_type}:
            raise TypeError(f"the measures in {self.path} are of type {measure_type}")
        if measure_type == "int" and not filesystem.exists(
            self.spark, self._typed_marker
        ):
            filesystem.create_marker(self.spark, self._typed_marker)
        if regroup:
            df = repartition_and_sort_for_store(df)
        layout = self._layout()
        if layout is Layout.BY_STATION and local_orc.can_append(
            df, root, self.compression
        ):
            local_orc.append(df, root, layout.value, self.compression)
            return
        writer = create_append_writer(df).option("compression", self.compression)
        if layout is Layout.BY_STATION:
            writer = writer.option("orc.compress.size", _SMALL_FILE_BUFFER_BYTES)
        writer.partitionBy(*layout.value).orc(root)

    def _prepare(
        self, rewrite: Rewrite, df: DataFrame, folder: str, regroup: bool
    ) -> None:
        self._write(df, folder, regroup)
        rewrite.bring_in(folder, self.path)

    def _take_out(
        self, rewrite: Rewrite, station_years: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Plan to delete the station-years, and return their distinct keys and the affected files.

        Only files that also contain other rows are read in full and rewritten.
        """
        keys_to_delete = broadcast_if_small(
            station_years.select(*STATION_YEAR).distinct()
        )
        keys_by_file = (
            self._scan_around(keys_to_delete)
            .select(_FILE_COLUMN, *STATION_YEAR)
            .distinct()
        )
        affected_files = checkpoint(
            keys_by_file.join(
                keys_to_delete.withColumn("leaves", lit(True)), STATION_YEAR, "left"
            )
            .groupBy(_FILE_COLUMN)
            .agg(some("leaves").alias("leaves"), some(isnull("leaves")).alias("shared"))
            .filter("leaves")
        )
        files_to_rewrite = affected_files.filter("shared")
        if not files_to_rewrite.isEmpty():
            df = self._rows_in(files_to_rewrite, keys_to_delete)
            retained_rows = df.join(keys_to_delete, STATION_YEAR, "left_anti").select(
                *df.columns
            )
            self._prepare(
                rewrite, retained_rows, rewrite.entry.folder("staying"), regroup=True
            )
        rewrite.set_aside(
            affected_files.select(col(_FILE_COLUMN).alias("name")), self.path
        )
        return keys_to_delete, affected_files

    def _rows_in(self, files: DataFrame, station_years: DataFrame) -> DataFrame:
        """Read all rows and columns of ``files``. Each must contain one of ``station_years``."""
        files = files.select(_FILE_COLUMN)
        extra_columns = self._further_columns(files)
        names = files.take(MAX_REWRITTEN_BY_NAME + 1)
        if len(names) <= MAX_REWRITTEN_BY_NAME:
            paths = [f"{self.path}/{name}" for (name,) in names]
            return self._scan(self.path, paths, extra_columns).drop(_FILE_COLUMN)
        df = self._scan_around(station_years, extra_columns)
        return df.join(
            broadcast_if_small(files, weight=2), _FILE_COLUMN, "left_semi"
        ).drop(_FILE_COLUMN)

    def _further_columns(self, files: DataFrame) -> tuple[str, ...]:
        """Return DDL definitions for all columns in ``files`` outside the reading schema."""
        reader = self.spark.read.format("orc").options(
            mergeSchema=True, recursiveFileLookup=True
        )
        paths, columns = (
            f"{self.path}/{name}" for (name,) in files.toLocalIterator()
        ), {}
        while path_batch := list(islice(paths, max(MAX_REWRITTEN_BY_NAME, 1))):
            columns |= dict.fromkeys(filesystem.scan(reader, path_batch).dtypes)
        known_columns = {*READING_COLUMNS, *LEGACY_COLUMN_NAMES.values()}
        return tuple(
            f"{name} {dtype}" for name, dtype in columns if name not in known_columns
        )

    def _folders(
        self, root: str, years: Years = None, usaf: str | None = None
    ) -> list[str]:
        folders = [f"{root}/year={year}" for year in self._years_in(root, years)]
        if usaf is None or not _UNESCAPED_IN_FOLDER_NAMES.fullmatch(usaf):
            return folders
        station_folders = [f"{folder}/usaf={usaf}" for folder in folders]
        return [
            folder
            for folder in station_folders
            if filesystem.exists(self.spark, folder)
        ]

    def _files(
        self, root: str, paths: list[str], extra_columns: tuple[str, ...] = ()
    ) -> DataFrame:
        schema = ", ".join([reading_schema(self._measure_type()), *extra_columns])
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.format("orc").schema(schema).option("basePath", root)
        return filesystem.scan(reader, paths)

    def _scan(
        self, root: str, paths: list[str], extra_columns: tuple[str, ...] = ()
    ) -> DataFrame:
        """Scan folders or files under ``root``, adding the source file name to each reading."""
        legacy_names = {} if self.is_typed() else LEGACY_COLUMN_NAMES
        legacy_columns = tuple(f"{name} string" for name in legacy_names.values())
        file_name = (
            filesystem.relative_input_file_name(self.spark, root) if paths else lit("")
        )
        df = self._files(root, paths, extra_columns + legacy_columns).withColumns(
            {
                name: coalesce(name, legacy_name)
                for name, legacy_name in legacy_names.items()
            }
            | {_FILE_COLUMN: file_name}
        )
        if self._layout() is Layout.BY_STATION:
            df = _fill_null_usaf(df)
        return df.select(
            *READING_COLUMNS,
            *(column.split()[0] for column in extra_columns),
            _FILE_COLUMN,
        )

    def _scan_around(
        self, station_years: DataFrame, extra_columns: tuple[str, ...] = ()
    ) -> DataFrame:
        """Scan the partitions that contain the given station-years.

        Dynamic partition pruning skips the other partitions of those years. It requires a single
        join key covering all partition columns, and a filter on the broadcast side.
        """
        partition_key = xxhash64(*YEAR_USAF)
        target_partitions = broadcast_if_small(
            station_years.select("year", partition_key.alias("folder")).distinct()
        )
        years = collect_years(target_partitions)
        df = self._scan(self.path, self._folders(self.path, years), extra_columns)
        if self._layout() is Layout.BY_YEAR:
            return df
        target_partitions = target_partitions.filter(col("year").isin(years)).select(
            "folder"
        )
        return df.join(target_partitions, partition_key == col("folder"), "left_semi")


def _fill_null_usaf(df: DataFrame) -> DataFrame:
    """Restore empty usaf values, which partition paths read back as null; usaf is never null."""
    return df.fillna("", subset="usaf")
