"""Read and write the folder of fixed-width text files that stations deliver."""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    floor,
    format_string,
    greatest,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    shiftright,
    struct,
    try_url_decode,
    url_encode,
    when,
)

from skyledger.functions.times import to_utc_ntz
from skyledger.operators.skew import broadcast_if_small
from skyledger.schema import FILE_SCHEMA
from skyledger.session import scoped_settings, filter_unset_settings
from skyledger.sources import file_tasks, filesystem
from skyledger.sources.empty import empty_frame
from skyledger.sources.file_tasks import ENCODED, ENCODED_LENGTH
from skyledger.sources.scratch import checkpoint, new_folder
from skyledger.sources.tables import TABLE_SCHEMAS

LINE_SCHEMA = "file_path string, line string"

# A file with more lines than this is written as a folder of part files, one task per part.
LINES_PER_PART = 250_000

# Maximum number of explicit file paths passed to a single scan.
MAX_FILES_BY_NAME = 100_000

# Spark resolves scan paths on the driver, so from this file count up, tasks open files directly.
MANY_FILES = 1_000

# Limits for direct reads: the approximate maximum files per task, and the maximum file size.
FILES_PER_TASK = 256
SMALL_FILE_BYTES = 16 * 2**20

# Paths that Hadoop would hide, misparse or try to decompress, or that would escape the folder,
# are written under a percent-encoded name. Paths that exceed the file system's name length
# limit are also encoded, then split across nested folders.
_NEEDS_ENCODING = "|".join(
    [
        r"(\A|/)([._/]|part-|\z)",
        r"[\x00-\x1f:\\]",
        r"\.(_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)(/|\z)",
        rf"\A{ENCODED}",
    ]
)

# Maximum number of files per micro-batch, so that a backlog is processed incrementally.
FILES_PER_BATCH = 10_000

# Raw files are too small to benefit from data locality, and on a mounted folder Hadoop
# spawns a process per file to look up block locations.
_IGNORE_LOCALITY_SETTINGS = {"spark.sql.sources.ignoreDataLocality": "true"}


class RawFolder:
    """A folder of text files, each identified by its relative ``file_path``.

    As usual in Hadoop, a file may be compressed, or be a folder of ``part-<n>`` files. Its ``name``
    on disk is its ``file_path`` plus the folder's ``suffix``, unless ``write`` had to encode it.

    Any storage accessible to the session can be read. If Python workers can access it too, large
    file sets are listed, looked up and read on executors instead of being collected to the driver.
    """

    def __init__(self, spark: SparkSession, path: str, suffix: str = ""):
        self.spark = spark
        self.suffix = suffix
        self.path = filesystem.qualify_path(spark, path)

    def probe(self, files: DataFrame) -> DataFrame:
        """Return ``file_path``, ``name``, ``found`` and ``size`` for each given path.

        Where possible, executors check these paths directly to avoid listing year folders. No file
        is opened, and empty files count as found. ``size`` is null for multipart files and for
        files found by listing.
        """
        names = files.select("file_path", self._name_on_disk().alias("name"))
        if not file_tasks.can_open(self.path):
            return names.join(self._listed_by_spark(), "name", "left").selectExpr(
                "file_path",
                "name",
                "listed IS NOT NULL AS found",
                "bigint(NULL) AS size",
            )
        schema = f"{FILE_SCHEMA}, found boolean, size bigint"
        repartitioned = names.repartition(
            self.spark.sparkContext.defaultParallelism, "name"
        )
        return repartitioned.mapInArrow(
            partial(file_tasks.probe, self.path, self.suffix), schema
        )

    def files(self) -> DataFrame:
        """Return ``file_path``, ``name`` and ``modified_at`` for every non-empty file."""
        if not filesystem.exists(self.spark, self.path):
            return empty_frame(self.spark, f"{FILE_SCHEMA}, modified_at timestamp_ntz")
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        modified_at = to_utc_ntz(F.max("modificationTime")).alias("modified_at")
        listing = self._scan(reader, [self.path])
        files = listing.groupBy(self._scanned_name()).agg(modified_at)
        return files.select(self._file_path(), "name", "modified_at")

    def names(self) -> DataFrame:
        """List ``file_path`` and ``name`` for every non-empty file, on executors if possible."""
        if not file_tasks.can_open(self.path):
            return self.files().drop("modified_at")
        list_folders = partial(file_tasks.list_folders, self.path)
        is_folder = isnull("size")
        levels = []
        folders = self.spark.range(1).select(lit("").alias("name"))
        while count := folders.count():
            repartitioned = folders.repartition(
                min(count, self.spark.sparkContext.defaultParallelism)
            )
            levels.append(
                checkpoint(
                    repartitioned.mapInArrow(list_folders, "name string, size bigint")
                )
            )
            folders = levels[-1].filter(is_folder)
        non_empty_files = reduce(DataFrame.union, levels).filter("size > 0")
        return (
            non_empty_files.select(_strip_part_suffix(col("name")))
            .distinct()
            .select(self._file_path(), "name")
        )

    def intact(self, files: DataFrame) -> DataFrame:
        """Filter the given gzip files to those whose contents decompress completely."""
        reader = self.spark.read.format("binaryFile").option("ignoreCorruptFiles", True)
        is_intact = arrow_udf(file_tasks.is_intact_gzip, "boolean")("content")
        intact_files = self._scan(reader, self._paths(files)).filter(is_intact)
        return intact_files.select(self._scanned_name()).select(
            self._file_path(), "name"
        )

    def read(self) -> DataFrame:
        """Read the whole folder as ``file_path`` and ``line``."""
        return self._lines(
            [self.path] if filesystem.exists(self.spark, self.path) else []
        )

    def read_numbered(self) -> DataFrame:
        """Read the folder as ``file_path``, ``line_no`` and ``line``; the inverse of ``write``.

        Lines are numbered within each input split, then offset by the line counts of the file's
        preceding splits, so no task has to read a whole file.
        """
        if not filesystem.exists(self.spark, self.path):
            return empty_frame(self.spark, TABLE_SCHEMAS["raw_lines"])
        split = struct("_metadata.file_name", "_metadata.file_block_start").alias(
            "split"
        )
        lines = checkpoint(
            self._lines([self.path], split, monotonically_increasing_id().alias("id"))
        )
        split_length = col("length")
        preceding_lines = (
            F.sum(split_length).over(Window.partitionBy("file_path").orderBy("split"))
            - split_length
        )
        offsets = (
            lines.groupBy("file_path", "split")
            .agg(F.min("id").alias("first_id"), F.count("*").alias("length"))
            .select(
                "file_path",
                "split",
                (preceding_lines + 1 - col("first_id")).alias("shift"),
            )
        )
        return lines.join(broadcast_if_small(offsets), ["file_path", "split"]).select(
            "file_path", (col("id") + col("shift")).alias("line_no"), "line"
        )

    def read_files(self, files: DataFrame) -> DataFrame:
        """Read lines from only the given files, as found by ``probe`` or ``files``.

        As with any Spark scan, the driver holds all paths. Use ``scans`` for large file sets.
        """
        return self._lines(self._paths(files))

    def scans(
        self, probe_results: DataFrame, max_by_name: int = MAX_FILES_BY_NAME
    ) -> Iterator[DataFrame]:
        """Yield the lines of the files found by ``probe``, in as few scans as possible.

        A large file list stays distributed, and tasks open the small files directly. The remaining
        files may need splitting across tasks, so their paths go to Spark's text reader in batches.
        """
        files = probe_results.filter("found")
        count = files.count()
        is_small = (col("size") <= SMALL_FILE_BYTES).eqNullSafe(True)
        small_files = files.filter(is_small)
        other_files = files.filter(~is_small)
        if count > max_by_name:
            if file_tasks.can_open(self.path):
                yield self._opened_by_tasks(small_files, count)
            yield from map(
                self.read_files, iter_file_batches(other_files, max(max_by_name, 1))
            )
        elif count >= MANY_FILES and file_tasks.can_open(self.path):
            yield self._opened_by_tasks(small_files, count).unionByName(
                self.read_files(other_files)
            )
        else:
            yield self.read_files(files)

    def stream(self, max_files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the lines of all files. Files must arrive atomically, for example by rename."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_batch
        )
        # Moved files keep their modification time, so raise maxFileAge to avoid skipping them.
        text = reader.option("maxFileAge", "36500d").text(
            filesystem.escape_glob(self.path)
        )
        return self._with_file_path(text)

    def write(
        self,
        lines: DataFrame,
        files: DataFrame | None = None,
        lines_per_part: int = LINES_PER_PART,
        compress: Callable[[bytes], bytes] = bytes,
    ) -> None:
        """Write a DataFrame of ``file_path``, ``line_no`` and ``line`` as text files.

        Paths in ``files`` that have no lines become empty files. Existing files are not overwritten.
        ``compress``, such as ``gzip.compress``, is applied to each file's contents before writing.
        """
        filesystem.create_folder(self.spark, self.path)
        overflow = lines.filter(col("line_no") > lines_per_part)
        lines = lines.select("file_path", "line_no", "line")
        if files is not None:
            lines = lines.unionByName(
                files.select("file_path"), allowMissingColumns=True
            )
        name = self._name_on_disk()
        if not overflow.isEmpty():
            multipart_files = overflow.select(
                "file_path", lit(True).alias("in_parts")
            ).distinct()
            lines = lines.join(broadcast_if_small(multipart_files), "file_path", "left")
            part_index = floor((greatest("line_no", lit(1)) - 1) / lines_per_part)
            suffix = when(
                col("in_parts"), format_string("/part-%08d", part_index)
            ).otherwise("")
            name = concat(name, suffix)
        self._write(
            lines.select(name.alias("name"), "line_no", "line").repartition("name"),
            compress,
        )

    def write_gathered(self, lines: DataFrame) -> None:
        """Like ``write``, but without a shuffle. Each file's lines must be in a single partition."""
        filesystem.create_folder(self.spark, self.path)
        self._write(
            lines.select(self._name_on_disk().alias("name"), "line_no", "line"), bytes
        )

    def _write(self, lines: DataFrame, compress: Callable[[bytes], bytes]) -> None:
        write_files = partial(file_tasks.write_files, self.path, self.suffix, compress)
        (
            lines.sortWithinPartitions("name", "line_no")
            .select("name", coalesce(concat("line", lit("\n")), lit("")).alias("text"))
            .mapInArrow(write_files, "name string")
            .write.format("noop")
            .mode("append")
            .save()
        )

    def _scan(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        with scoped_settings(
            self.spark, filter_unset_settings(self.spark, _IGNORE_LOCALITY_SETTINGS)
        ):
            return filesystem.scan(reader, paths)

    def _lines(self, paths: list[str], *extra_columns: Column) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, LINE_SCHEMA)
        reader = self.spark.read.format("text").option("recursiveFileLookup", True)
        return self._with_file_path(self._scan(reader, paths), *extra_columns)

    def _opened_by_tasks(self, files: DataFrame, count: int) -> DataFrame:
        """Read up to ``count`` small files on executors, without collecting their names."""
        num_tasks = max(
            math.ceil(count / FILES_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        return (
            files.repartition(num_tasks, "name")
            .mapInArrow(
                partial(file_tasks.read_files, self.path),
                "file_path string, line binary",
            )
            .withColumn("line", col("line").cast("string"))
        )

    def _paths(self, files: DataFrame) -> list[str]:
        return [f"{self.path}/{name}" for (name,) in files.select("name").collect()]

    def _listed_by_spark(self) -> DataFrame:
        """List the ``name`` of every file, including empty files that a scan would skip."""
        uris = self.read().inputFiles()
        prefix_length = (
            len(unquote(urlsplit(quote(self.path, safe="/:@")).path).rstrip("/")) + 1
        )
        names = [(unquote(urlsplit(uri).path)[prefix_length:],) for uri in uris]
        listing = self.spark.createDataFrame(names, "name string")
        return listing.select(
            _strip_part_suffix(col("name")), lit(True).alias("listed")
        ).distinct()

    def _scanned_name(self) -> Column:
        return _strip_part_suffix(
            filesystem.relative_input_file_name(self.spark, self.path)
        )

    def _with_file_path(self, text: DataFrame, *extra_columns: Column) -> DataFrame:
        named_lines = text.select(
            self._scanned_name(), col("value").alias("line"), *extra_columns
        )
        return named_lines.select(self._file_path(), *named_lines.columns[1:])

    def _file_path(self) -> Column:
        name = (
            left("name", length("name") - len(self.suffix))
            if self.suffix
            else col("name")
        )
        encoded = regexp_replace(name, rf"(\A|/){ENCODED}", "")
        decoded = try_url_decode(when(name.startswith(ENCODED), encoded))
        return coalesce(decoded, name).alias("file_path")

    def _name_on_disk(self) -> Column:
        path = col("file_path")
        max_path_bytes = file_tasks.MAX_NAME_BYTES - len(self.suffix)
        encoded = replace(url_encode(path), lit("."), lit("%2E"))
        nested = regexp_replace(
            encoded, f"(.{{{ENCODED_LENGTH}}})(?=.)", f"$1/{ENCODED}"
        )
        needs_encoding = path.rlike(_NEEDS_ENCODING) | (
            octet_length(path) > max_path_bytes
        )
        name = when(needs_encoding, concat(lit(ENCODED), nested)).otherwise(path)
        return concat(name, lit(self.suffix))


def _strip_part_suffix(name: Column) -> Column:
    """Strip a trailing ``/part-<n>`` from a file name, if present."""
    parent_name = regexp_replace(name, rf"/{file_tasks.PART_FILE_PATTERN}\z", "")
    return when(name.contains("/part-"), parent_name).otherwise(name).alias("name")


def iter_file_batches(files: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield batches of at most ``size`` files, in name order.

    The list is numbered once and written partitioned by batch, so each batch reads only its rows.
    """
    row_id = monotonically_increasing_id()
    sorted_files = checkpoint(
        files.select("file_path", "name").orderBy("name").withColumn("place", row_id)
    )
    # The ID holds the partition ID in its upper bits and the row offset in its lower 33 bits.
    partition_id = shiftright("place", 33)
    row_offset = col("place") % 2**33
    partition_counts = dict(sorted_files.groupBy(partition_id).count().collect())
    num_batches = math.ceil(sum(partition_counts.values()) / size)
    if num_batches <= 1:
        yield from [sorted_files.drop("place")] * num_batches
        return
    partition_offsets = list(
        itertools.accumulate(
            (partition_counts.get(n, 0) for n in range(max(partition_counts))),
            initial=0,
        )
    )
    batch_column = floor(
        (lit(partition_offsets)[partition_id.cast("int")] + row_offset) / size
    )
    spark = files.sparkSession
    folder = new_folder(spark, "file-groups")
    sorted_files.withColumn("group", batch_column).write.partitionBy("group").parquet(
        folder
    )
    for batch_id in range(num_batches):
        yield spark.read.schema(FILE_SCHEMA).parquet(
            filesystem.escape_glob(f"{folder}/group={batch_id}")
        )
