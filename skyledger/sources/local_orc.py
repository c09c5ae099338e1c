"""Append many small ORC files to a local or mounted directory.

Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and checksum
it creates, which takes several times as long as writing a station-year. Instead, Spark sorts the
rows and each task writes them with Arrow, in the same format as Spark's built-in writer.
"""

import itertools
import re
import struct
import tempfile
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyarrow import compute, orc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, monotonically_increasing_id

from skyledger.sources import filesystem

# Physical ORC type for each Spark type. A column attribute records the logical type for readers.
_STORED_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.int64(),
}
_TYPE_ATTRIBUTE = "spark.sql.catalyst.type"

# Spark compression codecs, mapped to their Arrow equivalents.
_CODECS = {"none": "uncompressed", "snappy": "snappy", "zlib": "zlib", "zstd": "zstd"}

# As in Spark, strings are dictionary-encoded unless the fraction of distinct values exceeds this.
_DICTIONARY_THRESHOLD = 0.8

_ESCAPED_IN_FOLDER_NAMES = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_BYTES_PER_CHECKSUM = 512


def can_append(df: DataFrame, folder: str, compression: str) -> bool:
    """Return whether ``append`` supports the given column types, filesystem and codec."""
    return (
        compression in _CODECS
        and all(dtype in _STORED_TYPES for _, dtype in df.dtypes)
        and filesystem.local_path(df.sparkSession, folder) is not None
    )


def append(
    df: DataFrame, folder: str, partition_by: Sequence[str], compression: str
) -> None:
    """Append one ORC file per task and output partition, preserving input row order.

    Each task attempt writes to its own hidden staging directory. Files are committed only after
    all tasks have succeeded, and only from the attempts whose results Spark accepted.
    """
    spark = df.sparkSession
    filesystem.create_folder(spark, folder)
    root = Path(filesystem.local_path(spark, folder))
    schema = pa.schema(
        pa.field(name, _STORED_TYPES[dtype], metadata={_TYPE_ATTRIBUTE: dtype})
        for name, dtype in df.dtypes
        if name not in partition_by
    )
    partition_exprs = {
        key: make_valid_utf8(col(key).cast("string")) for key in partition_by
    }
    sorted_df = df.sortWithinPartitions(*partition_by, monotonically_increasing_id())
    with tempfile.TemporaryDirectory(
        prefix="_new-", dir=root, ignore_cleanup_errors=True
    ) as tmp:
        staging_dir = Path(tmp)
        umask = filesystem.umask(spark)
        staging_dir.chmod(0o777 & ~umask)
        writer = _TaskWriter(staging_dir, partition_by, schema, compression, umask)
        attempts_df = sorted_df.withColumns(partition_exprs).mapInArrow(
            writer.write, "attempt string"
        )
        attempt_dirs = [staging_dir / row.attempt for row in attempts_df.collect()]
        spark.sparkContext.parallelize(attempt_dirs).foreach(
            partial(_move_contents, target=root)
        )
    (root / "_SUCCESS").touch()


@dataclass(frozen=True)
class _TaskWriter:
    """Writes one task's sorted rows under the ``pending`` staging directory."""

    pending: Path
    partition_by: Sequence[str]
    schema: pa.Schema
    compression: str
    umask: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one file per output partition and yield this attempt's directory name."""
        attempt_id = uuid.uuid4().hex
        self._make_folders(attempt_id)
        chunks = itertools.chain.from_iterable(map(self._pieces, batches))
        for dir_names, group in itertools.groupby(chunks, key=itemgetter(0)):
            file_path = (
                self._make_folders(attempt_id, *dir_names) / f"part-{attempt_id}.orc"
            )
            self._write_file(file_path, map(itemgetter(1), group))
        yield pa.record_batch({"attempt": [attempt_id]})

    def _pieces(self, batch: pa.RecordBatch) -> Iterator[tuple[list[str], pa.Table]]:
        """Split a sorted batch by partition, yielding each partition's directory names and rows."""
        table = pa.table(batch.select(self.schema.names).cast(self.schema))
        runs = (compute.run_end_encode(batch[key]) for key in self.partition_by)
        boundaries = sorted({end for run in runs for end in run.run_ends.to_pylist()})
        for start, end in itertools.pairwise([0, *boundaries]):
            dir_names = [
                _partition_folder_name(key, batch[key][start].as_py())
                for key in self.partition_by
            ]
            yield dir_names, table[start:end]

    def _make_folders(self, *names: str) -> Path:
        """Create nested directories. Fails if the job has aborted and ``pending`` was removed."""
        folder = self.pending
        for name in names:
            folder /= name
            if not folder.exists():
                folder.mkdir()
                folder.chmod(0o777 & ~self.umask)
        return folder

    def _write_file(self, file_path: Path, tables: Iterable[pa.Table]) -> None:
        with orc.ORCWriter(
            str(file_path),
            compression=_CODECS[self.compression],
            dictionary_key_size_threshold=_DICTIONARY_THRESHOLD,
        ) as writer:
            for table in tables:
                writer.write(table)
        for path in (file_path, _write_checksums(file_path)):
            path.chmod(0o666 & ~self.umask)


def _partition_folder_name(key: str, value: str | None) -> str:
    escaped = _ESCAPED_IN_FOLDER_NAMES.sub(
        lambda match: f"%{ord(match[0]):02X}", value or ""
    )
    return f"{key}={escaped or _HIVE_DEFAULT_PARTITION}"


def _write_checksums(file_path: Path) -> Path:
    """Write the hidden ``.crc`` sidecar file that Hadoop readers use to detect corruption."""
    checksum_path = file_path.with_name(f".{file_path.name}.crc")
    with file_path.open("rb") as data_file, checksum_path.open("wb") as checksum_file:
        checksum_file.write(b"crc\0" + struct.pack(">I", _BYTES_PER_CHECKSUM))
        while chunk := data_file.read(_BYTES_PER_CHECKSUM):
            checksum_file.write(struct.pack(">I", zlib.crc32(chunk)))
    return checksum_path


def _move_contents(source: Path, target: Path) -> None:
    """Move the contents of ``source`` into ``target``. Idempotent and safe for concurrent tasks.

    A directory missing from the target is moved in a single rename. Sorting by name moves each
    checksum before its data file.
    """
    for child in sorted(source.iterdir()):
        destination = target / child.name
        if not destination.is_dir():
            try:
                child.rename(destination)
                continue
            except OSError:
                if not destination.is_dir():
                    raise
        _move_contents(child, destination)
