"""File and directory helpers built on the Spark session's Hadoop FileSystem."""

import os
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, replace, substr, url_decode, when

from skyledger.session import small_file_settings

_GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{}])")
_MAX_CONCURRENT_MOVES = 16


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _to_local_path(path: str) -> str | None:
    """Strip the scheme from a qualified local path, or return None for any other path.

    Python handles local files much faster than Hadoop, which spawns a process per new directory.
    """
    return path.removeprefix("file:") if re.match("file:/(?!/)", path) else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, such as ``hdfs://name/raw files``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def local_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute OS path on a local or mounted disk, or None for other storage."""
    return _to_local_path(qualify_path(spark, path))


def umask(spark: SparkSession) -> int:
    """Return the session's Hadoop umask for new files and directories."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return spark._jvm.org.apache.hadoop.fs.permission.FsPermission.getUMask(
        hadoop_conf
    ).toShort()


def relative_input_file_name(spark: SparkSession, folder: str) -> Column:
    """Return a column with each row's source file path relative to ``folder``."""
    prefix = (
        _resolve(spark, qualify_path(spark, folder))[1].toUri().toString().rstrip("/")
    )
    escaped = substr(col("_metadata.file_path"), lit(len(prefix) + 2))
    unescaped = url_decode(replace(escaped, lit("+"), lit("%2B")))
    return when(escaped.contains("%"), unescaped).otherwise(escaped)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    if os_path := _to_local_path(path):
        return os.path.exists(os_path)
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str, limit: int | None = None) -> list[str]:
    """Return up to ``limit`` non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    names: list[str] = []
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while len(names) != limit and statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(("_", ".")):
                names.append(name)
    return names


def is_missing_or_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory is missing or empty, ignoring hidden entries."""
    if not (os_path := _to_local_path(folder)):
        return not children(spark, folder, limit=1)
    if not os.path.exists(os_path):
        return True
    with os.scandir(os_path) as entries:
        return all(entry.name.startswith(("_", ".")) for entry in entries)


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same filesystem."""
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def finish_moves(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Apply ``(source, target)`` moves idempotently, skipping those already completed."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def finish_move(path_pair: tuple[str, str]) -> None:
        source, target = map(path_class, path_pair)
        fs = source.getFileSystem(hadoop_conf)
        if fs.exists(source):
            fs.mkdirs(target.getParent())
            if fs.rename(source, target):
                return
        if fs.exists(source) or not fs.exists(target):
            raise OSError("cannot move {} to {}".format(*path_pair))

    moves = iter(moves)
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        while batch := list(islice(moves, 64 * _MAX_CONCURRENT_MOVES)):
            local_moves = [tuple(map(_to_local_path, path_pair)) for path_pair in batch]
            if all(map(all, local_moves)):
                for source, target in local_moves:
                    _finish_local_move(source, target)
            else:
                list(pool.map(finish_move, batch))


def _finish_local_move(source: str, target: str) -> None:
    """Move a local file or directory and any Hadoop checksum file, unless already moved."""
    if os.path.exists(source) == os.path.exists(target):
        raise OSError(f"cannot move {source} to {target}")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    checksum_paths = [
        "{}/.{}.crc".format(*os.path.split(path)) for path in (source, target)
    ]
    for old_path, new_path in ((source, target), checksum_paths):
        if os.path.exists(old_path):
            os.rename(old_path, new_path)


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers don't interpret it as a glob pattern."""
    return _GLOB_CHARACTERS.sub(r"\\\1", path)


def scan(reader: DataFrameReader, paths: list[str]) -> DataFrame:
    """Load ``paths`` literally, without glob expansion."""
    with small_file_settings(reader._spark):
        return reader.load([escape_glob(path) for path in paths])
