"""Executor-side functions to list, locate, read, validate and write individual raw files."""

import gzip
import itertools
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import compute
from pyarrow import fs as arrow_fs

PART_FILE_PATTERN = "part-[0-9]+"
MAX_NAME_BYTES = 255

# An encoded path is split into nested segments of this length, each marked with this prefix.
ENCODED, ENCODED_LENGTH = "%~", 200

# Hadoop URI schemes that a Python worker can open directly, mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}

_BYTE_ORDER_MARK = "\ufeff"


def can_open(folder: str) -> bool:
    """Return whether Arrow can access a qualified path without the session's filesystem config."""
    if folder.partition(":")[0] not in _ARROW_SCHEMES:
        return False
    try:
        fs, root = _open_folder(folder)
        fs.get_file_info(root)
    except (OSError, pa.ArrowException):
        return False
    return True


def is_intact_gzip(contents: pa.Array) -> pa.Array:
    """Return whether each gzip payload fully decompresses and passes checksum validation."""

    def is_intact(content: pa.BinaryScalar) -> bool:
        try:
            with gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())) as stream:
                while stream.read(2**20):
                    pass
        except (EOFError, gzip.BadGzipFile, zlib.error):
            return False
        return True

    return pa.array(map(is_intact, contents), pa.bool_())


def list_folders(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``name`` and ``size`` of each non-hidden entry in the given subdirectories.

    Directory names end in "/".
    """
    fs, root = _open_folder(folder)
    for prefix in itertools.chain.from_iterable(
        batch["name"].to_pylist() for batch in batches
    ):
        children = fs.get_file_info(arrow_fs.FileSelector(f"{root}/{prefix}", True))
        visible = [
            child
            for child in children
            if not re.search(r"\A[_.]|\._COPYING_\Z", child.base_name)
        ]
        names = [
            prefix + child.base_name + ("" if child.is_file else "/")
            for child in visible
        ]
        sizes = pa.array([child.size for child in visible], pa.int64())
        yield pa.record_batch({"name": pa.array(names, pa.string()), "size": sizes})


def _open_folder(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and a path within it."""
    scheme, _, location = folder.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), location
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def _fallback_file_name(name: str, suffix: str) -> str:
    """Return the encoded name used when a path is a directory or has a file as an ancestor."""
    stem, tail = re.fullmatch(
        f"(?s)(.*?)({re.escape(suffix)}(?:/{PART_FILE_PATTERN})?)", name
    ).groups()
    segments = re.findall(
        f".{{1,{ENCODED_LENGTH}}}", quote(stem, safe="").replace(".", "%2E")
    )
    return "/".join(ENCODED + segment for segment in segments) + tail


def probe(
    folder: str, suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check whether each ``name`` exists as a single file or a directory of part files.

    Adds ``found`` and, for single files, ``size``. If a file exists only under its fallback name,
    that name is returned in ``name``.
    """
    fs, root = _open_folder(folder)

    def get_file_status(name: str) -> tuple[bool, int | None]:
        if any(len(segment.encode()) > MAX_NAME_BYTES for segment in name.split("/")):
            return False, None
        info = fs.get_file_info(f"{root}/{name}")
        if info.type != arrow_fs.FileType.Directory:
            return info.is_file, info.size
        children = fs.get_file_info(arrow_fs.FileSelector(info.path))
        visible = [
            child.base_name for child in children if child.base_name[0] not in "_."
        ]
        return (
            bool(visible)
            and all(re.fullmatch(PART_FILE_PATTERN, child) for child in visible),
            None,
        )

    def locate_file(name: str) -> tuple[str, bool, int | None]:
        candidates = (
            (path, *get_file_status(path))
            for path in (name, _fallback_file_name(name, suffix))
        )
        return next(filter(itemgetter(1), candidates), (name, False, None))

    result_type = pa.struct(
        {"name": pa.string(), "found": pa.bool_(), "size": pa.int64()}
    )
    for batch in batches:
        results = pa.array(
            [locate_file(name) for name in batch["name"].to_pylist()], result_type
        )
        yield pa.RecordBatch.from_struct_array(results).add_column(
            0, "file_path", batch.column(0)
        )


def read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read lines like Spark's text reader: strip a leading BOM and split on LF, CR or CRLF."""
    fs, root = _open_folder(folder)
    for file in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_stream(f"{root}/{file['name']}") as stream:
            lines = stream.read().removeprefix(_BYTE_ORDER_MARK.encode()).splitlines()
        paths = pa.repeat(file["file_path"], len(lines))
        yield pa.record_batch(
            {"file_path": paths, "line": pa.array(lines, pa.binary())}
        )


def _text_per_file(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
    """Concatenate the ``text`` of consecutive rows with the same ``name``."""
    runs = compute.run_end_encode(batch["name"])
    lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"])
    texts = compute.binary_join(lines, pa.scalar("", batch["text"].type))
    return zip(runs.values.to_pylist(), texts.to_pylist())


def write_files(
    folder: str,
    suffix: str,
    pack: Callable[[bytes], bytes],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write the ``text`` of consecutive rows sharing a ``name`` to that file, encoded by ``pack``.

    If one name is a parent directory of another, the file written second uses its fallback name.
    """
    fs, root = _open_folder(folder)
    chunks = itertools.chain.from_iterable(map(_text_per_file, batches))
    for name, group in itertools.groupby(chunks, key=itemgetter(0)):
        text = "".join(chunk for _, chunk in group)
        if text.startswith(_BYTE_ORDER_MARK):
            # Readers strip a file's leading BOM, so add another to preserve the one in the data.
            text = _BYTE_ORDER_MARK + text
        content = pack(text.encode())
        try:
            _write_if_absent(fs, f"{root}/{name}", content)
        except (FileExistsError, IsADirectoryError, NotADirectoryError):
            if name.startswith(ENCODED):
                raise
            _write_if_absent(fs, f"{root}/{_fallback_file_name(name, suffix)}", content)
    return iter(())


def _write_if_absent(fs: arrow_fs.FileSystem, target: str, content: bytes) -> None:
    """Write ``target`` unless the file already exists.

    A hidden temporary file is renamed into place, so a failed task leaves no partial file visible.
    """
    if fs.get_file_info(target).is_file:
        return
    parent = posixpath.dirname(target)
    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, target)
