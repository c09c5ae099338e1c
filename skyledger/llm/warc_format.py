"""Encode WARC records (ISO 28500) and recover them from corrupt streams."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

# A record must fit in a Spark row. Larger records and gzip bombs are quarantined.
MAX_RECORD_BYTES = 1 << 30
MAX_HEADER_BYTES = 1 << 24

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START_MARKER_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_MANDATORY_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 8_192


class Record(NamedTuple):
    """A valid record and its byte range in the file. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers, if it has any."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(RECORD_END)[2] if is_http else self.block


class Gap(NamedTuple):
    """An unreadable byte range and the first validation check it failed."""

    offset: int
    length: int
    reason: str


class _CorruptDataError(Exception):
    """Raised when data fails validation. ``inflated`` holds any partially decompressed content."""

    def __init__(self, reason: str, inflated: BinaryIO | None = None):
        super().__init__(reason)
        self.inflated = inflated


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record with its length and block digest, %-escaping header control characters."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": str(len(block)),
    }
    lines = (
        name
        + ": "
        + re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", value)
        for name, value in fields.items()
        if value is not None
    )
    return "\r\n".join(["WARC/1.1", *lines]).encode() + RECORD_END + block + RECORD_END


def recover_records(
    stream: BinaryIO, *, inside_member: bool = False
) -> Iterator[Record | Gap]:
    """Yield the valid records in a seekable stream, plain or gzipped, and the gaps between them.

    A gzip member must decompress and match its checksum. A record must have a version line, the
    mandatory headers and its closing blank lines, and match its declared length and block digest,
    if any. After a failed check, the search for the next member or version line resumes at the next
    byte, since the length may be corrupt too. Every byte belongs to a record, a gap or an empty
    member. Items inside a member are reported with that member's offset and length.

    A corrupt multi-record member, such as a file compressed as a whole, is also reported as a gap.
    Records in it with a verified block digest are still recovered, with the gap's byte range.
    """
    size = stream.seek(0, io.SEEK_END)
    position, gap = 0, None
    while position < size:
        is_member = not inside_member and _is_gzip_member(stream, position)
        try:
            items, end = (_read_member if is_member else _read_record)(stream, position)
        except _CorruptDataError as error:
            if not (items := _recover_corrupt_member(error, stream, position)):
                gap = gap or Gap(position, 0, str(error))
                position = _find_next_start(stream, position + 1)
                continue
            end = position + items[0].length
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from items
        position, gap = end, None
    if gap:
        yield gap._replace(length=size - gap.offset)


def _recover_corrupt_member(
    damage: _CorruptDataError, stream: BinaryIO, start: int
) -> list[Record | Gap]:
    """Return a corrupt member's verified records followed by its gap, or ``[]`` if none verify.

    The gap ends at the next record outside the member. The member is decompressed again up to that
    offset, since reading a truncated member may have consumed the records after it.
    """
    if not (verified_keys := _find_verified_records(damage)):
        return []
    end = _find_next_start(stream, start + 1)
    while end < stream.seek(0, io.SEEK_END) and not _starts_new_record(
        stream, end, verified_keys
    ):
        end = _find_next_start(stream, end + 1)
    try:
        inflated, _ = _inflate(stream, start, end)
    except _CorruptDataError as error:
        inflated = error.inflated
    records = [
        record
        for record in _iter_member_records(inflated)
        if _record_key(record) in verified_keys
    ]
    items = [*records, Gap(0, 0, str(damage))]
    return [item._replace(offset=start, length=end - start) for item in items]


def _find_verified_records(damage: _CorruptDataError) -> set[tuple[str, ...]]:
    """Return the keys of the decompressed records that match their block digest.

    A record that ends exactly where the content ends is rejected along with the member's checksum.
    """
    if not damage.inflated:
        return set()
    size = damage.inflated.seek(0, io.SEEK_END)
    return {
        _record_key(record)
        for record in _iter_member_records(damage.inflated)
        if record.offset + record.length < size
        and _parse_block_digest(record.headers)[0] in _DIGEST_ALGORITHMS
    }


def _starts_new_record(
    stream: BinaryIO, start: int, known_keys: set[tuple[str, ...]]
) -> bool:
    """Check that a start marker is neither a false match nor a known record stored uncompressed."""
    try:
        if _is_gzip_member(stream, start):
            return bool(_read_member(stream, start)[0])
        (record,), _ = _read_record(stream, start)
    except _CorruptDataError as error:
        return bool(_find_verified_records(error))
    return _record_key(record) not in known_keys


def _iter_member_records(inflated: BinaryIO) -> Iterator[Record]:
    return (
        item
        for item in recover_records(inflated, inside_member=True)
        if isinstance(item, Record)
    )


def _record_key(record: Record) -> tuple[str, ...]:
    return record.headers["warc-record-id"], *_parse_block_digest(record.headers)


def _is_gzip_member(stream: BinaryIO, position: int) -> bool:
    stream.seek(position)
    return stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC


def _find_next_start(stream: BinaryIO, position: int) -> int:
    """Return the offset of the next gzip member or version line, or of EOF if there is none."""
    while True:
        stream.seek(position)
        chunk = stream.read(_READ_BYTES)
        if match := _START_MARKER_PATTERN.search(chunk):
            return position + match.start()
        if len(chunk) < _READ_BYTES:
            return position + len(chunk)
        position += _READ_BYTES - _MAX_START_MARKER_BYTES


def _read_member(stream: BinaryIO, start: int) -> tuple[list[Record | Gap], int]:
    """Return the records and gaps in a gzip member, and its end offset."""
    content, end = _inflate(stream, start, stream.seek(0, io.SEEK_END))
    items = list(recover_records(content, inside_member=True))
    if items and not any(isinstance(item, Record) for item in items):
        raise _CorruptDataError(items[0].reason)
    return [item._replace(offset=start, length=end - start) for item in items], end


def _inflate(stream: BinaryIO, start: int, limit: int) -> tuple[BinaryIO, int]:
    """Decompress a gzip member that must end by ``limit``. Return its content and end offset."""
    stream.seek(start)
    inflater = zlib.decompressobj(wbits=31)
    content = io.BytesIO()
    while not inflater.eof:
        if not (chunk := stream.read(min(_READ_BYTES, limit - stream.tell()))):
            raise _CorruptDataError("truncated member", content)
        try:
            content.write(inflater.decompress(chunk))
        except zlib.error as error:
            raise _CorruptDataError("corrupt member", content) from error
        if content.tell() > MAX_RECORD_BYTES:
            raise _CorruptDataError("oversized member")
    return content, stream.tell() - len(inflater.unused_data)


def _read_record(stream: BinaryIO, start: int) -> tuple[list[Record], int]:
    """Parse and validate an uncompressed record. Return it in a list, with its end offset."""
    headers, block_start = _read_headers(stream, start)
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptDataError("bad length")
    block_length = int(headers["content-length"])
    end = block_start + block_length + len(RECORD_END)
    if end > stream.seek(0, io.SEEK_END):
        raise _CorruptDataError("truncated record")
    if block_length > MAX_RECORD_BYTES:
        raise _CorruptDataError("oversized record")
    stream.seek(block_start + block_length)
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise _CorruptDataError("bad length")
    stream.seek(block_start)
    block = stream.read(block_length)
    if not _matches_digest(block, *_parse_block_digest(headers)):
        raise _CorruptDataError("bad digest")
    return [Record(start, end - start, headers, block)], end


def _read_headers(stream: BinaryIO, start: int) -> tuple[dict[str, str], int]:
    """Parse a record's headers and return them with the offset of its block."""
    stream.seek(start)
    buffer = stream.read(_READ_BYTES)
    if not _VERSION_LINE.match(buffer):
        raise _CorruptDataError("no version line")
    while (end := buffer.find(RECORD_END)) < 0:
        if len(buffer) > MAX_HEADER_BYTES or not (chunk := stream.read(len(buffer))):
            raise _CorruptDataError("truncated header")
        buffer += chunk
    unfolded = re.sub(r"\r\n[ \t]+", " ", buffer[:end].decode(errors="replace"))
    headers: dict[str, str] = {}
    for line in unfolded.split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        # A truncated header runs into the next record's header, duplicating a mandatory field.
        if not colon or (name in headers and name in _MANDATORY_HEADERS):
            raise _CorruptDataError("bad header")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not _MANDATORY_HEADERS <= headers.keys():
        raise _CorruptDataError("bad header")
    return headers, start + end + len(RECORD_END)


def _parse_block_digest(headers: Mapping[str, str]) -> tuple[str, str]:
    """Return the algorithm and value of a record's block digest, in lowercase."""
    algorithm, _, value = headers.get("warc-block-digest", "").lower().partition(":")
    return algorithm.replace("-", ""), value


def _matches_digest(block: bytes, algorithm: str, expected: str) -> bool:
    """Check a block against a Base32 or hex digest. Unknown algorithms pass unverified."""
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected == digest.hex() or expected.rstrip("=") == base32_digest.rstrip("=")
