"""Tests for WARC writing and recovery. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import warc, warc_format
from skyledger.llm.warc_format import Gap, Record, encode_record, recover_records
from tests.building import collect_row_counts
from tests.llm.building import table, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"


def record(number, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{number}>",
        "WARC-Date": "2020",
    }
    return encode_record(headers, b"page %d " % number * 20 if block is None else block)


def get_record_blocks_and_gaps(data):
    """Return record blocks and gaps, asserting that their distinct spans cover the stream exactly."""
    items = list(recover_records(io.BytesIO(data)))
    spans = list(
        dict.fromkeys((item.offset, item.offset + item.length) for item in items)
    )
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(data),
    ]
    blocks = [item.block for item in items if isinstance(item, Record)]
    return blocks, [item for item in items if isinstance(item, Gap)]


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@settings(deadline=None, max_examples=400)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.integers(0, 400),
    st.integers(0, 400),
    st.binary(),
)
def test_corruption_does_not_affect_other_records(
    compress, corrupt_index, offset, bytes_removed, noise
):
    records = [gzip.compress(record(n)) if compress else record(n) for n in range(5)]
    original_blocks, _ = get_record_blocks_and_gaps(b"".join(records))
    records[corrupt_index] = (
        records[corrupt_index][:offset]
        + noise
        + records[corrupt_index][offset + bytes_removed :]
    )
    blocks, gaps = get_record_blocks_and_gaps(b"".join(records))
    assert blocks in (
        original_blocks,
        original_blocks[:corrupt_index] + original_blocks[corrupt_index + 1 :],
    )
    assert gaps or blocks == original_blocks or not records[corrupt_index]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"\0" * 8_190, "no version line"),
        (record(1)[:60], "bad header"),
        (record(1).replace(b"Length: 140", b"Length: 139"), "bad length"),
        (record(1).replace(b"Length: 140", b"Length: -40"), "bad length"),
        (record(1).replace(b"Length: 140", b"Length: 14000"), "truncated record"),
        (record(1).replace(b"page", b"cage", 1), "bad digest"),
        (gzip.compress(record(1))[:-8] + bytes(8), "corrupt member"),
        (gzip.compress(record(1)[:-9]), "truncated record"),
    ],
    ids=range(8),
)
def test_gap_reports_byte_range_and_failure_reason(damaged, reason):
    blocks, gaps = get_record_blocks_and_gaps(
        record(0) + damaged + record(2) + gzip.compress(record(3))
    )
    assert (len(blocks), gaps) == (3, [Gap(len(record(0)), len(damaged), reason)])


def test_multi_record_gzip_member_treats_nested_records_as_payload():
    outer_record = record(0, record(1) + gzip.compress(record(2)))
    blocks, gaps = get_record_blocks_and_gaps(
        gzip.compress(outer_record + b"noise" + record(3, b""))
    )
    assert [len(block) > 0 for block in blocks] == [True, False]
    assert [gap.reason for gap in gaps] == ["no version line"]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize(
    "follows", [b"", record(1), gzip.compress(record(1))], ids=range(3)
)
def test_recovers_single_member_gzip_up_to_truncation(level, follows):
    pages = [random.Random(n).randbytes(2_000).hex().encode() for n in range(100)]
    archive = gzip.compress(b"".join(map(record, range(100), pages)), level)
    blocks, gaps = get_record_blocks_and_gaps(archive[: len(archive) // 2] + follows)
    trailing_blocks, _ = get_record_blocks_and_gaps(follows)
    recovered_count = len(blocks) - len(trailing_blocks)
    assert 44 <= recovered_count <= 50
    assert blocks == pages[:recovered_count] + trailing_blocks
    assert gaps


def test_recovery_from_corrupt_member_requires_record_digest():
    record_without_digest = record(1).replace(b"WARC-Block-Digest", b"X-Comment")
    member = gzip.compress(record(0) + record_without_digest + record(2) + record(3))[
        :-12
    ]
    blocks, gaps = get_record_blocks_and_gaps(member)
    assert blocks == get_record_blocks_and_gaps(record(0) + record(2))[0]
    assert gaps == [Gap(0, len(member), "truncated member")]


def test_gzip_bomb_is_quarantined(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_RECORD_BYTES", 10_000)
    blocks, gaps = get_record_blocks_and_gaps(
        gzip.compress(bytes(10**6)) + gzip.compress(record(1))
    )
    assert (len(blocks), [gap.reason for gap in gaps]) == (1, ["oversized member"])


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    nested_payload = "é\r\n\r\n" + record(1).decode() + "\0"
    large_payload = "x" * 17_000_000
    rows = [
        (1, "http://a/\r\nWARC-Type: x", "same"),
        (3, None, "same"),
        (3, None, "same"),
    ]
    rows += [
        (None, "", "same"),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", nested_payload),
        (7, "u", large_payload),
    ]
    archive_dir = str(tmp_path / "archives [1]")
    warc.write_archives(
        with_conflicting_columns(table(spark, rows, SCHEMA)),
        archive_dir,
        compress=compress,
    )
    records_df, gaps_df = warc.recover_archives(
        spark, archive_dir, str(tmp_path / "salvaged")
    )
    assert gaps_df.count() == 0
    assert collect_row_counts(
        warc.resolve_revisits(warc.build_record_index(records_df))
    ) == {
        (1, 4, digest("same"), "revisit", 3): 1,
        (None, 4, digest("same"), "revisit", 3): 1,
        (3, 4, digest("same"), "response", None): 2,
        (4, 0, digest(""), "revisit", 5): 1,
        (5, 0, digest(""), "response", None): 1,
        (6, len(nested_payload.encode()), digest(nested_payload), "response", None): 1,
        (7, len(large_payload), digest(large_payload), "response", None): 1,
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark, [(i, "u", "ab" if i < 2 else "abc") for i in range(4)], SCHEMA
    )
    warc.write_archives(pages_df, str(tmp_path / "out"), min_revisit_bytes=3)
    index_df = warc.build_record_index(warc.scan_archives(spark, str(tmp_path)))
    assert collect_row_counts(
        index_df.filter("record_type = 'revisit'"), "page_id"
    ) == {(2,): 1}


def test_whole_file_and_streamed_reads_recover_same_records(spark, tmp_path):
    rows = [(i, "u", random.Random(i).randbytes(500).hex()) for i in range(50)]
    warc.write_archives(
        table(spark, rows, SCHEMA).coalesce(1), str(tmp_path / "intact")
    )
    (path,) = tmp_path.rglob("*.warc.gz")
    data = bytearray(path.read_bytes())
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 50
    target_record = list(recover_records(io.BytesIO(data)))[20]
    data[target_record.offset + 100] ^= 0xFF
    (tmp_path / "damaged 100%").mkdir()
    (tmp_path / "damaged 100%/crawl.warc.gz").write_bytes(data[:-5])
    whole_file_df, streamed_df = (
        warc.scan_archives(spark, f"{tmp_path}/damaged 100%", n) for n in (10**6, 0)
    )
    assert collect_row_counts(whole_file_df.drop("headers")) == collect_row_counts(
        streamed_df.drop("headers")
    )
    assert collect_row_counts(whole_file_df, "damage") == {
        (None,): 48,
        ("corrupt member",): 1,
        ("truncated member",): 1,
    }
    assert (target_record.offset, target_record.length) in collect_row_counts(
        whole_file_df.dropna(subset="damage"), "offset", "length"
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archives(table(spark, [], SCHEMA), str(tmp_path / "out"))
    assert warc.scan_archives(spark, str(tmp_path / "out")).collect() == []
