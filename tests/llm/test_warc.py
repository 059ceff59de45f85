"""Round-trip tests for WARC archives. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from random import Random

import pytest

from pedalflow.llm import warc
from pedalflow.llm.warc_format import encode_record, gzip_member, read_records
from pedalflow.sources.tables import small_table
from tests.llm.support import count_rows_by_value, with_conflicting_columns

BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    Random(1).randbytes(70_000),
    b"a" * 500_000,
    b"last",
]
MEMBERS = [encode_record({"WARC-Type": "resource"}, block) for block in BLOCKS]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        small_table(spark, rows, "page_id long, url string, html string")
    ).repartition(3)


def replace_in_gzip_member(member, old, new):
    return gzip_member(gzip.decompress(member).replace(old, new))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096, 10**7])
def test_records_are_framed_by_content_length_for_any_chunk_size(chunk_bytes):
    archive = b"".join(MEMBERS)
    records = list(
        read_records(
            archive[offset : offset + chunk_bytes]
            for offset in range(0, len(archive), chunk_bytes)
        )
    )
    assert [(record.payload, record.error) for record in records] == [
        (block, None) for block in BLOCKS
    ]
    assert [record.offset for record in records] == [
        archive.index(member) for member in MEMBERS
    ]


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        pytest.param(
            replace_in_gzip_member(MEMBERS[4], b"last", b"lost"),
            "block digest does not match",
            id="changed byte",
        ),
        pytest.param(
            replace_in_gzip_member(MEMBERS[4], b"Length: 4", b"Length: 3"),
            "does not end where",
            id="too short",
        ),
        pytest.param(
            replace_in_gzip_member(MEMBERS[4], b"Length: 4", b"Length: 9"),
            "does not end where",
            id="too long",
        ),
        pytest.param(
            replace_in_gzip_member(MEMBERS[4], b"Length: 4", b"Length: -4"),
            "no valid Content-Length",
            id="negative",
        ),
        pytest.param(gzip_member(b"hello"), "not a WARC record", id="foreign member"),
        pytest.param(MEMBERS[4][:-8] + b"\0" * 8, "corrupt", id="bad checksum"),
        pytest.param(b"stray bytes", "corrupt", id="stray bytes"),
    ],
)
def test_corrupt_member_is_reported_without_affecting_other_records(damaged, error):
    before, corrupt_record, after = read_records([MEMBERS[1] + damaged + MEMBERS[2]])
    assert error in corrupt_record.error
    assert (before.payload, after.payload, before.error, after.error) == (
        BLOCKS[1],
        BLOCKS[2],
        None,
        None,
    )


def test_truncated_archive_is_reported():
    assert [record.error for record in read_records([MEMBERS[0], MEMBERS[2][:-5]])] == [
        None,
        "the archive ends inside a gzip member",
    ]


@pytest.mark.parametrize(
    ("body", "error"),
    [(b"body", None), (b"other", "the payload digest does not match")],
)
def test_base32_payload_digests_are_verified(body, error):
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    headers = {
        "Content-Type": "application/http;\r\n msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    (record,) = read_records(
        [encode_record(headers, b"HTTP/1.1 200 OK\r\n\r\n" + body)]
    )
    assert (record.payload, record.error) == (body, error)


@pytest.mark.parametrize("whole_file_bytes", [0, warc.WHOLE_FILE_BYTES])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, whole_file_bytes
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    large_html = "\r\n\r\n\0" * 4_000_000
    rows = [(9, "u", at_threshold, 3), (3, "a b\r\nWARC-Type: x", at_threshold, None)]
    rows += [(3, "u", at_threshold, None), (None, "u", at_threshold, 3)]
    rows += [
        (4, None, below_threshold, None),
        (5, "u", below_threshold, None),
        (6, "u", None, None),
        (7, "u", large_html, None),
    ]
    folder = tmp_path / "web archives"
    warc.write_archives(
        make_pages_df(spark, [row[:3] for row in rows]),
        str(folder),
        records_per_archive=2,
    )
    pages_df = warc.extract_archived_pages(
        warc.read_archives(spark, str(folder), whole_file_bytes)
    )
    expected = Counter(
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in rows
        for payload in [(html or "").encode()]
    )
    assert count_rows_by_value(pages_df.drop("url", "html")) == expected
    assert sum(
        gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
        for file in folder.glob("part-*")
    ) == len(rows)


def test_empty_input_writes_no_records_and_truncation_fails_page_extraction(
    spark, tmp_path
):
    warc.write_archives(make_pages_df(spark, []), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()
    (tmp_path / "cut.warc.gz").write_bytes(MEMBERS[2][:100])
    with pytest.raises(Exception, match="cut.warc.gz at byte 0: the archive ends"):
        warc.extract_archived_pages(warc.read_archives(spark, str(tmp_path))).collect()
