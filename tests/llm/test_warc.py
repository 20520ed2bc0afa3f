import gzip
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_matches_sql, frame, values
from tillbook.llm import queries, sql, warc
from tillbook.llm.warc import read_archives, resolve_revisits, write_archives
from tillbook.llm.warc_format import (
    FormatError,
    decode_chunks,
    encode_chunks,
    parse_records,
)

PAGES_SCHEMA = "page_id long, url string, html string, payload string"
SHARED, SMALL = "é" * 500, "x" * 999
WARC_LIKE_PAYLOAD = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9000


def make_warc_record(block: bytes, **fields) -> bytes:
    warc_fields = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{warc_fields}content-type:\r\n application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def segments(record_id: str, *blocks: bytes, total: int | None = None) -> list[bytes]:
    first_segment = make_warc_record(
        blocks[0], Type="response", Record_ID=record_id, Segment_Number=1
    )
    length_field = {"Segment_Total_Length": total or sum(map(len, blocks))}
    return [first_segment] + [
        make_warc_record(
            block,
            Type="continuation",
            Segment_Origin_ID=record_id,
            Segment_Number=number,
            **extra_fields,
        )
        for number, block in enumerate(blocks[1:], 2)
        for extra_fields in [length_field if number == len(blocks) else {}]
    ]


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert decode_chunks(encode_chunks(payload, chunk_bytes)) == payload


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nabc", b"3\r\nabcde\r\n0\r\n\r\n", b"zz\r\n", b"1\r\na\r\n", b"-1\r\n"],
)
def test_malformed_chunks_raise_format_error(body):
    with pytest.raises(FormatError):
        decode_chunks(body)


def test_oversized_content_length_is_reported_as_truncated_record():
    with pytest.raises(FormatError, match="cut short"):
        next(
            parse_records(
                io.BufferedReader(
                    io.BytesIO(b"WARC/1.1\r\nContent-Length: %d\r\n\r\nabc" % 2**62)
                )
            )
        )


def test_edge_case_pages_round_trip_and_revisits_reference_last_duplicate(
    spark, tmp_path, either_join
):
    pages = [
        (1, "http://a.example/\r\nWARC-Type: forged", SHARED),
        (None, "http://b.example/", SHARED),
        (9, None, SHARED),
        (9, None, SHARED),
        (2, "http://c.example/", SMALL),
        (3, "http://c.example/", SMALL),
        (4, "http://d.example/", None),
        (-5, "", ""),
        (6, "http://e.example/ü", WARC_LIKE_PAYLOAD),
    ]
    write_archives(
        frame(spark, pages, PAGES_SCHEMA),
        tmp_path / "a b",
        segment_bytes=700,
        chunk_bytes=333,
    )
    captures_df = resolve_revisits(read_archives(spark, tmp_path / "a b"))
    assert values(
        captures_df, "page_id", "record_type", "original.page_id", "problem"
    ) == [
        (-5, "response", None, None),
        (1, "revisit", 9, None),
        *((page_id, "response", None, None) for page_id in (2, 3, 4, 6, 9, 9)),
        (None, "revisit", 9, None),
    ]
    payloads = {
        row.page_id: (row.original or row).payload for row in captures_df.collect()
    }
    assert payloads == {page_id: (html or "").encode() for page_id, _, html in pages}

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("a b/*.warc.gz")
    )
    assert (
        max(len(block) for _, block in parse_records(io.BytesIO(decompressed))) == 700
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # All records except the first are deliberately malformed.
    http_header = b"HTTP/1.1 404 Not Found\r\ntransfer-encoding: Chunked\r\n\r\n"
    blocks = [
        http_header + b"4;note=x\r\nWi",
        *(bytes([byte]) for byte in b"ki\r\n5\r\npedia\r"),
        b"\n0\r\nExpires: 0\r\n\r\n",
    ]
    valid_segments = segments("sound", *blocks)
    malformed_records = [
        *segments("gap", *blocks)[::2],
        *segments("headless", *blocks)[1:],
        *segments("tailless", *blocks)[:-1],
        *segments("long", *blocks, total=3),
        *segments("forked", *blocks),
        segments("forked", b"", b"other", b"")[1],
        make_warc_record(
            http_header + b"9\r\nshort", Type="response", Record_ID="chunks"
        ),
        make_warc_record(
            b"".join(blocks),
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
    ]
    (tmp_path / "1.warc").write_bytes(
        b"".join(
            [*reversed(valid_segments[5:]), *malformed_records, valid_segments[0][:-20]]
        )
    )
    (tmp_path / "2.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid_segments[:7])) + b"not gzip"
    )
    assert values(
        read_archives(spark, tmp_path), "record_id", "problem", "status", "payload"
    ) == [
        ("chunks", "broken chunk framing", None, None),
        ("digest", "wrong payload digest", None, None),
        ("forked", "conflicting segments", None, None),
        ("gap", "missing segment", None, None),
        ("headless", "missing segment", None, None),
        ("long", "wrong total length", None, None),
        ("sound", None, 404, b"Wikipedia"),
        ("tailless", "missing segment", None, None),
        (None, "unreadable archive: Not a gzipped file (b'no')", None, None),
        (None, "unreadable archive: a record is cut short", None, None),
    ]


def test_reports_reassembly_failures_regardless_of_segment_count(
    spark, tmp_path, either_join, monkeypatch
):
    # Synthetic data: one crawler reuses a record ID across many captures, and another omits the ID.
    monkeypatch.setattr(warc, "MAX_RECORD_BYTES", 100)
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    records = [
        *(
            record
            for n in range(300)
            for record in segments("reused", http_header, b"%d" % n)[1:]
        ),
        *(
            make_warc_record(b"%d" % n, Type="continuation", Segment_Number=n)
            for n in range(300)
        ),
        *segments("unnumbered", http_header, b"a", b"b")[::2],
        make_warc_record(
            b"a",
            Type="continuation",
            Segment_Origin_ID="unnumbered",
            Segment_Number="two",
        ),
        *segments("huge", http_header, b"x" * (101 - len(http_header))),
        *segments("fits", http_header, b"x" * (100 - len(http_header))),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(records))
    assert values(
        read_archives(spark, tmp_path), "record_id", "problem", "payload"
    ) == [
        ("fits", None, b"x" * (100 - len(http_header))),
        ("huge", "too long for a row", None),
        ("reused", "conflicting segments", None),
        ("unnumbered", "missing segment", None),
        (None, "segment without origin", None),
    ]


def test_empty_input_produces_no_captures(spark, tmp_path):
    assert write_archives(frame(spark, [], PAGES_SCHEMA), tmp_path / "out").count() == 0
    assert resolve_revisits(read_archives(spark, tmp_path / "out")).count() == 0


def test_archived_pages_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_matches_sql(
        queries.archived_pages(spark, str(data_dir)), sql.ARCHIVED_PAGES, data_dir
    )
