"""Write pages to WARC files and read them back as reassembled records.

Crawlers split long responses into segments, possibly across files, and store them with the HTTP chunked transfer
encoding intact. The reader reverses both. Segments are grouped by origin record, sorted by number and validated
against the declared total length; then the chunked body is decoded and the payload digest is verified.
Only the segments of valid records are shuffled, so any number of invalid segments can safely share an origin. Files
are streamed, so a task holds little more than one record in memory.
"""

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain, repeat
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    every,
    greatest,
    lit,
    sha1,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillbook.llm.corpus import text_or_empty
from tillbook.llm.tasks import (
    MAX_BATCH_ROWS,
    Batches,
    resolve_filesystem,
    map_batches,
    iter_rows,
    whole_file,
)
from tillbook.llm.warc_format import (
    FormatError,
    decode_chunks,
    encode_chunks,
    format_record,
    parse_records,
    split_response,
    parse_int64,
)
from tillbook.operators.joins import Lookup, lookup_join
from tillbook.sources.folders import Folder, Location, replacing
from tillbook.workspace import pin, store

MIN_REVISIT_BYTES = 1000

# Small segments let a reader with a fixed-size buffer handle any record. Larger ones reduce reassembly work.
SEGMENT_BYTES = 8 << 10
CHUNK_BYTES = 2 << 10

# A reassembled record is a single Spark row, which must stay under 2 GiB including its header.
MAX_RECORD_BYTES = 2000 << 20

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_GZIP_LEVEL = 1
_BYTES_PER_BATCH = 4 << 20

# Errors caused by corrupt file content. Storage errors are excluded so that they fail the task and trigger a retry.
_DAMAGE = (FormatError, gzip.BadGzipFile, zlib.error, EOFError)

_SEGMENT_SCHEMA = "origin string, number long, total_length long, archive string, header string, block binary"
_CAPTURE_SCHEMA = (
    "archive string, record_id string, record_type string, page_id long, url string, refers_to string, "
    "status int, problem string, payload binary"
)


def write_archives(
    pages: DataFrame,
    path: Location,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Overwrite ``path`` with one capture per (``page_id``, ``url``, ``html``) row and return the files written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is stored
    as a response and the rest as revisits of it. Responses longer than ``segment_bytes`` are segmented.
    Characters that are invalid in a URI are percent-encoded to prevent header injection.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort lowest. Ties are
    broken by URL, and duplicate rows produce duplicate records. Other columns are ignored. Empty input
    produces no files.
    """
    if segment_bytes < 1 or chunk_bytes < 1:
        raise ValueError("segments and chunks hold at least one byte")
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    captures = _deduplicate_payloads(pages, min_revisit_bytes)
    with replacing(Folder(pages.sparkSession, path)) as staging:
        staging.create()
        staging_path = staging.path

        def write_partition(batches: Batches) -> Iterator[list]:
            rows = iter_rows(batches)
            if (first_row := next(rows, None)) is None:
                return
            name = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
            record_count = 0
            with whole_file(f"{staging_path}/{name}") as stream:
                for page in chain([first_row], rows):
                    for record in _segment_record(
                        *_build_capture_record(page, date, chunk_bytes), segment_bytes
                    ):
                        stream.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
                        record_count += 1
            yield [[name], [record_count]]

        return pin(
            map_batches(captures, write_partition, "file string, records long")
        ).frame


def read_archives(spark: SparkSession, path: Location) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per logical record.

    ``payload`` is the decoded body for a response, null for a revisit, and the raw block for any other record.
    ``refers_to`` is the ``record_id`` that a revisit references. Corrupt data neither fails the job nor is silently
    dropped: a corrupt record, the unreadable remainder of a file, or a record over ``MAX_RECORD_BYTES`` yields a row
    with a null payload and the error in ``problem``. Duplicate continuations are deduplicated, while duplicate
    records produce duplicate rows. Segments are read and validated eagerly, and materialized in the shared folder.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(str(path)).select("path")

    def read_unsegmented(batches: Batches) -> Iterator[Sequence]:
        records = (
            record
            for record in _scan(batches)
            if "warc-segment-number" not in record[1]
        )
        return _batch_rows(_decode_record(*record) for record in records)

    def read_segments(batches: Batches) -> Iterator[Sequence]:
        records = (
            record for record in _scan(batches) if "warc-segment-number" in record[1]
        )
        return _batch_rows(
            _segment_row(archive, fields, block)
            for archive, fields, block, _ in records
        )

    reassembled = _reassemble_segments(
        map_batches(files, read_segments, _SEGMENT_SCHEMA)
    )
    return map_batches(files, read_unsegmented, _CAPTURE_SCHEMA).unionByName(
        reassembled
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("page_id", "payload")
) -> DataFrame:
    """Set ``original`` to a struct of ``columns`` from the response that each revisit references, if it exists."""
    records = store(records.drop("original"), "captures")
    responses = records.filter(col("record_type") == "response").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    referenced = responses.join(
        records.select("refers_to").dropna().distinct(), "refers_to", "left_semi"
    )
    return lookup_join(
        records,
        Lookup.measured(referenced.dropDuplicates(["refers_to"]), ["refers_to"]),
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with either its payload or, for a revisit, the ``original`` page that stores it."""
    payload = text_or_empty("html").cast("binary")
    url = coalesce("url", lit("about:blank"))
    captures = pages.select(
        struct(col("page_id").cast("long").alias("page_id"), url.alias("url")).alias(
            "page"
        ),
        unhex(sha1(payload)).alias("digest"),
        # A second hash guards against crafted SHA-1 collisions.
        when(F.length(payload) >= min_revisit_bytes, xxhash64(payload)).alias("check"),
        payload.alias("payload"),
    )
    keys = ["digest", "check"]
    candidates = captures.filter(col("check").isNotNull())
    groups = candidates.groupBy(*keys).agg(
        F.max("page").alias("original"), count("*").alias("count")
    )
    duplicates = Lookup.measured(groups.filter(col("count") > 1), keys)
    is_revisit = (col("original") != col("page")).eqNullSafe(True)
    return lookup_join(captures, duplicates, key_counts=duplicates.frame).select(
        "page",
        "digest",
        when(is_revisit, col("original")).alias("original"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _record_id(*name: object) -> str:
    """Build a deterministic record id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(name)).urn}>"


def _build_capture_record(row: dict, date: str, chunk_bytes: int) -> tuple[dict, bytes]:
    page, original = row["page"], row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], row["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return fields, _HTTP_HEAD + encode_chunks(row["payload"], chunk_bytes)
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(
        original["page_id"], original["url"], row["digest"]
    )
    fields["WARC-Refers-To-Target-URI"] = quote(original["url"], _URI_PUNCTUATION)
    fields["WARC-Refers-To-Date"] = date
    return fields, _HTTP_HEAD


def _segment_record(fields: dict, block: bytes, segment_bytes: int) -> Iterator[bytes]:
    if len(block) <= segment_bytes:
        yield format_record(fields, block)
        return
    yield format_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(fields["WARC-Record-ID"], number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation, block[start : start + segment_bytes])


def _scan(files: Batches) -> Iterator[tuple[str, dict, bytes, str | None]]:
    """Yield the archive path, header fields, block and error message for each physical record."""
    for file in iter_rows(files):
        filesystem, path = resolve_filesystem(file["path"])
        with io.BufferedReader(
            filesystem.open_input_stream(path, compression=None)
        ) as raw:
            try:
                for fields, block in parse_records(
                    gzip.open(raw) if path.endswith(".gz") else raw
                ):
                    yield file["path"], fields, block, None
            except _DAMAGE as exc:
                yield file["path"], {}, b"", f"unreadable archive: {exc}"


def _segment_row(archive: str, fields: dict, block: bytes) -> tuple:
    is_first = fields.get("warc-type") != "continuation"
    origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
    number, total_length = (
        parse_int64(fields.get(f"warc-segment-{name}"))
        for name in ("number", "total-length")
    )
    return (
        origin,
        number,
        total_length,
        archive,
        json.dumps(fields) if is_first else None,
        block,
    )


def _find_invalid_origins(segments: DataFrame) -> DataFrame:
    """Return the ``problem`` for each origin whose segments fail validation. Only numbers and hashes are shuffled."""
    digest = xxhash64("block")
    number = col("number")
    segment_stats = segments.groupBy("origin", "number").agg(
        (F.min(digest) != F.max(digest)).alias("conflicting"),
        F.max(F.length("block")).alias("length"),
        F.max("total_length").alias("total_length"),
    )
    is_contiguous = (
        (F.min(number) == 1)
        & (F.max(number) == count(number))
        & every(number.isNotNull())
    )
    length = F.sum("length")
    total_length = F.max("total_length")
    error = (
        when(bool_or("conflicting"), "conflicting segments")
        .when(~is_contiguous | total_length.isNull(), "missing segment")
        .when(length != total_length, "wrong total length")
        .when(length > MAX_RECORD_BYTES, "too long for a row")
    )
    return segment_stats.groupBy("origin").agg(error.alias("problem")).dropna()


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate segments by origin, collecting only those of valid records and deduplicating before the shuffle."""
    segments = store(segments, "segments")
    validated = lookup_join(
        segments, Lookup.measured(_find_invalid_origins(segments), ["origin"])
    )
    error = when(col("origin").isNull(), "segment without origin").otherwise(
        col("problem")
    )
    records = validated.groupBy("origin").agg(
        sort_array(collect_set(when(error.isNull(), struct("number", "block")))).alias(
            "parts"
        ),
        F.max(error).alias("problem"),
        F.max(struct("header", "archive")).alias("first"),
        greatest(count("header"), lit(1)).alias("copies"),
    )
    flattened = records.select("origin", "first.*", "copies", "problem", "parts.block")

    def reassemble(batches: Batches) -> Iterator[tuple]:
        for row in iter_rows(batches):
            fields = (
                json.loads(row["header"])
                if row["header"]
                else {"warc-record-id": row["origin"]}
            )
            yield from repeat(
                _decode_record(
                    row["archive"], fields, b"".join(row["block"]), row["problem"]
                ),
                row["copies"],
            )

    return map_batches(
        flattened, lambda batches: _batch_rows(reassemble(batches)), _CAPTURE_SCHEMA
    )


def _decode_record(
    archive: str, fields: dict, block: bytes, error: str | None
) -> tuple:
    record_type = fields.get("warc-type")
    status = None
    payload = None
    if not error:
        try:
            status, payload = _extract_payload(fields, block)
        except FormatError as exc:
            error = str(exc)
    page_id = parse_int64(fields.get("page-id"))
    url = fields.get("warc-target-uri")
    record_id = fields.get("warc-record-id")
    refers_to = fields.get("warc-refers-to")
    return (
        archive,
        record_id,
        record_type,
        page_id,
        url,
        refers_to,
        status,
        error,
        payload,
    )


def _extract_payload(fields: dict, block: bytes) -> tuple[int | None, bytes | None]:
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    if fields.get("warc-type") == "revisit":
        return split_response(block)[0] if is_http and block else None, None
    if fields.get("warc-type") != "response" or not is_http:
        return None, block
    status, is_chunked, body = split_response(block)
    payload = decode_chunks(body) if is_chunked else body
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    # Some crawlers hash the body with its chunk framing, and some hex-encode the digest.
    digests = (hashlib.sha1(content).digest() for content in (payload, body))
    encode_digest = base64.b16encode if len(expected_digest) == 40 else base64.b32encode
    if algorithm == "SHA1" and not any(
        encode_digest(digest).decode() == expected_digest for digest in digests
    ):
        raise FormatError("wrong payload digest")
    return status, payload


def _batch_rows(rows: Iterable[tuple]) -> Iterator[Sequence]:
    """Group rows into columnar batches of a few megabytes, sizing each row by its last field, the large one."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[-1] or b"")
        if batch_bytes >= _BYTES_PER_BATCH or len(batch) >= MAX_BATCH_ROWS:
            yield list(zip(*batch))
            batch, batch_bytes = [], 0
    yield list(zip(*batch))
