"""Read and write token files in the Zstandard seekable format. Standard ``zstd`` decompresses them to raw token ids.

frame 0 ... frame n     independent frames of little-endian token ids, aligned to document boundaries
skippable frame         directory: each document's id and token count
skippable frame         seek table: each frame's compressed size, decompressed size and checksum, then a footer
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tillbook.llm.tasks import split_by_size

# Magic numbers and binary layouts for the seekable format and the document directory.
_SKIPPABLE_HEAD = struct.Struct("<II")
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_DIRECTORY_MAGIC = 0x184D2A50
_DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("tokens", "<u4")])


class DamagedFileError(Exception):
    """Raised when a token file is truncated or contains a corrupt frame."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEAD.pack(magic, len(content)) + content


def _cumulative_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class FrameWriter:
    """Append documents to a stream in frames of at most ``frame_bytes``. A larger document gets its own frame."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frames, self._directory = [], []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        entries = np.empty(len(doc_ids), _DIRECTORY_ENTRY)
        entries["doc_id"], entries["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        entries["tokens"] = np.diff(offsets)
        self._directory.append(entries)
        for start, stop in split_by_size(
            np.diff(offsets) * token_ids.itemsize, self._frame_bytes
        ):
            content = token_ids[offsets[start] : offsets[stop]].tobytes()
            self._write(self._compressor.compress(content), content)

    def finish(self) -> np.ndarray:
        """Write the directory and the seek table, and return the directory."""
        directory = np.concatenate(self._directory)
        self._write(
            _build_skippable_frame(
                _DIRECTORY_MAGIC, self._compressor.compress(directory.tobytes())
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _SEEK_ENTRY).tobytes() + footer,
            )
        )
        return directory

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class FrameReader:
    """Load a file's seek table and directory, then read only the frames containing the requested documents.

    ``directory`` lists the documents, and ``starts`` holds each document's token offset.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER.size
        num_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
            if table_end > 0
            else (0, 0, 0)
        )
        table_bytes = num_frames * _SEEK_ENTRY.itemsize
        if (
            magic != _FOOTER_MAGIC
            or flags != _HAS_CHECKSUMS
            or not 0 < table_bytes < table_end
        ):
            raise DamagedFileError("the file does not end with a seek table")
        self._frames = np.frombuffer(
            file.read_at(table_bytes, table_end - table_bytes), _SEEK_ENTRY
        )
        self._stored_at, self._content_at = _cumulative_offsets(
            self._frames["stored"]
        ), _cumulative_offsets(self._frames["size"])
        self.directory = np.frombuffer(
            self._inflate(num_frames - 1, _SKIPPABLE_HEAD.size), _DIRECTORY_ENTRY
        )
        self.starts = _cumulative_offsets(self.directory["tokens"])

    def documents(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield the token ids of the documents at the given ascending directory indices."""
        bytes_per_token = self._content_at[-1] // self.starts[-1]
        byte_starts = self.starts[indices] * bytes_per_token
        byte_ends = self.starts[indices + 1] * bytes_per_token
        frames = np.searchsorted(self._content_at, byte_starts, "right") - 1
        cached_frame, content = None, b""
        for frame, start, end in zip(
            frames,
            byte_starts - self._content_at[frames],
            byte_ends - self._content_at[frames],
        ):
            if frame != cached_frame:
                cached_frame = frame
                content = self._inflate(frame)
                if _checksum(content) != self._frames["checksum"][frame]:
                    raise DamagedFileError(f"frame {frame} does not match its checksum")
            yield content[start:end]

    def _inflate(self, frame: int, skip_bytes: int = 0) -> bytes:
        compressed = self._file.read_at(
            int(self._frames["stored"][frame]), int(self._stored_at[frame])
        )
        try:
            return self._decompressor.decompress(compressed[skip_bytes:])
        except zstandard.ZstdError as error:
            raise DamagedFileError(
                f"frame {frame} cannot be decompressed: {error}"
            ) from error
