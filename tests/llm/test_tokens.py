import json
import os
from collections import defaultdict
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    token_checksum,
    reference_token_ids,
    generate_text,
    read_rows,
)
from tests.support import frame, values
from tillbook.llm import queries, tokenizing
from tillbook.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tillbook.llm.seekable import DamagedFileError, FrameReader, FrameWriter
from tillbook.llm.settings import FILE_TOKENIZER, PACKING_TOKENIZER
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizing import Encoding
from tillbook.session import setting

EDGE_CASE_FRAGMENTS = [
    *"aZ9.,'  \n\n\t\r!é́ \u0085 　\x1c😀Σ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u2").tolist()


def encode_to_lists(encoding: Encoding, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoding.encode(pa.array(texts))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


class TestEncoding:
    @pytest.mark.parametrize("tokenizer", [PACKING_TOKENIZER, FILE_TOKENIZER])
    def test_word_caching_and_eviction_preserve_token_ids(
        self, spark, tokenizer, monkeypatch
    ):
        monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
        encoding = Encoding.load(spark, *tokenizer)

        @settings(max_examples=300, deadline=None)
        @given(
            st.lists(
                st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
                    "".join
                ),
                min_size=1,
                max_size=5,
            )
        )
        def assert_matches_reference(texts):
            assert encode_to_lists(encoding, texts) == [
                reference_token_ids(text, *tokenizer) for text in texts
            ]

        assert_matches_reference()

    def test_encodes_whole_texts_when_tokenizer_may_merge_words(self, spark, tmp_path):
        config = json.loads(
            Path(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER[0]).read_text()
        )
        config["pre_tokenizer"]["add_prefix_space"] = True
        file = tmp_path / "prefixing.json"
        file.write_text(json.dumps(config))
        encoding = Encoding.load(spark, file.name, 70_000, str(tmp_path))
        assert encoding.id_bytes == 4
        assert encode_to_lists(encoding, ["One, two.\nThree"]) == [
            reference_token_ids("One, two.\nThree", str(file), 70_000)
        ]


class TestPacking:
    @pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
    def test_hilbert_curve_visits_each_cell_once_in_unit_steps(self, dimensions, bits):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()

    def test_packs_edge_case_documents_contiguously_regardless_of_partitioning(
        self, spark, encoding
    ):
        packed_df = pack_documents(
            corpus(spark, EDGE_CASE_DOCUMENTS, clashing=True), encoding, 100
        )
        pieces = sorted(
            packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
        )
        documents = []
        for piece, position in zip(
            pieces, accumulate((piece.length for piece in pieces), initial=0)
        ):
            assert (
                divmod(position, 100) == (piece.sequence_id, piece.offset)
                and piece.offset + piece.length <= 100
            )
            documents += [] if piece.start else [(str(piece.doc_id), [])]
            assert piece.start == len(documents[-1][1])
            documents[-1][1].extend(unpack_token_ids(piece.ids))
        assert sorted(documents) == sorted(
            (str(row[0]), reference_token_ids(row[1], *PACKING_TOKENIZER))
            for row in EDGE_CASE_DOCUMENTS
        )
        sort_keys = [(piece.copy, piece.curve_key) for piece in pieces]
        assert sort_keys == sorted(sort_keys) and (
            pieces[-1].doc_id,
            pieces[-1].copy,
        ) == (1, 1)

        token_stream = [token for _, ids in documents for token in ids]
        sequences = sorted(assemble_sequences(packed_df, encoding, 100).collect())
        assert [
            token for row in sequences for token in row.input_ids
        ] == token_stream + [0] * (-len(token_stream) % 100)
        assert sum(row.n_tokens for row in sequences) == len(token_stream)

        with setting(spark, "spark.sql.shuffle.partitions", 1):
            assert values(
                pack_documents(
                    corpus(spark, EDGE_CASE_DOCUMENTS).coalesce(1), encoding, 100
                )
            ) == values(packed_df)

    def test_adjacent_documents_mostly_share_a_topic(self, spark, encoding):
        topics = [
            "river bank water fish boat",
            "stock bond price trade loan",
            "goal team match coach score",
        ]
        rows = [
            (n, " ".join(np.random.default_rng(n).choice(topics[n % 3].split(), 200)))
            for n in range(90)
        ]
        ordered_df = (
            pack_documents(corpus(spark, rows), encoding)
            .filter("start = 0")
            .orderBy("sequence_id", "offset")
        )
        assert (
            sum(a.doc_id % 3 != b.doc_id % 3 for a, b in pairwise(ordered_df.collect()))
            < 10
        )

    def test_empty_corpus_produces_no_sequences(self, spark, encoding):
        assert (
            assemble_sequences(
                pack_documents(corpus(spark, []), encoding), encoding
            ).count()
            == 0
        )

    def test_packed_pieces_query_includes_each_token_once(self, spark, sample):
        ids = {
            row["doc_id"]: reference_token_ids(row["text"], *PACKING_TOKENIZER)
            for row in read_rows(sample, "documents")
        }
        doc_offsets = defaultdict(int)
        sequence_lengths = defaultdict(int)
        for piece in (
            queries.packed_pieces(spark, sample)
            .orderBy("sequence_id", "offset")
            .collect()
        ):
            assert (piece.start, piece.offset) == (
                doc_offsets[piece.doc_id],
                sequence_lengths[piece.sequence_id],
            )
            assert piece.ids_crc32 == token_checksum(
                ids[piece.doc_id][piece.start : piece.start + piece.length]
            )
            assert piece.doc_tokens == len(ids[piece.doc_id])
            doc_offsets[piece.doc_id] += piece.length
            sequence_lengths[piece.sequence_id] += piece.length
        assert doc_offsets == {
            doc_id: len(token_ids) for doc_id, token_ids in ids.items()
        }
        assert set(list(sequence_lengths.values())[:-1]) == {1024}


class TestTokenFiles:
    def test_edge_case_documents_round_trip_in_id_order(
        self, spark, encoding, tmp_path
    ):
        with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            write_token_files(
                corpus(spark, EDGE_CASE_DOCUMENTS, clashing=True),
                tmp_path / "out",
                encoding,
                frame_bytes=500,
            )
        stored_rows = (
            read_token_files(spark, tmp_path / "out").orderBy("start").collect()
        )
        assert [row.doc_id for row in stored_rows] == [
            None,
            None,
            -(2**63),
            1,
            1,
            2,
            2,
            3,
            4,
            5,
            6,
            7,
            2**63 - 1,
        ]
        assert [row.start for row in stored_rows] == list(
            accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
        )
        expected = sorted(
            (str(row[0]), reference_token_ids(row[1], *PACKING_TOKENIZER))
            for row in EDGE_CASE_DOCUMENTS
        )
        assert (
            sorted((str(row.doc_id), unpack_token_ids(row.ids)) for row in stored_rows)
            == expected
        )

        files = sorted(tmp_path.glob("out/*.zst"))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(b"".join(map(Path.read_bytes, files)), 4096, True)
            .read()
        )
        assert len(files) > 1 and decompressed == b"".join(
            row.ids for row in stored_rows
        )

        doc_ids_df = frame(
            spark, [(2,), (2,), (7,), (0,), (None,), (-(2**63),)], "doc_id long"
        )
        filtered_rows = (
            read_token_files(spark, tmp_path / "out", doc_ids_df)
            .orderBy("start")
            .collect()
        )
        assert filtered_rows == [
            row for row in stored_rows if row.doc_id in (2, 7, -(2**63))
        ]

    def test_corruption_raises_only_when_reading_affected_frames(self):
        sink = pa.BufferOutputStream()
        writer = FrameWriter(sink, frame_bytes=200, level=3)
        writer.add(
            pa.array([10, 20, 30]),
            np.arange(300, dtype="<u2"),
            np.array([0, 100, 200, 300]),
        )
        writer.finish()
        valid_bytes = sink.getvalue().to_pybytes()

        def read_document(content: bytes, index: int) -> list[int]:
            return unpack_token_ids(
                *FrameReader(pa.BufferReader(content)).documents(np.array([index]))
            )

        # Simulate corruption by flipping one bit: in the first frame, then in that frame's seek table checksum.
        for offset in (30, len(valid_bytes) - 9 - 4 * 12 + 8):
            corrupted = (
                valid_bytes[:offset]
                + bytes([valid_bytes[offset] ^ 1])
                + valid_bytes[offset + 1 :]
            )
            assert read_document(corrupted, 1) == list(range(100, 200))
            with pytest.raises(DamagedFileError, match="frame 0"):
                read_document(corrupted, 0)
        for truncated in (valid_bytes[:-1], b""):
            with pytest.raises(DamagedFileError, match="seek table"):
                read_document(truncated, 0)

    def test_empty_corpus_overwrites_existing_files(self, spark, encoding, tmp_path):
        write_token_files(
            corpus(spark, [(1, generate_text(1, 5))]), tmp_path / "out", encoding
        )
        write_token_files(corpus(spark, []), tmp_path / "out", encoding)
        assert read_token_files(spark, tmp_path / "out").count() == 0
        assert (
            read_token_files(spark, tmp_path / "out", corpus(spark, [(1, "")])).count()
            == 0
        )

    def test_stored_tokens_query_matches_reference_encoding(self, spark, sample):
        texts = sorted(
            (row["doc_id"], row["text"]) for row in read_rows(sample, "documents")
        )
        ids = [reference_token_ids(text, *FILE_TOKENIZER) for _, text in texts]
        starts = accumulate(map(len, ids), initial=0)
        expected = [
            (doc_id, start, len(token_ids), token_checksum(token_ids))
            for (doc_id, _), start, token_ids in zip(texts, starts, ids)
        ]
        assert values(queries.stored_tokens(spark, sample)) == expected
