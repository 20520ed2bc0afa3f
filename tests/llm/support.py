"""Small test corpora and reference implementations of word splitting and tokenization."""

import os
import random
import re
import struct
import zlib
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "Place",
    "count",
    "size",
    "shard",
    "position",
    "spans",
    "counted",
    "loss",
    "drawn_row",
    "a.b c",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate synthetic text with a Zipf-like word distribution."""
    rng = random.Random(seed)
    ranks = rng.choices(
        range(vocab_size), [1 / (rank + 3) for rank in range(vocab_size)], k=num_words
    )
    return " ".join(
        "".join("aeioulmnst"[int(digit)] for digit in str(rank * 37)) for rank in ranks
    )


# Covers nulls in each column, empty and very long texts, and a duplicate row, ID and text.
EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 80), "en", "web"),
    (1, generate_text(1, 80), "en", "web"),
    (2, generate_text(2, 70), "en", "web"),
    (2, generate_text(3, 60), None, "news"),
    (None, generate_text(4, 90), "en", None),
    (None, None, None, None),
    (3, None, "en", "web"),
    (4, "", "fr", "web"),
    (5, " \t\r\n\x0b\x0c ", "fr", "news"),
    (6, generate_text(5, 60_000), "en", "news"),
    (7, "x" * 50_000, "en", "web"),
    (-(2**63), generate_text(2, 70), "en", "news"),
    (
        2**63 - 1,
        "É é 😀\x00 İ <|endoftext|>\r\nsecond  line\n\nsecond  line\nsecond  line",
        "fr",
        "ñ",
    ),
]


def corpus(spark: SparkSession, rows, clashing: bool = False) -> DataFrame:
    """Create a documents DataFrame from tuples, which may omit trailing columns."""
    docs = frame(spark, rows, DOCUMENTS_SCHEMA)
    return (
        docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
        if clashing
        else docs
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _load_tokenizer(file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None, file: str, eos_token_id: int) -> list[int]:
    return [
        *_load_tokenizer(file).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def token_checksum(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
