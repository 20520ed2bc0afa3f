"""Detect and redact personally identifiable information (PII).

Four regexes with validation detect structured PII: email addresses, IP addresses, card numbers and international
phone numbers. A conditional random field (CRF) uses token shape and context to detect the rest, such as names, street
addresses, local phone numbers and credentials. Inference runs in batches within each partition, without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when, xxhash64
from pyspark.sql.types import StructType

from tillbook.llm.crf import Crf, Span
from tillbook.llm.pii_examples import SPANS_TYPE
from tillbook.llm.tasks import Batches, limit_batch_bytes, map_batches

PATTERN_KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLES = 20_000

_TEXT_BYTES_PER_BATCH = 1 << 20

# The lookbehinds do not affect which matches are found. They avoid rescanning a run that already failed to match.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")


def train_detector(labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> Crf:
    """Train the CRF on short texts, given as ``text`` and ``spans`` (``kind``, ``start``, ``end``) in code points.

    Samples at most ``max_examples`` distinct rows by content hash. Null texts are skipped, null ``spans`` are treated
    as empty, and spans with null fields or invalid offsets are ignored. A model trained without any spans detects
    nothing. The kinds in ``PATTERN_KINDS`` are detected by regex only.
    """
    examples = (
        labelled_df.select("text", "spans").filter(col("text").isNotNull()).distinct()
    )
    sample = examples.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()

    def get_valid_spans(text: str, spans: list | None) -> tuple[Span, ...]:
        candidates = (
            Span(span.kind, span.start, span.end) for span in spans or () if span
        )
        return tuple(
            span
            for span in candidates
            if None not in span and 0 <= span.start < span.end <= len(text)
        )

    return _fit(
        tuple(row.text for row in sample),
        tuple(get_valid_spans(*row) for row in sample),
    )


_fit = lru_cache(maxsize=1)(Crf.fit)


def find_personal_data(docs: DataFrame, model: Crf) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end``) and ``redacted_text``, with each span replaced by ``[KIND]``.

    Regex spans come first, followed by model spans not contained in a regex span; both are ordered by kind and start.
    Overlapping spans are redacted as one. Each row is processed independently, regardless of its id, and its text is
    not truncated. A null or empty text has no spans and is left unchanged. Existing ``spans`` and ``redacted_text``
    columns are replaced, all others are preserved, and an empty corpus returns no rows.
    """
    docs = docs.drop("spans", "redacted_text").withColumn(
        "text", col("text").cast("string")
    )

    def detect_pii(batches: Batches) -> Iterator[list]:
        for batch in limit_batch_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            texts = batch["text"].to_pylist()
            inputs = [text or "" for text in texts]
            batch_spans = [
                _merge_spans(find_pattern_spans(text), preds)
                for text, preds in zip(inputs, model.find(inputs))
            ]
            yield [
                *batch.columns,
                batch_spans,
                [
                    _redact_spans(text, spans) if spans else text
                    for text, spans in zip(texts, batch_spans)
                ],
            ]

    pii_fields = StructType.fromDDL(f"spans {SPANS_TYPE}, redacted_text string")
    return map_batches(
        docs.toDF(*_aliases(docs).values()),
        detect_pii,
        StructType([*docs.schema, *pii_fields]),
    )


def redact_personal_data(
    docs: DataFrame, model: Crf, length_col: str | None = None
) -> DataFrame:
    """Redact PII in ``text``, preserving all rows and columns. If given, update ``length_col`` for redacted rows."""
    aliases = _aliases(docs)
    pii_df = find_personal_data(docs.toDF(*aliases.values()), model)
    updates = {"text": col("redacted_text")}
    if length_col in aliases:
        length = F.length("redacted_text").cast(docs.schema[length_col].dataType)
        updates[aliases[length_col]] = when(size("spans") > 0, length).otherwise(
            col(aliases[length_col])
        )
    return pii_df.withColumns(updates).select(*aliases.values()).toDF(*docs.columns)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each regex's leftmost, non-overlapping matches that pass validation. Invalid matches are not retried."""
    spans, pos = [], 0
    while text.find("@", pos) >= 0 and (
        email := _EMAIL.match(text, pos) or _NEXT_EMAIL.search(text, pos)
    ):
        spans.append(Span("email", *email.span()))
        pos = email.end()
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _aliases(docs: DataFrame) -> dict[str, str]:
    """Map column names to collision-free aliases that need no quoting, leaving ``text`` unchanged."""
    return {
        name: name if name == "text" else f"other_{index}"
        for index, name in enumerate(docs.columns)
    }


def _is_ip(match: str) -> bool:
    return all(map(_OCTET.fullmatch, match.split(".")))


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15


def _merge_spans(pattern_spans: list[Span], model_spans: list[Span]) -> list[Span]:
    extra_spans, max_pattern_end = [], 0
    candidates = [span for span in model_spans if span.kind not in PATTERN_KINDS]
    for span in sorted(pattern_spans + candidates, key=lambda span: span.start):
        if span.kind in PATTERN_KINDS:
            max_pattern_end = max(max_pattern_end, span.end)
        elif span.end > max_pattern_end:
            extra_spans.append(span)
    return pattern_spans + sorted(extra_spans)


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, pos = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= pos:
            parts += [text[pos:start], f"[{kind.upper()}]"]
        pos = max(pos, end)
    return "".join(parts) + text[pos:]
