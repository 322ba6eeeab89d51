"""Detection and redaction of credentials in plaintext and in arbitrarily nested encodings.

Each text is scanned breadth-first as a queue of layers. Any content decoded from a layer is
enqueued as a new layer, until the queue is empty. Content already seen at the same position is
skipped to prevent cycles. Match offsets are mapped back through the layers to the original text.
No shuffle is required.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from keytally.execution import register_module_by_value
from keytally.llm.arrays import rebatch_by_bytes
from keytally.llm.documents import (
    select_id_and_text,
    limit_arrow_batch_size,
    pack_documents,
    unpack_documents,
    sanitize_text,
)
from keytally.llm.encodings import OffsetMapper, unwrap

register_module_by_value(__name__)

# Maps each kind of secret to its regex and the minimum length of the `value` capture group.
RULES = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)"""
            r"""["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    "access": (re.compile("(?P<value>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("(?P<value>[0-9a-f]{24,})"), 24),
}

# Encoded text that is too expensive to decode is reported as this kind rather than assumed clean.
OPAQUE = "opaque"
KINDS = (*RULES, OPAQUE)

# A text's total decoded size is capped at this multiple of its length, plus a fixed allowance.
MAX_EXPANSION = 64
ALLOWANCE = 1 << 24

MASK = "[REDACTED]"

_SPAN = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("via", pa.string()),
    ]
)


class SecretSpan(NamedTuple):
    """A full match as a half-open code point range. `via` is the outermost encoding, if any."""

    kind: str
    start: int
    end: int
    via: str | None


class _Layer(NamedTuple):
    via: str | None
    origin: OffsetMapper | None
    parent: "_Layer | None"

    def in_original(self, start: int, end: int) -> tuple[int, int]:
        layer = self
        while layer.parent:
            (start, end), layer = layer.origin(start, end), layer.parent
        return start, end


def _find_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in RULES.items():
        if kind != "assign" or "=" in text or ":" in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if len(match["value"]) >= min_length
            )


def secret_spans(text: str) -> list[SecretSpan]:
    """Return a text's secret spans sorted by start and kind, keeping the first of any duplicates."""
    encoding_by_span, seen = {}, set()
    budget = MAX_EXPANSION * len(text) + ALLOWANCE
    queue = deque([(text, _Layer(None, None, None))])
    while queue:
        content, layer = queue.popleft()
        for kind, start, end in _find_matches(content):
            encoding_by_span.setdefault(
                (kind, *layer.in_original(start, end)), layer.via
            )
        for encoding, decoded, offset_mapper in unwrap(
            content, layer.parent is not None, max(budget, 0)
        ):
            if decoded == "":
                continue
            child_layer = _Layer(layer.via or encoding, offset_mapper, layer)
            if decoded is None:
                encoding_by_span.setdefault(
                    (OPAQUE, *layer.in_original(0, len(content))), child_layer.via
                )
                break
            original_span = child_layer.in_original(0, len(decoded))
            if (layer_key := (hash(decoded), len(decoded), original_span)) in seen:
                continue
            seen.add(layer_key)
            if (budget := budget - len(decoded)) < 0:
                encoding_by_span.setdefault((OPAQUE, *original_span), child_layer.via)
            else:
                queue.append((decoded, child_layer))
    spans = [SecretSpan(*span, via) for span, via in encoding_by_span.items()]
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _redact_text(text: str, mask: str) -> str | None:
    parts, cursor = [], 0
    for span in secret_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:] if parts else None


def find_secrets(documents: DataFrame) -> DataFrame:
    """Return `(doc_id, spans)` for each `(doc_id, text)` row. Each span is `(kind, start, end, via)`.

    Within a layer, matches of the same kind are leftmost and non-overlapping, but different kinds
    may overlap. Texts are scanned in full regardless of length, and null text has no spans. Null
    ids and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            spans = pa.array(
                map(secret_spans, batch["text"].to_pylist()), pa.list_(_SPAN)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, via: string>>"
    return select_id_and_text(documents).mapInArrow(scan_partition, schema)


def redact_secrets(documents: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each secret with `mask`, merging overlapping spans.

    All rows and columns are preserved, and texts without secrets are unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text.as_py(), mask) for text in texts], pa.string()
        )

    return unpack_documents(
        pack_documents(limit_arrow_batch_size(documents)),
        redact(sanitize_text("document.text")),
    )
