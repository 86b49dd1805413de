"""Detect and mask personally identifiable information (PII).

Pattern matching detects PII with a fixed format. A skip-chain conditional random field (CRF) detects names, handles,
secrets and ID numbers, which can only be recognised from context. Mentions of the same token share evidence, so a
name introduced once as "Dr. Keller" is also detected as "Keller" anywhere else in the document.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from smelthouse.llm.batches import BatchColumns, temp_column_name, with_text_columns
from smelthouse.llm.pii_examples import Example, generate_synthetic_examples
from smelthouse.llm.pii_graph import FEATURE_COUNT, LABELS, build_token_graph
from smelthouse.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from smelthouse.llm.skip_chain import SkipChainCRF, fit_crf

PII_KINDS = (*PATTERN_KINDS, *LABELS[1:])


def fit_tagger(examples: Sequence[Example]) -> SkipChainCRF:
    """Train a CRF tagger on texts annotated with name, handle, secret and number spans."""
    texts = [text for text, _ in examples]
    tokens = build_token_graph(
        pa.array(texts, pa.string()), [find_pattern_spans(text) for text in texts]
    )
    labels = np.zeros(len(tokens.text), np.int64)
    offsets = np.searchsorted(tokens.text, np.arange(len(texts) + 1))
    for nodes, (_, spans) in zip(map(slice, offsets, offsets[1:]), examples):
        for kind, start, end in spans:
            labels[nodes][(tokens.start[nodes] < end) & (tokens.end[nodes] > start)] = (
                LABELS.index(kind)
            )
    labels = np.where(tokens.is_matched, tokens.graph.allowed.argmax(axis=0), labels)
    return fit_crf(tokens.graph, labels, FEATURE_COUNT)


@cache
def default_tagger() -> SkipChainCRF:
    """Return a cached tagger trained on synthetic examples. Training is deterministic and takes a second or two."""
    return fit_tagger(generate_synthetic_examples())


def find_personal_data(
    docs: DataFrame, tagger: SkipChainCRF | None = None
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` of every PII span in the full text, without a shuffle.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then in `PII_KINDS` order; spans of
    different kinds may overlap. A null or empty text has no spans, and identical texts produce identical spans. Other
    columns are preserved, but an existing `spans` column is replaced.
    """
    tagger = tagger or default_tagger()
    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return with_text_columns(
        docs, lambda texts: [detect_pii_spans(texts, tagger)], schema
    )


def mask_personal_data(
    docs: DataFrame, tagger: SkipChainCRF | None = None
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder for its kind, e.g. `<EMAIL>`.

    Overlapping spans are merged into one placeholder. Null texts and texts without PII are unchanged.
    """
    tagger, masked_col = tagger or default_tagger(), temp_column_name()

    def mask_batch(texts: pa.Array) -> BatchColumns:
        texts_with_spans = zip(texts, detect_pii_spans(texts, tagger))
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    return (
        with_text_columns(docs, mask_batch, f"{masked_col} string")
        .withColumn("text", coalesce(masked_col, "text"))
        .drop(masked_col)
    )


def detect_pii_spans(texts: pa.Array, tagger: SkipChainCRF) -> list[list[Span]]:
    """Return the PII spans of each text. `texts` must not contain nulls."""
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").tolist()
    doc_spans = [
        find_pattern_spans(text.as_py()) if may_match else []
        for text, may_match in zip(texts, candidate_mask)
    ]

    tokens = build_token_graph(texts, doc_spans)
    labels = np.where(
        tokens.is_matched, 0, tagger.marginals(tokens.graph).argmax(axis=0)
    )
    left, right = tokens.graph.edges[0]
    same_label = labels[left] == labels[right]
    is_span_start = labels > 0
    is_span_end = labels > 0
    is_span_start[right[same_label]] = is_span_end[left[same_label]] = False
    for first, last in zip(np.flatnonzero(is_span_start), np.flatnonzero(is_span_end)):
        doc_spans[tokens.text[first]].append(
            Span(LABELS[labels[first]], int(tokens.start[first]), int(tokens.end[last]))
        )
    return [
        sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))
        for spans in doc_spans
    ]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
