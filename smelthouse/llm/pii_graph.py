"""Build the token graph (nodes, features and edges) used for PII tagging."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from smelthouse.llm.arrays import sizes_to_offsets, combine_hashes, concat_ranges
from smelthouse.llm.pii_patterns import PATTERN_KINDS, Span
from smelthouse.llm.skip_chain import Graph
from smelthouse.llm.words import (
    COMMON_WORDS,
    LETTER_OR_DIGIT,
    HashIndex,
    Texts,
    Words,
    byte_table,
)

LABELS = ("none", "name", "handle", "secret", "number")

# Cue words that often precede PII, grouped by cue type, in English, French, German and Spanish.
CUES = {
    "title": "mr mrs ms miss dr prof sir madame monsieur mme herr frau señor señora sra doña".split(),
    "greeting": "dear hello thanks regards sincerely bonjour cordialement hallo grüße estimado estimada".split(),
    "role": "name author patient customer contact employee nom auteur kunde autor nombre cliente".split(),
    "login": "user username login handle nickname utilisateur benutzer benutzername usuario".split(),
    "secret": (
        "password passwd pwd passphrase token secret apikey api_key access_key bearer passwort contraseña"
    ).split(),
    "number": "phone tel mobile fax ssn passport iban account téléphone telefon konto teléfono dni".split(),
}
LINKING_WORDS = "is ist est es number no".split()

# Access key prefixes used by well-known services.
KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ xoxb xoxp sk_l".split()

_WORD_CLASSES = [*CUES.values(), LINKING_WORDS, COMMON_WORDS]
_LINKING, _COMMON, _UNKNOWN = range(len(CUES), len(CUES) + 3)
_KNOWN_WORDS = HashIndex.of_words(word for words in _WORD_CLASSES for word in words)
_CLASS_OF_WORD = np.array(
    [class_id for class_id, words in enumerate(_WORD_CLASSES) for _ in words]
    + [_UNKNOWN],
    np.int8,
)
_KEY_PREFIXES = HashIndex.of_words(KEY_PREFIXES)

_JOINER_TABLE = byte_table(lambda byte: byte in b"._-")
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_JOINED = 8
_CAPITALISED = 16
_SHAPE_TABLE = byte_table(
    lambda byte: _UPPER * byte.isupper()
    + _DIGIT * byte.isdigit()
    + _JOINED * (byte in b"._-")
    + _LOWER * (byte.islower() or not byte.isascii())
)
_NUM_SHAPES = 2 * _CAPITALISED

# UTF-8 lead byte and maximum continuation byte of the uppercase letters U+00C0 to U+00DE.
_LATIN_LEAD, _LAST_LATIN_CAPITAL = 0xC3, 0x9E

# The gap between two tokens takes the highest class among its bytes. The empty entry covers all unlisted bytes.
_GAP_CLASSES = (b" ", b"", b"()", b"\n", b",;", b".", b"!?", b":=")
_GAP_CLASS_TABLE = byte_table(
    lambda byte: next(
        (class_id for class_id, gap in enumerate(_GAP_CLASSES) if byte in gap), 1
    )
)

_LENGTH_BIN_EDGES = (3, 5, 8, 12, 16, 24, 32)
_MIN_MENTION_LENGTH = 3
_CLASSES = _UNKNOWN + 1
_CUE_STATES = len(CUES) + 1

# Cardinality of each feature template, in the order returned by `_extract_features`.
_TEMPLATE_SIZES = (
    _NUM_SHAPES * (len(_LENGTH_BIN_EDGES) + 1),
    _CLASSES * 2,
    _CLASSES * len(_GAP_CLASSES),
    _CUE_STATES * _NUM_SHAPES,
    2 * _CUE_STATES * 2,
    _CUE_STATES * 2,
    len(PATTERN_KINDS) + 1,
    _CUE_STATES * 2,
)
FEATURE_COUNT = sum(_TEMPLATE_SIZES)


@dataclass(frozen=True)
class TokenGraph:
    """A CRF graph with each node's text index, code point span and pattern match flag."""

    graph: Graph
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    is_matched: np.ndarray


def build_token_graph(
    text_array: pa.Array, matches: Sequence[Sequence[Span]]
) -> TokenGraph:
    """Build the token graph for a batch of texts, given the pattern matches in each text.

    Plain lowercase words are always labelled `none` and need no nodes, unless they follow a cue or repeat a token
    that does. Chain edges connect adjacent nodes. Skip edges connect consecutive mentions of the same token,
    ignoring case and internal punctuation. The local part of an email address also counts as a mention.
    """
    texts = Texts.of(text_array)
    content = np.frombuffer(texts.content, np.uint8)
    converter = _OffsetConverter(texts)
    tokens = _tokenize(texts)
    starts = tokens.starts.values
    text_ids = tokens.starts.owners

    lowercase_hashes = texts.lower().hash_spans(starts, tokens.lengths)
    classes = _CLASS_OF_WORD[_KNOWN_WORDS.positions(lowercase_hashes)]
    shapes = _compute_token_shapes(tokens, content)
    match_kinds = _get_match_kinds(tokens, converter, matches)

    def lag(values: np.ndarray, default: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[tokens.starts.bounds[:-1][tokens.starts.sizes > 0]] = default
        return shifted

    prev_classes = lag(classes, _UNKNOWN)
    cue = np.minimum(
        np.where(prev_classes == _LINKING, lag(prev_classes, _UNKNOWN), prev_classes),
        len(CUES),
    )
    prev_cue = lag(cue, len(CUES))
    has_evidence = (cue < len(CUES)) | (prev_cue < len(CUES)) | (match_kinds > 0)

    mention_keys = combine_hashes(
        _hash_normalized_tokens(tokens, lowercase_hashes, shapes),
        text_ids.view(np.uint64),
    )
    is_linkable = (classes == _UNKNOWN) & (tokens.lengths >= _MIN_MENTION_LENGTH)
    shares_evidence = HashIndex(
        np.unique(mention_keys[has_evidence & is_linkable])
    ).holds(mention_keys)
    nodes = np.flatnonzero(
        ((shapes != _LOWER) & (classes == _UNKNOWN)) | has_evidence | shares_evidence
    )

    gaps = _gaps_before(tokens, nodes)
    attrs = _Nodes(
        *(
            values[nodes].astype(np.int64)
            for values in (shapes, classes, prev_classes, cue, prev_cue, match_kinds)
        )
    )
    mentions = np.flatnonzero(is_linkable[nodes])
    mentions = mentions[np.argsort(mention_keys[nodes[mentions]], kind="stable")]
    is_repeat = np.diff(mention_keys[nodes[mentions]]) == 0
    adjacent = np.flatnonzero(
        (np.diff(nodes) == 1) & (gaps[1:] <= _GAP_CLASSES.index(b"()"))
    )
    edges = [
        np.stack([adjacent, adjacent + 1]),
        np.stack([mentions[:-1][is_repeat], mentions[1:][is_repeat]]),
    ]

    features = _extract_features(
        tokens, nodes, attrs, gaps, lag(shapes, 0)[nodes], mentions, is_repeat
    )
    node_text_ids = text_ids[nodes]
    start, end = (
        converter.of_bytes(node_text_ids, offsets)
        for offsets in (starts[nodes], starts[nodes] + tokens.lengths[nodes])
    )
    return TokenGraph(
        Graph(
            features, _build_allowed_label_mask(tokens, nodes, attrs, content), edges
        ),
        node_text_ids,
        start,
        end,
        attrs.matched > 0,
    )


@dataclass(frozen=True)
class _Nodes:
    """Per-node attributes. `cue` is the type of cue preceding the token; `earlier_cue` is the previous token's `cue`."""

    shape: np.ndarray
    word_class: np.ndarray
    previous_class: np.ndarray
    cue: np.ndarray
    earlier_cue: np.ndarray
    matched: np.ndarray


class _OffsetConverter:
    """Converts between batch-wide byte offsets and per-text code point offsets."""

    def __init__(self, texts: Texts):
        self._trailing = np.flatnonzero(
            np.frombuffer(texts.content, np.uint8) & 0xC0 == 0x80
        )
        self._firsts = texts.bounds - np.searchsorted(self._trailing, texts.bounds)

    def of_bytes(self, text_ids: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        return (
            byte_offsets
            - np.searchsorted(self._trailing, byte_offsets)
            - self._firsts[text_ids]
        )

    def to_bytes(self, text_ids: np.ndarray, char_offsets: np.ndarray) -> np.ndarray:
        batch_offsets = char_offsets + self._firsts[text_ids]
        return batch_offsets + np.searchsorted(
            self._trailing - np.arange(len(self._trailing)), batch_offsets, side="right"
        )


def _tokenize(texts: Texts) -> Words:
    """Split texts into alphanumeric tokens, allowing single internal dots, hyphens and underscores."""
    token_mask = texts.map_bytes(LETTER_OR_DIGIT).view(bool).copy()
    token_mask[1:-1] |= (
        texts.map_bytes(_JOINER_TABLE).view(bool)[1:-1]
        & token_mask[:-2]
        & token_mask[2:]
    )
    return texts.words(token_mask)


def _compute_token_shapes(tokens: Words, content: np.ndarray) -> np.ndarray:
    """Return a bitmask of the character classes in each token. An initial capital has its own flag."""
    starts = tokens.starts.values
    flags = tokens.texts.map_bytes(_SHAPE_TABLE).copy()
    second_bytes = content[starts + 1]
    is_latin_capital = (content[starts] == _LATIN_LEAD) & (
        second_bytes <= _LAST_LATIN_CAPITAL
    )
    flags[starts[(flags[starts] == _UPPER) | is_latin_capital]] = _CAPITALISED
    return np.bitwise_or.reduceat(
        flags, np.column_stack([starts, starts + tokens.lengths]).ravel()
    )[::2]


def _hash_normalized_tokens(
    tokens: Words, lowercase_hashes: np.ndarray, shapes: np.ndarray
) -> np.ndarray:
    """Hash each token after lowercasing it and removing internal punctuation."""
    punctuated = np.flatnonzero(shapes & _JOINED)
    spans = zip(
        tokens.starts.values[punctuated].tolist(), tokens.lengths[punctuated].tolist()
    )
    stripped = [
        tokens.texts.content[start : start + length].translate(None, b"._-")
        for start, length in spans
    ]
    hashes = lowercase_hashes.copy()
    hashes[punctuated] = (
        Texts.of(pa.array(stripped, pa.binary()))
        .lower()
        .words(LETTER_OR_DIGIT)
        .hashes.values
    )
    return hashes


def _get_match_kinds(
    tokens: Words, converter: _OffsetConverter, matches: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return the 1-based `PATTERN_KINDS` index of the match that fully contains each token, or 0 if none does."""
    kinds = np.zeros(len(tokens.lengths), np.int8)
    spans = [
        (i, PATTERN_KINDS.index(kind) + 1, *offsets)
        for i, text_matches in enumerate(matches)
        for kind, *offsets in text_matches
    ]
    if spans:
        text_ids, kind, start, end = np.array(spans).T
        first = np.searchsorted(
            tokens.starts.values, converter.to_bytes(text_ids, start)
        )
        last = np.searchsorted(
            tokens.starts.values + tokens.lengths,
            converter.to_bytes(text_ids, end),
            side="right",
        )
        counts = np.maximum(last - first, 0)
        kinds[concat_ranges(first, counts)] = np.repeat(kind, counts)
    return kinds


def _gaps_before(tokens: Words, nodes: np.ndarray) -> np.ndarray:
    starts = tokens.starts.values
    prev_ends = np.where(nodes > 0, starts[nodes - 1] + tokens.lengths[nodes - 1], 0)
    gap_lengths = starts[nodes] - prev_ends
    gaps = np.where(nodes > 0, 0, _GAP_CLASS_TABLE[ord("\n")])
    gap_bytes = np.frombuffer(tokens.texts.content, np.uint8)[
        concat_ranges(prev_ends, gap_lengths)
    ]
    byte_classes = np.frombuffer(_GAP_CLASS_TABLE, np.uint8)[gap_bytes].astype(np.int64)
    np.maximum.at(gaps, np.repeat(np.arange(len(nodes)), gap_lengths), byte_classes)
    return gaps


def _extract_features(
    tokens: Words,
    nodes: np.ndarray,
    attrs: _Nodes,
    gaps: np.ndarray,
    prev_shapes: np.ndarray,
    mentions: np.ndarray,
    is_repeat: np.ndarray,
) -> np.ndarray:
    """Return one row of feature ids per template. Two templates are shared by all mentions of a token in a text."""
    lengths = tokens.lengths[nodes]
    has_key_prefix = _KEY_PREFIXES.holds(
        tokens.texts.hash_spans(tokens.starts.values[nodes], np.minimum(lengths, 4))
    )
    is_lowercase = attrs.shape == _LOWER
    is_continuation = (
        (gaps <= _GAP_CLASSES.index(b"()")) & (prev_shapes != _LOWER) & ~is_lowercase
    )
    cue_applies = (gaps == _GAP_CLASSES.index(b":=")) | ~is_lowercase
    effective_cue = np.minimum(
        np.where(cue_applies, attrs.cue, len(CUES)),
        np.where(is_continuation, attrs.earlier_cue, len(CUES)),
    )

    def min_over_mentions(values: np.ndarray) -> np.ndarray:
        result = values.astype(np.int64)
        group_starts = np.flatnonzero(
            np.concatenate([[True], ~is_repeat])[: len(mentions)]
        )
        group_mins = np.minimum.reduceat(result[mentions], group_starts)
        result[mentions] = np.repeat(
            group_mins, np.diff(group_starts, append=len(mentions))
        )
        return result

    templates = (
        attrs.shape * (len(_LENGTH_BIN_EDGES) + 1)
        + np.searchsorted(_LENGTH_BIN_EDGES, lengths, side="right"),
        attrs.word_class * 2 + (has_key_prefix & (lengths >= 16)),
        attrs.previous_class * len(_GAP_CLASSES) + gaps,
        attrs.cue * _NUM_SHAPES + attrs.shape,
        (is_continuation * _CUE_STATES + attrs.earlier_cue) * 2
        + (attrs.shape & _DIGIT > 0),
        effective_cue * 2 + is_lowercase,
        min_over_mentions(
            np.where(attrs.matched > 0, attrs.matched - 1, len(PATTERN_KINDS))
        ),
        min_over_mentions(effective_cue) * 2 + is_lowercase,
    )
    return np.stack(templates) + sizes_to_offsets(_TEMPLATE_SIZES)[:-1, None]


def _build_allowed_label_mask(
    tokens: Words, nodes: np.ndarray, attrs: _Nodes, content: np.ndarray
) -> np.ndarray:
    """Restrict matched tokens to one label: `handle` for email local parts, `none` for domains, otherwise `number`."""
    is_email = attrs.matched == PATTERN_KINDS.index("email") + 1
    is_local_part = content[tokens.starts.values[nodes] + tokens.lengths[nodes]] == ord(
        "@"
    )
    forced_labels = np.where(
        is_email,
        np.where(is_local_part, LABELS.index("handle"), 0),
        LABELS.index("number"),
    )
    return (attrs.matched == 0) | (forced_labels == np.arange(len(LABELS))[:, None])
