"""Batched segmentation of words into SentencePiece pieces, using the Viterbi algorithm in numpy.

Words of equal length form a matrix and are processed together, one character per step. At each step, the hashes of
all substrings that end there are looked up in the vocabulary, and a vectorised argmax picks each word's best last
piece, which is stored as a backpointer.

In a unigram model, a path's score is the sum of its piece scores. BPE scores are merge priorities, so maximising
their sum does not give the BPE encoding. However, a sequence of pieces is the BPE encoding of its text if and only
if every adjacent pair is the encoding of its own text (Berglund and van der Merwe, 2023). BPE transitions are
therefore restricted to such pairs, which leaves a single path: the one that merging would produce.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from smelthouse.llm.arrays import Lists, sizes_to_offsets, mix64
from smelthouse.llm.piece_vocabulary import Vocabulary, to_code_points, extend
from smelthouse.llm.words import HashIndex

# SentencePiece scores an unknown character this far below the least likely piece.
_UNKNOWN_PENALTY = 10
_WORDS_PER_BATCH = 4096
_PAIR_CACHE_BITS = 20


class Segmenter:
    """Encodes normalised words, in which `▁` represents a space."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unknown = vocabulary.processor.unk_id()
        self._longest = int(vocabulary.lengths[vocabulary.normal_ids].max())
        self._lengths = vocabulary.lengths.copy()
        self._scores = vocabulary.scores.copy()
        self._lengths[self._unknown] = 1
        self._scores[self._unknown] = (
            vocabulary.scores[vocabulary.normal_ids].min() - _UNKNOWN_PENALTY
        )
        self._merges = _MergeOrder(vocabulary) if vocabulary.is_bpe else None
        chars = to_code_points(
            pa.array(
                [vocabulary.pieces[piece_id] for piece_id in vocabulary.normal_ids]
            )
        )
        self._joinable = HashIndex(
            np.unique(_hash_bigrams(mix64(chars.values))[np.diff(chars.owners) == 0])
        )

    def encode(self, words: pa.Array) -> Lists:
        """Return the piece ids of each word."""
        chars = to_code_points(words)
        char_hashes = mix64(chars.values)
        # No piece can span a bigram absent from the vocabulary, so split there into short, independent segments.
        splits = np.union1d(
            chars.bounds,
            np.flatnonzero(~self._joinable.holds(_hash_bigrams(char_hashes))) + 1,
        )
        starts, lengths = splits[:-1], np.diff(splits)

        ids_by_end = np.full(len(char_hashes), -1, np.int32)
        for length in np.unique(lengths):
            bucket_starts = starts[lengths == length]
            for offset in range(0, len(bucket_starts), _WORDS_PER_BATCH):
                positions = (
                    bucket_starts[offset : offset + _WORDS_PER_BATCH]
                    + np.arange(length)[:, None]
                )
                ids_by_end[positions] = self._trace_back(
                    self._backpointers(char_hashes[positions])
                )
        ids = Lists(ids_by_end, chars.bounds).where(ids_by_end >= 0)
        return self._spell_unknown(ids, chars.values[ids_by_end == self._unknown])

    def _backpointers(self, char_hashes: np.ndarray) -> np.ndarray:
        """Run the Viterbi forward pass on a matrix with one column per word.

        Row n of the result holds the last piece of the best path over the first n characters.
        """
        length, count = char_hashes.shape
        best_scores = np.zeros((length + 1, count))
        backpointers = np.full((length + 1, count), self._unknown, np.int32)
        hashes = np.zeros((0, count), np.uint64)
        seed = np.zeros((1, count), np.uint64)
        word_indices = np.arange(count)
        for end in range(1, length + 1):
            starts = slice(max(end - self._longest, 0), end)
            hashes = extend(
                np.concatenate([hashes, seed])[-self._longest :], char_hashes[end - 1]
            )
            piece_ids = self._vocabulary.ids_of(hashes)
            piece_ids[-1, piece_ids[-1] < 0] = self._unknown
            is_valid = piece_ids >= 0
            if self._merges:
                is_valid[is_valid] = self._merges.keeps_apart(
                    backpointers[starts][is_valid], piece_ids[is_valid]
                )
            path_scores = np.where(
                is_valid, best_scores[starts] + self._scores[piece_ids], -np.inf
            )
            best = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best, word_indices],
                piece_ids[best, word_indices],
            )
        return backpointers

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        """Return the best paths, with each piece id at the position of its last character and -1 elsewhere."""
        paths = np.full(backpointers.shape, -1, np.int32)
        word_indices = np.arange(backpointers.shape[1])
        ends = np.full(len(word_indices), len(backpointers) - 1)
        while len(word_indices):
            paths[ends, word_indices] = piece_ids = backpointers[ends, word_indices]
            ends = ends - self._lengths[piece_ids]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return paths[1:]

    def _spell_unknown(self, ids: Lists, unknown_chars: np.ndarray) -> Lists:
        """Apply UTF-8 byte fallback to unknown characters. Without byte pieces, collapse each run to one unknown id."""
        is_unknown = ids.values == self._unknown
        if not len(self._vocabulary.byte_ids):
            return ids.where(~is_unknown | ids.run_starts(is_unknown))
        sizes = np.ones(len(is_unknown), np.int64)
        sizes[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        expanded_ids = np.repeat(ids.values, sizes)
        utf8_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        expanded_ids[expanded_ids == self._unknown] = self._vocabulary.byte_ids[
            utf8_bytes
        ]
        return Lists(expanded_ids, sizes_to_offsets(sizes)).joined(ids.bounds)


class _MergeOrder:
    """The BPE merge history of each piece: the merge priority and the first and last sub-piece at every step."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        ids = {
            vocabulary.pieces[piece_id]: piece_id
            for piece_id in vocabulary.normal_ids.tolist()
        }
        priorities = dict(zip(ids, vocabulary.scores[vocabulary.normal_ids].tolist()))
        unk_id = vocabulary.processor.unk_id()
        pieces = vocabulary.pieces
        empty_history = [(-np.inf, "", "")]
        histories = [
            _trace_merges(piece, priorities) if piece in ids else empty_history
            for piece in pieces
        ]

        self._start = sizes_to_offsets([len(history) for history in histories])[:-1]
        priority, first, last = zip(
            *(step for history in histories for step in history)
        )
        self._priority = np.array(priority)
        self._first, self._last = (
            np.array([ids.get(piece, unk_id) for piece in parts])
            for parts in (first, last)
        )
        self._is_reachable = np.array(
            [steps[-1][1] in (piece, "") for steps, piece in zip(histories, pieces)]
        )
        self._verdicts = np.full(2**_PAIR_CACHE_BITS, -1, np.int64)

    def keeps_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's text as exactly those two pieces. Recent results are cached."""
        keys = left.astype(np.int64) << 31 | right
        slots = (mix64(keys) >> np.uint64(64 - _PAIR_CACHE_BITS)).view(np.int64)
        cached = self._verdicts[slots]
        misses = np.flatnonzero(cached >> 1 != keys)
        if len(misses):
            self._verdicts[slots[misses]] = cached[misses] = keys[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return cached & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority, and return true where no merge across their boundary comes first."""
        is_valid = self._is_reachable[right]
        pending = np.flatnonzero(is_valid)
        left_step = self._start[left[pending]]
        right_step = self._start[right[pending]]
        while len(pending):
            boundary_ids = self._vocabulary.ids_of_joined(
                self._last[left_step], self._first[right_step]
            )
            boundary_score = np.where(
                boundary_ids >= 0, self._vocabulary.scores[boundary_ids], -np.inf
            )
            left_score = self._priority[left_step]
            right_score = self._priority[right_step]
            # Break priority ties in favour of the leftmost merge.
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            pending = pending[is_active]
            left_step = left_step[is_active]
            right_step = right_step[is_active]
        return is_valid


def _trace_merges(
    piece: str, priorities: dict[str, float]
) -> list[tuple[float, str, str]]:
    """Return (priority, first part, last part) before each merge, plus a final entry once no merges remain."""
    parts, history = list(piece), []
    while True:
        pair_priorities = [
            priorities.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        max_priority = max(pair_priorities, default=-np.inf)
        history.append((max_priority, parts[0], parts[-1]))
        if max_priority == -np.inf:
            return history
        index = pair_priorities.index(max_priority)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


def _hash_bigrams(char_hashes: np.ndarray) -> np.ndarray:
    return extend(char_hashes[:-1], char_hashes[1:])
