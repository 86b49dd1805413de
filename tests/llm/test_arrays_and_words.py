"""Test the NumPy helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from smelthouse.llm import word_cache
from smelthouse.llm.arrays import Lists, mix64
from smelthouse.llm.batches import slice_by_bytes
from smelthouse.llm.sets import Bitmap, build_parity_bitmaps
from smelthouse.llm.training import minimise
from smelthouse.llm.words import NOT_SPACE, HashIndex, Texts

FAST_SETTINGS = settings(deadline=None, database=None, max_examples=60)


@FAST_SETTINGS
@given(st.lists(st.text("ab é\x00\n", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = Texts.of(pa.array(texts, pa.string())).words(NOT_SPACE).hashes
    words_per_text = [text.encode().split() for text in texts]
    assert hashes.sizes.tolist() == [len(words) for words in words_per_text]
    pairs = set(
        zip(
            (word for words in words_per_text for word in words), hashes.values.tolist()
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@FAST_SETTINGS
@given(st.lists(st.none() | st.lists(st.integers(0, 5))))
def test_counted_returns_distinct_values_and_counts(lists):
    distinct, counts = Lists.from_arrow(pa.array(lists, pa.list_(pa.int64()))).counted()
    assert distinct.to_lists().tolist() == [
        sorted(set(values or [])) for values in lists
    ]
    assert counts.tolist() == [
        values.count(value) for values in lists for value in sorted(set(values or []))
    ]


@FAST_SETTINGS
@given(st.integers(0, 3000), st.integers(0, 3000), st.integers(0, 3000))
def test_bitmaps_give_lower_bound_on_symmetric_difference(
    num_left_only, num_shared, num_right_only
):
    items = mix64(np.arange(num_left_only + num_shared + num_right_only))
    left = items[: num_left_only + num_shared]
    right = items[num_left_only:]
    bitmaps = build_parity_bitmaps(
        Lists(
            np.concatenate([left, right]),
            np.array([0, len(left), len(left) + len(right)]),
        )
    )
    assert (
        Bitmap(bitmaps[0].as_py()).least_difference(Bitmap(bitmaps[1].as_py()))
        <= num_left_only + num_right_only
    )


def test_hash_index_handles_slot_collisions():
    indexed_hashes = np.array([9, 3, 2**64 - 1, 5, 3], np.uint64)
    query_hashes = np.array([3, 4, 5, 9, 10, 2**64 - 1, 2**63], np.uint64)
    assert HashIndex(indexed_hashes).positions(query_hashes).tolist() == [
        1,
        -1,
        3,
        0,
        -1,
        2,
        -1,
    ]
    assert not HashIndex(indexed_hashes[:0]).holds(query_hashes).any()


def test_slices_cover_all_rows_once():
    texts = pa.array(["x" * 30, None, "", "y" * 4, "z" * 4, "w" * 9])
    assert [
        row
        for row_slice in slice_by_bytes(texts, limit=10)
        for row in range(6)[row_slice]
    ] == list(range(6))
    assert not list(slice_by_bytes(texts[:0]))


def test_word_cache_returns_correct_ids_when_over_capacity(monkeypatch, rng):
    monkeypatch.setattr(word_cache, "_SLOT_BITS", 3)
    monkeypatch.setattr(word_cache, "_MOST_IDS", 50)
    cache = word_cache.WordCache(Lists.from_arrow)
    for _ in range(20):
        texts = [
            " ".join(str(rng.randrange(300)) for _ in range(rng.randrange(9)))
            for _ in range(4)
        ]
        ids = cache.ids(Texts.of(pa.array(texts)).words(NOT_SPACE))
        assert ids.to_lists().tolist() == [
            list(text.replace(" ", "").encode()) for text in texts
        ]


def test_optimiser_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert np.allclose(minimise(rosenbrock, np.zeros(2)), 1, atol=1e-4)
