"""Split tokenised documents into training sequences with power-of-two lengths.

Implements dataset decomposition (Pouransari et al., 2024). Each sequence is a contiguous chunk of one document, so
attention never crosses document boundaries. Sequences in a batch have the same length, so no padding is needed.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    get,
    lit,
    row_number,
    shiftleft,
    shiftright,
    xxhash64,
)
from tokenizers import Tokenizer

from smelthouse.functions.constants import typed_literal
from smelthouse.llm.arrays import Lists, sizes_to_offsets
from smelthouse.llm.batches import (
    BatchColumns,
    map_batches,
    slice_by_bytes,
    temp_column_name,
)
from smelthouse.llm.word_cache import WordCache
from smelthouse.llm.words import NOT_SPACE, Texts
from smelthouse.session import shuffle_partitions

_MAX_SHARD_BITS = 16
_WHITESPACE_PROBE = " It's  one\ttest,\r\n\x0b\x0c 12 3 ! ? o n e\n"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenise each document and split it into chunks, without a shuffle.

    Each text is encoded with the given `tokenizers` file, without special tokens, and `end_id` is appended. The
    tokens are split into as many chunks of `max_length` as fit, then one chunk per set bit of the remainder, longest
    first. The output columns are `doc_id`, `start`, `length`, `doc_tokens` and `ids`. `ids` holds the chunk's token
    ids as little-endian unsigned 32-bit integers, and `start` is its token offset in the document.

    A null or empty text produces one chunk containing only `end_id`. Each row is a separate document, even if its id
    is null or duplicated. Other columns are ignored. `tokenizer_path` only needs to be readable from the driver.
    """
    _require_power_of_two(max_length, "max_length")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[BatchColumns]:
        encode = _build_encoder(definition.value)
        for rows in slice_by_bytes(batch["text"]):
            ids = encode(batch["text"][rows].fill_null(""))
            tokens = Lists(
                np.insert(ids.values, ids.bounds[1:], end_id).astype("<u4"),
                sizes_to_offsets(ids.sizes + 1),
            )
            lengths = split_into_powers_of_two(tokens.sizes, max_length)
            chunks = Lists(tokens.values, sizes_to_offsets(lengths.values))
            doc_idx = lengths.owners
            starts = chunks.bounds[:-1] - tokens.bounds[doc_idx]
            yield batch["doc_id"][rows].take(
                doc_idx
            ), starts, chunks.sizes, tokens.sizes[doc_idx], chunks.to_binary()

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return map_batches(
        texts,
        chunk_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def split_into_powers_of_two(totals: np.ndarray, max_length: int) -> Lists:
    """Decompose each total into the fewest powers of two no larger than `max_length`, in descending order."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = totals[:, None] // powers
    counts[:, 1:] %= 2
    return Lists(
        np.repeat(np.tile(powers, len(totals)), counts.ravel()),
        sizes_to_offsets(counts.sum(axis=1)),
    )


def bucket_by_length(chunks: DataFrame, batch_tokens: int = 2**16) -> DataFrame:
    """Treat each chunk as a sequence and add `sequence_id`, `offset` (always 0), `bucket` and `batch` columns.

    Bucket b holds sequences of 2 ** b tokens. Sequence ids are consecutive from 0, ordered by bucket and then in a
    deterministic pseudorandom order. `batch` starts at 0 in each bucket, and all but the last batch of a bucket hold
    `batch_tokens` tokens. Input columns are preserved unless they share a name with a new column.

    Rows are ordered by their hash, whose leading bits split each bucket into balanced shards without sampling.
    `chunks` is scanned twice: once to count the rows per shard, and once to number them in a single shuffle.
    """
    _require_power_of_two(batch_tokens, "batch_tokens")
    shard_bits = min(
        (4 * shuffle_partitions(chunks.sparkSession)).bit_length(), _MAX_SHARD_BITS
    )
    hash_col = temp_column_name()
    shard_col = temp_column_name()
    chunks = chunks.withColumn(hash_col, xxhash64("*")).withColumn(
        "bucket", bit_count(col("length") - 1)
    )
    leading_bits = (shiftright(hash_col, 64 - shard_bits) + 2 ** (shard_bits - 1)).cast(
        "int"
    )
    chunks = chunks.withColumn(
        shard_col, shiftleft("bucket", shard_bits) + leading_bits
    )

    shards, sizes = (
        column.to_numpy()
        for column in chunks.groupBy(shard_col).count().toArrow().columns
    )
    shard_offsets = typed_literal(
        sizes_to_offsets(np.bincount(shards, sizes)).tolist(), "array<long>"
    )
    idx_in_shard = (
        row_number().over(
            Window.partitionBy(shard_col).orderBy(hash_col, "doc_id", "start")
        )
        - 1
    )
    sequences = chunks.withColumn(
        "sequence_id", get(shard_offsets, shard_col) + idx_in_shard
    ).drop(hash_col, shard_col)

    idx_in_bucket = col("sequence_id") - get(
        shard_offsets, shiftleft("bucket", shard_bits)
    )
    batch = shiftright(idx_in_bucket * col("length"), batch_tokens.bit_length() - 1)
    return sequences.withColumns({"offset": lit(0).cast("long"), "batch": batch})


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> Callable[[pa.Array], Lists]:
    """Build a function that encodes texts as token ids, caching by word if the tokenizer discards whitespace."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> Lists:
        encoded = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return Lists(
            np.fromiter(chain.from_iterable(encoded), np.int32),
            sizes_to_offsets([len(ids) for ids in encoded]),
        )

    text_ids, word_ids = (
        encode(pa.array(texts)).values
        for texts in ([_WHITESPACE_PROBE], _WHITESPACE_PROBE.split())
    )
    if not np.array_equal(text_ids, word_ids):
        return encode
    cache = WordCache(encode)
    return lambda texts: cache.ids(Texts.of(texts).words(NOT_SPACE))


def _require_power_of_two(value: int, name: str) -> None:
    if value < 1 or value & (value - 1):
        raise ValueError(f"{name} must be a power of two")
