"""Corpus-wide exact and fuzzy line deduplication.

Near-duplicate lines are found with a partition-based edit-distance join (Pass-Join; Li, Deng, Wang and Feng, VLDB
2012). Each line is split into `max_edits + 1` segments, so a similar line must contain at least one segment unchanged
near its original offset. Only lines that match on a segment are compared. Uses only built-in Spark functions.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from smelthouse.llm.batches import temp_column_name
from smelthouse.llm.buckets import join_bucket_entries, build_comparison_blocks
from smelthouse.llm.edit_distance import within_edit_distance
from smelthouse.operators.frames import union_all, with_column_no_pushdown
from smelthouse.operators.ranking import first_per_key
from smelthouse.storage.scratch import scratch_table

# Documents are keyed by id and text hash, so lines from different texts with the same id are kept apart.
_DOCUMENT_KEY_COLUMNS = ["doc_id", "version"]
_LINE_POSITION_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "line_no"]

_BLOCK_SIZE = 128
_FIRST_REACH = 4
_SEARCH_GROWTH_FACTOR = 16


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 16
) -> DataFrame:
    """Remove duplicate lines from `text` and add the counts `n_lines` and `n_removed`.

    A line is removed if it equals an earlier line, or if both have at least `min_length` code points and are within
    `max_edits` insertions, deletions and substitutions. Lines are ordered by `doc_id`, then by position in the
    document. They are split on line feeds and compared in full, regardless of length.

    Blank lines are preserved and not counted. Null text stays null. Rows with a null id are left unchanged and
    excluded from matching. Duplicate rows count as one document and get the same result; other rows that share an id
    are ordered by text hash. Other columns pass through, but existing `n_lines` and `n_removed` are overwritten.
    """
    if min_length <= max_edits:
        raise ValueError("min_length must exceed max_edits")
    distinct_lines = scratch_table(
        _get_first_occurrences(docs, max_edits, min_length), "lines"
    )
    entries = scratch_table(
        _with_text(
            _find_candidate_entries(distinct_lines, max_edits), distinct_lines, docs
        ),
        "similar-lines",
    )
    retained_lines = distinct_lines.join(
        _find_near_duplicate_lines(entries, max_edits), "line_id", "anti"
    )
    return _rebuild_texts(
        docs,
        retained_lines.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(collect_list("line_no")),
    )


def _get_first_occurrences(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the `line_id`, first position and blocking `keys` of each distinct line, without its text."""
    versioned_docs = with_column_no_pushdown(
        docs.select("doc_id", "text").dropna(), "version", xxhash64("text")
    )
    lines = versioned_docs.select(
        *_DOCUMENT_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = with_column_no_pushdown(
        lines.where(~_is_blank(col("line"))), "length", F.length("line")
    )
    blocking_keys = array(
        *_generate_blocking_keys(col("line"), col("length"), max_edits)
    )
    hashed_lines = lines.select(
        *_LINE_POSITION_COLUMNS,
        xxhash64("line").alias("digest_one"),
        xxhash64("length", "line").alias("digest_two"),
        when(col("length") >= min_length, blocking_keys).alias("keys"),
    )
    distinct_lines = first_per_key(
        hashed_lines, ["digest_one", "digest_two"], _LINE_POSITION_COLUMNS
    )
    return distinct_lines.select(
        monotonically_increasing_id().alias("line_id"), *_LINE_POSITION_COLUMNS, "keys"
    )


def _generate_blocking_keys(
    line: Column, length: Column, max_edits: int
) -> Iterator[Column]:
    """Yield hashes of the line's own segments, then of substrings that could match a segment of a similar line.

    Each hash includes the indexed line's length and the segment index. In a similar pair, the longer line probes for
    the shorter. It only needs to try shifts that allow one edit per preceding segment and leave no more edits than
    there are following segments.
    """
    num_segments = max_edits + 1
    probes = [
        (length_diff, shift, segment_idx)
        for length_diff in range(num_segments)
        for segment_idx in range(num_segments)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_edits - segment_idx
    ]
    for length_diff, shift, segment_idx in sorted(
        probes, key=lambda probe: probe[:2] != (0, 0)
    ):
        indexed_length = (length - length_diff).cast("long")
        start, end = (
            (indexed_length * boundary / num_segments).cast("int")
            for boundary in (segment_idx, segment_idx + 1)
        )
        yield xxhash64(
            indexed_length,
            lit(segment_idx),
            substr(line, start + shift + 1, end - start),
        )


def _find_candidate_entries(distinct_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the bucket entries whose blocking key is a segment of one line and also occurs in another."""
    entries = distinct_lines.select(
        "line_id", posexplode("keys").alias("number", "key")
    )
    entries = entries.select(
        "key", "line_id", (col("number") <= max_edits).alias("is_segment")
    )
    buckets = entries.groupBy("key").agg(
        count("*").alias("members"), F.max("is_segment").alias("is_indexed")
    )
    return join_bucket_entries(
        buckets.where("members > 1 AND is_indexed").drop("is_indexed"),
        entries,
        "line_id",
    )


def _with_text(
    entries: DataFrame, distinct_lines: DataFrame, docs: DataFrame
) -> DataFrame:
    """Add the line's position (`place`) and text (`line`) to each entry."""
    positioned_entries = entries.join(
        distinct_lines.select("line_id", *_LINE_POSITION_COLUMNS), "line_id"
    )
    entries_by_doc = positioned_entries.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        collect_set(struct(*entries.columns, "line_no")).alias("entries")
    )
    texts = docs.select("doc_id", xxhash64("text").alias("version"), "text")
    joined = with_column_no_pushdown(
        texts.join(entries_by_doc.hint("shuffle_hash"), _DOCUMENT_KEY_COLUMNS),
        "lines",
        split("text", "\n"),
    )
    joined = joined.select(*_DOCUMENT_KEY_COLUMNS, "lines", inline("entries"))
    line = get("lines", "line_no").alias("line")
    return joined.select(
        *entries.columns, struct(*_LINE_POSITION_COLUMNS).alias("place"), line
    ).distinct()


def _find_near_duplicate_lines(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the `line_id` of each line that shares a blocking key with an earlier line within `max_edits`.

    One match is enough, so the search short-circuits and never materializes pairs. In large buckets, each line is
    first compared with a few blocks; only unmatched lines are retried against more, until all blocks are covered.
    """

    def is_earlier_match(other: Column) -> Column:
        is_candidate = (other.is_segment | col("is_segment")) & (
            other.place < col("place")
        )
        return is_candidate & within_edit_distance(col("line"), other.line, max_edits)

    is_duplicate = exists("members", is_earlier_match)
    entry = struct("line_id", "is_segment", "place", "line")
    active_entries = entries.withColumns(
        {"seekers": col("members"), "seeks": lit(True)}
    )
    duplicate_dfs, search_limit = [], _FIRST_REACH
    while True:
        blocks = build_comparison_blocks(
            active_entries, entry, col("seeks"), "line_id", _BLOCK_SIZE, search_limit
        )
        blocks_by_line = blocks.select(
            "is_whole", "members", inline("seekers")
        ).groupBy("line_id")
        results = scratch_table(
            blocks_by_line.agg(
                F.max(is_duplicate).alias("repeats"),
                F.min("is_whole").alias("is_whole"),
            ),
            "edits",
        )
        duplicate_dfs.append(results.where("repeats").select("line_id"))
        pending_lines = results.where("NOT repeats AND NOT is_whole").select(
            "line_id", lit(True).alias("seeks")
        )
        if pending_lines.isEmpty():
            return union_all(duplicate_dfs)
        active_entries = _filter_to_pending_buckets(
            entries.where(col("members") > search_limit * _BLOCK_SIZE), pending_lines
        )
        search_limit *= _SEARCH_GROWTH_FACTOR


def _filter_to_pending_buckets(
    entries: DataFrame, pending_lines: DataFrame
) -> DataFrame:
    flagged_entries = entries.join(pending_lines, "line_id", "left")
    buckets = (
        flagged_entries.where("seeks")
        .groupBy("key", "members")
        .agg(count("*").alias("seekers"))
    )
    return join_bucket_entries(buckets, flagged_entries.drop("members"), "line_id")


def _rebuild_texts(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rebuild each document's text from its blank lines and the line numbers listed for it in `kept`."""
    doc_id_col, version_col, line_nos_col, lines_col, blanks_col = temp_cols = [
        temp_column_name() for _ in range(5)
    ]
    join_condition = (col("doc_id") == col(doc_id_col)) & (
        xxhash64("text") == col(version_col)
    )
    joined = docs.join(
        kept.toDF(doc_id_col, version_col, line_nos_col).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    joined = with_column_no_pushdown(joined, lines_col, split("text", "\n"))
    blank_line_nos = transform(
        lines_col, lambda line, line_no: when(_is_blank(line), line_no)
    )
    joined = with_column_no_pushdown(joined, blanks_col, array_compact(blank_line_nos))

    retained_line_nos = coalesce(line_nos_col, array().cast("array<int>"))
    n_lines = coalesce(array_size(lines_col) - array_size(blanks_col), lit(0))
    n_removed = when(isnull("doc_id"), 0).otherwise(
        n_lines - array_size(retained_line_nos)
    )
    output_lines = transform(
        sort_array(concat(retained_line_nos, blanks_col)),
        lambda line_no: get(lines_col, line_no),
    )
    text = when(n_removed > 0, array_join(output_lines, "\n")).otherwise(col("text"))
    return joined.withColumns(
        {"text": text, "n_lines": n_lines, "n_removed": n_removed}
    ).drop(*temp_cols)


def _is_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\r\f\v")) == ""
