"""Test line deduplication and edit distance against brute-force implementations."""

import pytest
from pyspark.sql.functions import col, lit

from smelthouse.llm import line_dedup
from smelthouse.llm.edit_distance import within_edit_distance
from smelthouse.llm.line_dedup import deduplicate_lines
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents, prose
from tests.support import assert_rows_equal, plan


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, line: str, num_edits: int, alphabet: str = "abé🙂") -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", *alphabet])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def brute_force_line_dedup(texts, max_edits, min_length):
    def is_duplicate(line, seen_line):
        is_comparable = (
            min(len(line), len(seen_line)) >= min_length
            and abs(len(line) - len(seen_line)) <= max_edits
        )
        return (
            line == seen_line
            or is_comparable
            and distance(line, seen_line) <= max_edits
        )

    seen_lines, results = [], {}
    for doc_id, text in enumerate(texts):
        kept_lines, num_lines, num_removed = [], 0, 0
        for line in (text or "").split("\n"):
            is_blank = not line.strip(" \t\r\f\v")
            if not is_blank and any(
                is_duplicate(line, seen_line) for seen_line in seen_lines
            ):
                num_removed += 1
            else:
                kept_lines.append(line)
            if not is_blank:
                num_lines += 1
                seen_lines.append(line)
        results[doc_id] = (
            None if text is None else "\n".join(kept_lines),
            num_lines,
            num_removed,
        )
    return results


def test_bit_parallel_edit_distance_matches_dynamic_programming(spark, rng):
    lines = [
        "".join(
            rng.choices(rng.choice(["ab", "abé🙂"]), k=rng.choice([0, 1, 3, 9, 20, 70]))
        )
        for _ in range(1500)
    ]
    pairs = [(line, apply_random_edits(rng, line, rng.randrange(9))) for line in lines]
    bounds = (0, 1, 2, 3, 6)
    pairs_df = spark.createDataFrame([*pairs, (None, "a")], "one string, other string")
    result = pairs_df.select(
        *(
            within_edit_distance(col("one"), col("other"), bound).alias(f"b{bound}")
            for bound in bounds
        )
    )
    expected = [
        tuple(edits <= bound for bound in bounds)
        for edits in (distance(*pair) for pair in pairs)
    ]
    assert [tuple(row) for row in result.collect()] == [
        *expected,
        (None,) * len(bounds),
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_line_dedup_matches_brute_force(spark, rng, max_edits):
    base_lines = [
        "".join(rng.choices("abcé🙂 ", k=rng.randint(2, 24))) for _ in range(30)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randrange(6))
        for _ in range(240)
    ]
    texts = [
        "\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)
    ] + EDGE_CASE_TEXTS
    result = deduplicate_lines(make_documents(spark, texts), max_edits, min_length=5)
    assert collect_by_id(
        result, "text", "n_lines", "n_removed"
    ) == brute_force_line_dedup(texts, max_edits, 5)


def test_searches_all_blocks_of_large_bucket(spark, rng, monkeypatch, as_if_large):
    monkeypatch.setattr(line_dedup, "_BLOCK_SIZE", 2)
    texts = [f"the same long beginning {rng.randrange(10**5):05}" for _ in range(150)]
    expected = brute_force_line_dedup(texts, 2, 16)
    assert 20 < sum(num_removed for *_, num_removed in expected.values()) < 130
    assert (
        collect_by_id(
            deduplicate_lines(make_documents(spark, texts)),
            "text",
            "n_lines",
            "n_removed",
        )
        == expected
    )


def test_long_lines_are_compared_without_truncation(spark, rng):
    line = prose(rng, 20_000)
    texts = [
        line,
        "#" + line[1:-1] + "#",
        line[:-3] + "@@@",
        "%" + line[1:9000] + "%" + line[9001:-1] + "%",
    ]
    assert collect_by_id(
        deduplicate_lines(make_documents(spark, texts)), "n_removed"
    ) == {0: 0, 1: 1, 2: 0, 3: 0}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = make_documents(
        spark,
        ["a\nb\n\na", "a\nb\n\na", "a\nc", "b\nd", "a\na", None],
        [1, 1, 2, 2, None, 3],
    )
    extra_columns = {
        name: lit("mine") for name in ("version", "line", "keys", "odd.name", "n_lines")
    }
    result = deduplicate_lines(docs.withColumns(extra_columns))
    expected = [(1, "a\nb\n", 3, 1)] * 2 + [
        (2, "c", 2, 1),
        (2, "d", 2, 1),
        (None, "a\na", 2, 0),
        (3, None, 0, 0),
    ]
    assert_rows_equal(
        result,
        [(doc_id, text, *["mine"] * 4, *counts) for doc_id, text, *counts in expected],
    )
    assert not any(
        operator in plan(result) for operator in ("Python", "Pandas", "MapInArrow")
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines(make_documents(spark, [])).isEmpty()
