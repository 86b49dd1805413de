"""Tests for WARC archives, using exact round trips and a Zstandard decoder without seek table support."""

import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql.functions import col, lit

from smelthouse.llm import jobs
from smelthouse.llm.seekable import CorruptBundleError, SeekableReader, SeekableWriter
from smelthouse.llm.warc import (
    read_archive,
    read_index,
    resolve_revisits,
    write_archive,
)
from tests.llm.support import EDGE_CASE_TEXTS, prose, run_named_query
from tests.support import assert_rows_equal


def create_pages_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "page_id long, url string, html string"
    ).repartition(3, "page_id")


def bundle(*frames: bytes) -> bytes:
    stream = io.BytesIO()
    writer = SeekableWriter(stream, 3)
    for frame in frames:
        writer.add_frame(frame)
    writer.finish()
    return stream.getvalue()


def test_frames_support_random_access_and_streaming_reads():
    content = bundle(b"first", b"", b"third" * 1000)
    reader = SeekableReader(io.BytesIO(content))
    assert [reader.frame(i) for i in (2, 0, 1)] == [b"third" * 1000, b"first", b""]
    assert content.endswith(struct.pack("<IBI", 3, 0x80, 0x8F92EAB1))
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
        == b"first" + b"third" * 1000
    )


@pytest.mark.parametrize("place", [10, -1, -9, -12, -20, -29])
def test_corrupt_bundle_raises_error(place):
    # One byte is deliberately corrupted for the test.
    content = bytearray(bundle(b"some content"))
    content[place] ^= 0x10
    with pytest.raises(CorruptBundleError):
        SeekableReader(io.BytesIO(content)).frame(0)


def test_archived_pages_matches_sql_on_duplicates_and_edge_cases(
    spark, tmp_path, as_if_large
):
    # Synthetic page content that mimics the boundary between two WARC records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    payloads = [
        *EDGE_CASE_TEXTS,
        "a" * 999,
        "a" * 1000,
        "é" * 500,
        fake_boundary * 40,
    ] * 3 + ["hot" * 400] * 300
    rows = [
        (i * 7 % 1000, None if i % 5 else "http://a.example/", html)
        for i, html in enumerate(payloads)
    ]
    create_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual_df = jobs.archived_pages(spark, str(tmp_path), f"{tmp_path}/an archive")
    assert_rows_equal(actual_df, run_named_query(str(tmp_path), "archived_pages"))


def test_round_trip_preserves_all_rows_and_payloads(spark, rng, tmp_path):
    long_text = prose(rng, 200_000)
    rows = [
        (1, "http://a.example/?q=%20", long_text),
        (2, None, long_text),
        (2, None, long_text),
        (None, "u", long_text),
        (3, "", None),
    ]
    extra_columns = {"payload": lit("mine"), "refers_to": lit(1)}
    write_archive(
        create_pages_df(spark, [*rows, (4, "é \r\nX: y", "")]).withColumns(
            extra_columns
        ),
        str(tmp_path),
    )
    records_df = resolve_revisits(read_archive(spark, str(tmp_path)), "payload")
    actual_df = records_df.select(
        "page_id", "url", col("payload").cast("string"), "refers_to_page"
    )
    expected = [
        (page_id, url, html or "", 2 if page_id in (1, None) else None)
        for page_id, url, html in rows
    ]
    assert_rows_equal(actual_df, [*expected, (4, "%C3%A9%20%0D%0AX:%20y", "", None)])


def test_index_lookup_reads_only_the_matching_frame(spark, rng, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id}", prose(rng, 100))
        for page_id in range(200)
    ]
    write_archive(
        create_pages_df(spark, rows),
        str(tmp_path),
        frame_bytes=4000,
        bundle_bytes=10_000,
    )
    index_df = read_index(spark, str(tmp_path))
    assert index_df.select("bundle").distinct().count() > 3
    entry = index_df.where("frame > 0 AND offset > 0").first()
    with open(tmp_path / "bundles" / entry.bundle, "r+b") as file:
        record = SeekableReader(file).frame(entry.frame)[
            entry.offset : entry.offset + entry.length
        ]
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{entry.record_id}>".encode()
        )
        assert record.endswith(rows[entry.page_id][2].encode() + b"\r\n\r\n")
        # The bundle's first frame is deliberately corrupted for the test.
        file.seek(0)
        file.write(bytes(50))
    record_ids_df = spark.createDataFrame(
        [(entry.record_id,), ("unknown",)], "record_id string"
    )
    fetched_df = read_archive(spark, str(tmp_path), record_ids_df)
    assert_rows_equal(
        fetched_df.select("page_id", "url", col("payload").cast("string")),
        [rows[entry.page_id]],
    )


def test_bundle_names_are_deterministic(spark, rng, tmp_path):
    pages_df = create_pages_df(
        spark, [(page_id, None, prose(rng, 20)) for page_id in range(30)]
    ).sortWithinPartitions("page_id")
    for name in ("first", "second"):
        write_archive(
            pages_df, str(tmp_path / name), fetched_at=datetime(2026, 1, 1, tzinfo=UTC)
        )
    first, second = (
        {path.name for path in (tmp_path / name / "bundles").iterdir()}
        for name in ("first", "second")
    )
    assert first == second and all(name.endswith(".warc.zst") for name in first)


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archived_pages(spark, str(tmp_path)).isEmpty()
