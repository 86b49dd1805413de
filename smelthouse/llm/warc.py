"""Write and read archives of web pages, stored as WARC records in seekable Zstandard bundles.

An archive is a directory. `bundles` contains `.warc.zst` files, each with records grouped into independent frames
and a trailing seek table. `index` is a Parquet table that maps every record id to its bundle, frame and offset
within that frame, so fetching a record decompresses only one frame.

Executors write the bundles directly through Arrow file systems (a shared mount, HDFS, S3 or GCS). A bundle is named
by its content hash, and becomes part of the archive only once Spark commits the index rows that reference it. A
failed or retried task can therefore leave an orphan file, but cannot corrupt the archive.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from smelthouse.llm.batches import BatchColumns, map_partitions, slice_by_bytes
from smelthouse.llm.seekable import SeekableReader, SeekableWriter
from smelthouse.llm.warc_records import Record, format_record, parse_record
from smelthouse.operators.joins import lookup
from smelthouse.session import shuffle_partitions
from smelthouse.storage.files import HadoopFileSystem
from smelthouse.storage.scratch import scratch_table

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
RECORD_SCHEMA = (
    "record_id string, page_id long, url string, refers_to string, payload_digest string, payload_bytes long,"
    " payload binary"
)


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    frame_bytes: int = 2**17,
    bundle_bytes: int = 2**30,
    zstd_level: int = 3,
) -> None:
    """Write a new archive with one record per row of `pages`, which must have `page_id`, `url` and `html`.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id is stored as a response, and the others as revisits that refer to it.
    A null id or URL is read back as null. Record ids are derived from the row, so duplicate rows get the same id.
    Other columns are ignored. A frame is closed once it reaches `frame_bytes`, and a record never spans frames.
    """
    archive_uri = HadoopFileSystem(pages.sparkSession, path).absolute(path)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["payload"])
        )
        records = chain.from_iterable(
            map(Record, *(column.tolist() for column in chunk.columns))
            for chunk in chunks
        )
        frames = _group_into_frames(records, date, frame_bytes)
        for first_frame in frames:
            yield _write_bundle(
                chain([first_frame], frames), archive_uri, bundle_bytes, zstd_level
            )

    records = _with_revisits(_build_response_records(pages), min_revisit_bytes).select(
        *Record._fields
    )
    map_partitions(records, write_bundles, INDEX_SCHEMA).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's index of record locations, with the columns of `INDEX_SCHEMA`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_archive(
    spark: SparkSession, path: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, with the columns of `RECORD_SCHEMA` plus `record_type`.

    A revisit's `payload` is null. If `keys_df` is given, with a `record_id` or `page_id` column, only the matching
    records are returned and only their frames are read.
    """
    archive_uri = HadoopFileSystem(spark, path).absolute(path)

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        fs, bundle_dir = _resolve_bundle_dir(archive_uri)
        locations = chain.from_iterable(
            zip(*(column.tolist() for column in batch.columns)) for batch in batches
        )
        for bundle, bundle_locations in groupby(locations, itemgetter(0)):
            with fs.open_input_file(f"{bundle_dir}/{bundle}") as file:
                reader = SeekableReader(file)
                for frame_index, frame_locations in groupby(
                    bundle_locations, itemgetter(1)
                ):
                    content = reader.frame(frame_index)
                    records = [
                        parse_record(content, offset)[0]
                        for *_, offset in frame_locations
                    ]
                    yield [list(column) for column in zip(*records)]

    index = read_index(spark, path)
    if keys_df is not None:
        index = lookup(index, keys_df, keys_df.columns, "semi")
    locations = index.select("bundle", "frame", "offset")
    # Repartition explicitly, or Spark would size tasks by these small index rows, not the records they point to.
    locations = locations.repartitionByRange(
        shuffle_partitions(spark), "bundle", "frame"
    )
    records = map_partitions(
        locations.sortWithinPartitions(*locations.columns), read_frames, RECORD_SCHEMA
    )
    return records.withColumn(
        "record_type", when(isnull("refers_to"), "response").otherwise("revisit")
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from the response it refers to, and add that page's id as `refers_to_page`.

    `records` is scanned multiple times.
    """
    revisits = records.where("refers_to IS NOT NULL").drop(*columns)
    responses = records.where("refers_to IS NULL")
    targets = responses.select("record_id", "page_id", *columns).toDF(
        "refers_to", "refers_to_page", *columns
    )
    targets = lookup(targets, revisits, ["refers_to"], "semi").distinct()
    return responses.unionByName(
        lookup(revisits, targets, ["refers_to"]), allowMissingColumns=True
    )


def _build_response_records(pages: DataFrame) -> DataFrame:
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    df = df.withColumns(
        {
            "payload_digest": sha1("payload"),
            "payload_bytes": length("payload").cast("long"),
        }
    )
    return df.withColumn(
        "record_id", _uuid(to_json(struct("page_id", "url", "payload_digest")))
    )


def _uuid(name: Column) -> Column:
    """Return a name-based UUID (version 8, from SHA-256) as a URN."""
    return regexp_replace(
        sha2(name, 256),
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "urn:uuid:$1-$2-8$3-8$4-$5",
    )


def _with_revisits(responses: DataFrame, min_bytes: int) -> DataFrame:
    """Add `refers_to` for duplicate payloads. SHA-1 collisions can be forged, so a second hash must also match."""
    dedup_keys = ["payload_digest", "second_digest"]
    eligible = responses.where(col("payload_bytes") >= min_bytes).withColumn(
        "second_digest", xxhash64("payload")
    )
    eligible = scratch_table(
        eligible.select("record_id", "page_id", *dedup_keys), "payloads"
    )
    target = F.max(struct("page_id", "record_id"))["record_id"]
    dupes = (
        eligible.groupBy(*dedup_keys)
        .agg(target.alias("refers_to"), count("*").alias("pages"))
        .where("pages > 1")
    )
    revisits = lookup(eligible, dupes, dedup_keys, "inner").where(
        "record_id != refers_to"
    )
    return lookup(
        responses,
        revisits.select("record_id", "refers_to").distinct(),
        ["record_id"],
        skew_like=eligible,
    )


def _group_into_frames(
    records: Iterable[Record], date: str, frame_bytes: int
) -> Iterator[list[tuple[Record, bytes]]]:
    frame, size = [], 0
    for record in records:
        frame.append((record, format_record(record, date)))
        size += len(frame[-1][1])
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    frames: Iterator[list[tuple[Record, bytes]]],
    uri: str,
    bundle_bytes: int,
    zstd_level: int,
) -> BatchColumns:
    """Write frames until the bundle is full or the iterator is exhausted, and return the bundle's index rows."""
    fs, bundle_dir = _resolve_bundle_dir(uri)
    fs.create_dir(bundle_dir)
    temp_path = f"{bundle_dir}/_draft-{uuid.uuid4().hex}"
    index_rows = []
    with fs.open_output_stream(temp_path, compression=None) as stream:
        writer = SeekableWriter(stream, zstd_level)
        for frame in frames:
            frame_index, offset = (
                writer.add_frame(b"".join(content for _, content in frame)),
                0,
            )
            for record, content in frame:
                index_rows.append(
                    (
                        record.record_id,
                        record.page_id,
                        frame_index,
                        offset,
                        len(content),
                    )
                )
                offset += len(content)
            if writer.size >= bundle_bytes:
                break
        bundle_name = f"{writer.finish()}.warc.zst"
    fs.move(temp_path, f"{bundle_dir}/{bundle_name}")
    record_ids, page_ids, *position_columns = map(list, zip(*index_rows))
    return record_ids, page_ids, [bundle_name] * len(index_rows), *position_columns


def _resolve_bundle_dir(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), f"{uri.removeprefix('file:')}/bundles"
    return pyarrow.fs.FileSystem.from_uri(
        f"{uri.replace('s3a://', 's3://', 1)}/bundles"
    )
