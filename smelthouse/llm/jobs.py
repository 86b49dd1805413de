"""Jobs that run on a directory containing `documents`, `labels`, `pages` and `embeddings` as `<name>.parquet`."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha1,
    sha2,
    size,
    transform,
)

from smelthouse.llm import (
    line_dedup,
    minhash,
    neighbours,
    packing,
    pii,
    quality,
    sentence_pieces,
    toxicity,
    warc,
)
from smelthouse.llm.pii_patterns import PATTERN_KINDS
from smelthouse.llm.spotsigs import with_fingerprints
from smelthouse.llm.training import fold
from smelthouse.storage.scratch import scratch_folder, scratch_table

# Labels in this fold are excluded from training so they can be used for evaluation.
HELD_OUT_FOLD = 2

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the new directory `archive`, read them back and return the record metadata.

    Size and SHA-1 are computed from the payload read back; a revisit record inherits them from the page it `refers_to`.
    If `archive` is omitted, the archive is written to the session's shared scratch directory.
    """
    archive = archive or scratch_folder(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = scratch_table(
        warc.read_archive(spark, archive)
        .withColumns(payload_columns)
        .drop("payload", "url"),
        "records",
    )
    resolved = warc.resolve_revisits(records, *payload_columns)
    return resolved.select(
        "page_id",
        *payload_columns,
        "record_type",
        col("refers_to_page").alias("refers_to"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a SpotSigs fingerprint for each document."""
    return with_fingerprints(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def fit_quality_filter(docs: DataFrame, labels: DataFrame) -> quality.QualityFilter:
    """Train a ranker on the labels outside the held-out fold, then fit its quantile thresholds on all of `docs`."""
    preferences = quality.preferences_from_labels(labels.where(~_is_held_out()))
    return quality.fit_quantile_filter(docs, quality.fit_ranker(docs, preferences))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quality score and predicted label for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_quality_filter(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "strength"
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Return one row per document chunk with its training sequence, offset and a CRC-32 of its token ids.

    The ids are included if `with_ids` is set. They are as large as the corpus, so they are recomputed, not persisted.
    """
    chunks = packing.tokenize_and_chunk(
        docs, _resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    chunks = chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    sequences = packing.bucket_by_length(
        chunks if with_ids else scratch_table(chunks.drop("ids"), "pieces")
    )
    return sequences.select(
        *dict.fromkeys(
            [*chunks.columns[:-1], "sequence_id", "offset", *sequences.columns]
        )
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into padding-free sequences of up to 2048 tokens and return them without their token ids."""
    return build_training_sequences(
        read_table(spark, data_dir, "documents"), tokenizer_dir, with_ids=False
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return minhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest covering only the pattern-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    detections = pii.find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each one whose id is divisible by `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % query_every == 0)
    return neighbours.find_nearest_neighbours(neighbours.build_index(vectors), queries)


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.encode_pieces(
        docs, _resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL), verify=True
    ).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return line_dedup.deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_severities(
    spark: SparkSession, data_dir: str, toxic_grades: int = 3
) -> DataFrame:
    """Grade each document from 0 (non-toxic) to `toxic_grades`, training only on binary toxicity labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = (
        read_table(spark, data_dir, "labels")
        .where(~_is_held_out())
        .select("doc_id", col("toxic").alias("grade"))
    )
    scored = toxicity.fit_severity(
        docs, train_labels, split_flags_into=toxic_grades
    ).score(docs)
    return scored.select(
        "doc_id",
        "toxic",
        "score",
        "severity",
        "grade",
        _is_held_out().alias("held_out"),
    )


def _is_held_out() -> Column:
    return fold("doc_id") == HELD_OUT_FOLD


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))
