"""Restore text files from an export delivered as a table with one row per line."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, create_map, floor, lit, when

from smelthouse.sources.schemas import SOURCES
from smelthouse.storage.files import HadoopFileSystem
from smelthouse.storage.scratch import scratch_folder

LINES_PER_CHUNK = 250_000


def restore_files(
    lines: DataFrame,
    sources: Collection[str] = SOURCES,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> str:
    """Write the export to a scratch directory with one subdirectory per source, and return its path.

    Each file is split into chunks under `file_name=<name>` so that large files are written in parallel. A header
    is prepended to every chunk after the first, so loading the chunks yields the same rows as the original file.
    """
    headers = create_map(
        *(lit(text) for name in sources for text in (name, ",".join(SOURCES[name])))
    )
    line_index = col("line_no") - 1
    needs_header = (line_index > 0) & (line_index % lines_per_chunk == 0)
    text = concat_ws("\n", when(needs_header, headers[col("source_name")]), "line_text")
    partition_cols = ["source_name", "file_name", "piece"]

    output_dir = scratch_folder(lines.sparkSession, "export")
    (
        lines.where(col("source_name").isin(*sources))
        .withColumn("piece", floor(line_index / lines_per_chunk))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, text)
        .write.partitionBy(*partition_cols)
        .text(output_dir, compression="none", lineSep="\n")
    )
    fs = HadoopFileSystem(lines.sparkSession, output_dir)
    for source in sources:
        fs.make_folder(f"{output_dir}/source_name={source}")
        fs.move(f"{output_dir}/source_name={source}", f"{output_dir}/{source}")
    return output_dir
