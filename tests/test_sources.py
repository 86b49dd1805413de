"""Tests for reading delimited files, restoring them from an export, and batching feeds. Malformed data is synthetic."""

import gzip
import re
from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pytest

from smelthouse.session import settings
from smelthouse.sources.exports import restore_files
from smelthouse.sources.extracts import read_extract
from smelthouse.sources.schemas import EXPORT_LINES, SOURCES
from tests.support import plan, to_tuples

# The JVM does not JIT-compile methods above this bytecode size; they run interpreted, which is many times slower.
JIT_HUGE_METHOD_LIMIT = 8000

COLUMNS = {"id": "int", "name": "string", "day": "date", "code": "string"}
MALFORMED_CSV = (
    b"id,name,day,code\r\n"
    b'1, "J,x",2024-01-01,F\r\n'
    b'2,"q",,M\r\n'
    b",\\N,2024-13-01,\r\n"
    b"\n"
    b"xx,\n"
    b"5,f, 2024-01-02 ,g,extra"
)


def test_restored_files_match_exported_lines(spark, odd_dir):
    lines_df = read_extract(spark, odd_dir, EXPORT_LINES)
    expected = {}
    for source, file_name, _, text in sorted(
        to_tuples(lines_df.where(lines_df.source_name.isin(*SOURCES)))
    ):
        partition_path = f"{source}/file_name={file_name}/piece=0"
        expected[partition_path] = (
            expected.get(partition_path, b"") + text.encode() + b"\n"
        )
    output_dir = Path(restore_files(lines_df))
    restored = [
        (unquote(str(path.parent.relative_to(output_dir))), path.read_bytes())
        for path in output_dir.rglob("*.txt")
    ]
    assert sorted(restored) == sorted(expected.items())
