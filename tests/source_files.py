"""Synthetic source files, small enough to compute the expected warehouse tables by hand."""

from collections.abc import Iterable
from pathlib import Path

from smelthouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    LOCATIONS,
    PERSONS,
    PRODUCTS,
    SALES,
    SOURCES,
)

SOURCE_LINES = {
    CUSTOMERS: [
        "7,K7,Ada,Lark,S,,2020-01-01",
        "7,K7, Ada ,Quill,m,,2022-01-01",
        "9,K9,Bo,Reed,?,M,2021-01-01",
        "x,K0,No,Id,S,F,2021-01-01",
    ],
    PRODUCTS: [
        "1,AA-AA-P1,Tent,3,M,2020-01-01",
        "2,AA-AA-P1,Tent,4,M,2023-01-01 08:00:00",
        "3,AA-AA-P2,Lamp,,R,2021-01-01",
        "4,BB-BB-P2,Lamp,2,R,2022-01-01",
    ],
    SALES: [
        "O1,P1,7,20240301,20240304,20240309,10,2,-5",
        "O2,P2,8,20240301,20240304,20240309,,3,7",
        "O3,P9,9,0,2024,20240230,8,1",
    ],
    PERSONS: ["NASK7,1980-05-06,female"],
    LOCATIONS: ["K-7,DE"],
    CATEGORIES: ["AA_AA,Camping,Tents,No"],
}


def write_source_files(output_dir: Path, sources: Iterable[str] = SOURCES) -> str:
    """Write one CSV file per source, with a header and CRLF line endings."""
    for source in sources:
        (output_dir / source).mkdir(parents=True)
        lines = [",".join(SOURCES[source]), *SOURCE_LINES[source]]
        (output_dir / source / "export.csv").write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    return str(output_dir)
