"""Apply a corpus operator to the tables in a folder and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from smelthouse.llm import jobs
from smelthouse.session import build_session

JOBS = (
    jobs.archived_pages,
    jobs.document_fingerprints,
    jobs.quality_scores,
    jobs.packed_sequences,
    jobs.near_duplicate_components,
    jobs.personal_data_spans,
    jobs.embedding_neighbours,
    jobs.piece_encodings,
    jobs.deduplicated_lines,
    jobs.toxicity_severities,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m smelthouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.partition("\n")[0]
        )
        subparser.add_argument("folder", help="the folder that holds the tables")
        subparser.add_argument("output", help="a new folder for the result")
        if job is jobs.archived_pages:
            subparser.add_argument("archive", help="a new folder for the archive")
        subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job, input_dir, output_dir = (
        options.pop(name) for name in ("job", "folder", "output")
    )
    job(build_session(), input_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
