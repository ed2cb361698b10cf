"""CLI that runs a corpus job on a folder of tables and writes the result as Parquet."""

import argparse
from collections.abc import Sequence

from casemill.llm import jobs
from casemill.runtime import build_session

_JOBS = (
    jobs.hamming_neighbours,
    jobs.packed_pieces,
    jobs.quality_scores,
    jobs.quality_verdicts,
    jobs.archived_pages,
    jobs.source_mix,
    jobs.jaccard_components,
    jobs.license_labels,
    jobs.secret_spans,
    jobs.personal_data_spans,
)
_JOB_OPTIONS = {
    jobs.packed_pieces: {
        "--tokenizer-dir": "folder of the vocabulary (default: $TOKENIZER_DIR)"
    },
    jobs.archived_pages: {
        "--work-dir": "new folder for the archive (default: a scratch folder)"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "casemill.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        summary = job.__doc__.replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        for flag, help_text in _JOB_OPTIONS.get(job, {}).items():
            subparser.add_argument(flag, help=help_text)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its full result. Fail without overwriting if the output exists."""
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, output = map(options.pop, ("job", "data", "output"))
    job(build_session(), data_dir, **options).write.parquet(output)
