"""Run one corpus job on a data folder and save its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from webentities.llm import jobs
from webentities.session import build_session
from webentities.sources.workspace import temporary_tables

_JOBS = (
    jobs.quality_verdicts,
    jobs.license_scan,
    jobs.lm_scores,
    jobs.jaccard_join,
    jobs.substring_dedup,
    jobs.embedding_dedup,
    jobs.source_mixing,
    jobs.bpe_round_trip,
    jobs.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line, then clean up its intermediate tables."""
    parser = ArgumentParser("python -m webentities.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument(
            "data_dir", help="folder with documents.parquet or embeddings.parquet"
        )
        job_parser.add_argument("result", help="new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_tables(spark):
        args.job(spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
