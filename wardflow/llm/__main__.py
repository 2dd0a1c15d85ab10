"""CLI entry point: `python -m wardflow.llm ...`, or `spark-submit wardflow/llm/__main__.py ...` on a cluster."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardflow.llm import jobs
from wardflow.session import create_session, logging_to
from wardflow.sources.parquet import sink_parquet

JOBS = {
    job.__name__: job
    for job in (
        jobs.url_verdicts,
        jobs.archived_pages,
        jobs.rule_verdicts,
        jobs.quality_scores,
        jobs.perplexities,
        jobs.near_duplicate_classes,
        jobs.nearest_embeddings,
        jobs.pseudonymized_documents,
        jobs.source_mix,
        jobs.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        prog="wardflow.llm", description="Run one job on a folder of corpus tables."
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of: %(choices)s")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--to", help="a new folder for the result; without it the first rows are shown"
    )
    parser.add_argument("--log-file")
    args = parser.parse_args(argv)
    with logging_to(args.log_file):
        result = JOBS[args.job](
            SparkSession.getActiveSession() or create_session(), args.data_dir
        )
        if args.to:
            sink_parquet(result, args.to)
        else:
            result.show()


if __name__ == "__main__":
    main()
