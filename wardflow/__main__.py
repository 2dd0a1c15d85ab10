"""Command-line entry point: `python -m wardflow ...`, or `spark-submit wardflow/__main__.py ...` on a cluster."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from wardflow.features import Settings
from wardflow.models import jobs as model_jobs
from wardflow.plans import jobs as table_jobs
from wardflow.plans.build import (
    STAGES,
    open_output_folder,
    build_from_csv,
    read_settings,
)
from wardflow.plans.display import with_display_names
from wardflow.plans.erasure import erase_patients
from wardflow.plans.legacy_build import build_legacy_from_csv
from wardflow.quality import jobs as audit_jobs
from wardflow.reports import jobs as report_jobs
from wardflow.session import create_session
from wardflow.sources.csv import scan_csv
from wardflow.sources.parquet import SavedTable, sink_parquet
from wardflow.sources.records import (
    LEGACY_FILES,
    NOTE_FILES,
    RECORD_FILES,
    CsvRecords,
    get_source_paths,
)
from wardflow.steps import chart, cohort, notes, panel, stays, storage

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        table_jobs,
        audit_jobs,
        report_jobs,
        model_jobs,
        stays,
        chart,
        panel,
        notes,
        cohort,
        storage,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    config = asdict(
        read_settings(spark, args.settings) if args.settings else Settings()
    )
    config |= {
        name: value
        for name, value in vars(args).items()
        if name in config and value is not None
    }
    directories = args.record_dir, args.note_dir, args.output_dir
    build_from_csv(
        spark,
        *directories,
        args.stages,
        Settings.from_values(config),
        args.log_file,
        args.single_line,
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    output = open_output_folder(
        spark, args.output_dir, args.note_dir and f"{args.note_dir}/processed"
    )
    erase_patients(
        output, scan_csv(spark, args.withdrawn, {"patient_id": "bigint"})
    ).show(truncate=False)


def _build_legacy(spark: SparkSession, args: argparse.Namespace) -> None:
    build_legacy_from_csv(spark, args.input_dir, args.output_dir, args.log_file)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    sources = [
        (args.record_dir, RECORD_FILES),
        (args.note_dir, NOTE_FILES),
        (args.legacy_dir, LEGACY_FILES),
    ]
    paths = {}
    for source_dir, files in sources:
        paths |= get_source_paths(source_dir, files) if source_dir else {}
    CsvRecords(spark, paths, args.single_line).land(args.data_dir)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    job_kwargs = (
        {"output_dir": args.output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.to:
        sink_parquet(result_df, args.to)
    else:
        result_df.show()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    df = SavedTable(spark, args.table).read()
    sink_parquet(
        with_display_names(df, legacy=args.names == "legacy") if args.names else df,
        args.to,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardflow")
    subparsers = parser.add_subparsers(required=True)

    build = subparsers.add_parser(
        "build", help="build the current system's tables from a CSV delivery"
    )
    build.add_argument("record_dir")
    build.add_argument("note_dir")
    build.add_argument("output_dir")
    build.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    build.add_argument(
        "--settings",
        help="a TOML or JSON file of settings, which the options below override",
    )
    build.add_argument("--window", type=int, help="latest charted days that keep a row")
    build.add_argument(
        "--one-hot",
        action="store_true",
        default=None,
        help="turn categorical features into indicators",
    )
    build.add_argument("--horizon-days", type=int, help="days that count as a return")
    build.add_argument("--features", nargs="+", help="the feature columns, in order")
    build.add_argument(
        "--merged-features",
        nargs="+",
        help="the features or indicators that the merged table keeps",
    )
    build.add_argument("--log-file")
    build.set_defaults(action=_build)

    legacy = subparsers.add_parser(
        "build-legacy", help="build the older system's tables from a CSV delivery"
    )
    legacy.add_argument("input_dir")
    legacy.add_argument("output_dir")
    legacy.add_argument("--log-file")
    legacy.set_defaults(action=_build_legacy)

    land = subparsers.add_parser(
        "land", help="convert CSV deliveries into a new folder of raw Parquet tables"
    )
    land.add_argument("data_dir")
    land.add_argument("--record-dir")
    land.add_argument("--note-dir")
    land.add_argument("--legacy-dir")
    land.set_defaults(action=_land)
    for subparser in (build, land):
        subparser.add_argument(
            "--single-line",
            nargs="+",
            default=(),
            help="raw tables whose files may be split by line",
        )

    erase = subparsers.add_parser(
        "erase", help="erase withdrawn patients from the saved tables of a build"
    )
    erase.add_argument("withdrawn", help="a CSV file with the column patient_id")
    erase.add_argument("output_dir")
    erase.add_argument("--note-dir", help="the note folder of a build from CSV")
    erase.set_defaults(action=_erase)

    run = subparsers.add_parser(
        "run", help="run one job on a folder of raw Parquet tables"
    )
    run.add_argument(
        "job", choices=sorted(JOBS), metavar="job", help="one of: %(choices)s"
    )
    run.add_argument("data_dir")
    run.add_argument(
        "--output-dir", help="where tables and models are saved and reused"
    )
    run.add_argument(
        "--to", help="a new folder for the result; without it the first rows are shown"
    )
    run.set_defaults(action=_run)

    export = subparsers.add_parser(
        "export", help="copy a saved table to a new folder, under other column names"
    )
    export.add_argument("table")
    export.add_argument("to")
    export.add_argument(
        "--names",
        choices=("current", "legacy"),
        help="use that system's spelled-out names",
    )
    export.set_defaults(action=_export)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    args = _parser().parse_args(argv)
    args.action(SparkSession.getActiveSession() or create_session(), args)


if __name__ == "__main__":
    main()
