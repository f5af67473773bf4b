"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from runlens.functions.sql import quoted
from runlens.plans import (
    analysis,
    archive,
    extraction,
    modelling,
    profiling,
    report,
    run_model,
    star_schema,
    upkeep,
)
from runlens.session import build_session
from runlens.sources.folders import scan_folder
from runlens.sources.sinks import write_table
from runlens.sources.tables import FileSource, table_path
from runlens.streaming import files, sessions, uploads

_BATCH_MODULES = (
    extraction,
    profiling,
    run_model,
    report,
    archive,
    star_schema,
    upkeep,
    analysis,
    modelling,
)
_STREAM_MODULES = (files, uploads, sessions)

type Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(module, name)
    for module in _BATCH_MODULES + _STREAM_MODULES
    for name in module.__all__
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand and options for each job."""
    parser = argparse.ArgumentParser(
        prog="runlens", description="Profile JSON run files and analyse game runs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "source",
            help="a data folder or, for jobs on raw files, a folder of run files",
        )
        command.add_argument(
            "output",
            nargs="?",
            help="folder to write to; without it the result is only shown",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print, or 0 (default: 20)",
        )
        command.add_argument(
            "--master",
            help="Spark master, such as local[8]; leave out under spark-submit",
        )
        parameters = inspect.signature(job).parameters
        if parameters["source"].annotation is FileSource:
            command.add_argument(
                "--one-folder",
                action="store_true",
                help="read source itself, not its subfolders",
            )
        for parameter in parameters.values():
            if parameter.name not in ("spark", "source", "output"):
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if isinstance(default, bool):
        command.add_argument(flag, action="store_true")
    else:
        arg_type = str if default is None else type(default)
        command.add_argument(
            flag, type=arg_type, default=default, help=f"default: {default}"
        )


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, source, output, n_rows, master = (
        options.pop(key) for key in ("job", "source", "output", "show", "master")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("runlens").setLevel(logging.INFO)

    job, spark = jobs[name], build_session(master)
    if options.pop("one_folder", False):
        source = scan_folder(spark, source)
    job_writes_output = "output" in inspect.signature(job).parameters
    try:
        result = (
            job(spark, source, output, **options)
            if job_writes_output
            else job(spark, source, **options)
        )
    except (FileNotFoundError, ValueError, run_model.ModelIntegrityError) as error:
        print(f"runlens: {error}", file=sys.stderr)
        return 1
    if output and not job_writes_output:
        result = write_table(result, table_path(output, name))
    if n_rows:
        result.orderBy(*map(quoted, result.columns)).show(n_rows, truncate=60)
    return 0
