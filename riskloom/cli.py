"""Command-line interface: ``python -m riskloom JOB --data DIR [--output DIR] [job options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
import textwrap
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom import plans, streaming
from riskloom.errors import RiskloomError
from riskloom.forest.growth import Settings
from riskloom.runtime import CHECKPOINT_SETTING, build_session
from riskloom.sources import imports
from riskloom.sources.leftovers import find_stale_dirs
from riskloom.sources.sinks import write_csv, write_table


def forest_settings(text: str) -> Settings:
    """Parse ``trees,depth[,min_leaf_rows[,min_split_rows]]``."""
    return Settings(*map(int, text.split(",")))


# Maps the type annotation of a job's keyword-only parameter to its ``add_argument`` kwargs.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
    Settings: {"type": forest_settings, "metavar": "TREES,DEPTH,LEAF,SPLIT"},
    Sequence[Settings]: {
        "type": forest_settings,
        "nargs": "+",
        "metavar": "TREES,DEPTH,LEAF,SPLIT",
    },
}


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs by name, discovered from each job module's ``JOBS``."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        "riskloom", description="Investment analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="the folder for the result and for all that the job publishes",
        )
        subparser.add_argument(
            "--scratch",
            help=f"a shared folder for intermediate results ({CHECKPOINT_SETTING})",
        )
        subparser.add_argument("--csv", help="a folder for a copy of the result as CSV")
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                help_text = textwrap.shorten(f"default: {parameter.default}", 100)
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help=help_text,
                    **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                )

    description = "Build input tables from loose CSV and JSON files."
    subparser = subparsers.add_parser(
        "import", help=description, description=description
    )
    subparser.add_argument(
        "--data", required=True, help="the folder for the input tables"
    )
    subparser.add_argument(
        "--prices", help="a folder of raw price files, each named after its stock"
    )
    subparser.add_argument("--answers", help="a CSV file of investors' answers")
    subparser.add_argument(
        "--multi-line", action="store_true", help="answers may hold line breaks"
    )
    subparser.add_argument(
        "--json",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FILE"),
        help="any table",
    )

    description = "Print the folders that no reader needs any more, one a line, while no job is writing there."
    subparser = subparsers.add_parser(
        "leftovers", help=description, description=description
    )
    subparser.add_argument(
        "--output", required=True, help="the folder that jobs have published to"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("job")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    scratch_dir = options.pop("scratch", None)
    spark = build_session(
        f"riskloom {command}",
        settings={CHECKPOINT_SETTING: scratch_dir} if scratch_dir else {},
    )
    try:
        if command == "import":
            _run_import(spark, **options)
        elif command == "leftovers":
            sys.stdout.writelines(
                f"{stale_dir}\n"
                for stale_dir in find_stale_dirs(spark, options["output"])
            )
        else:
            _run(spark, get_all_jobs()[command], **options)
    except (RiskloomError, ValueError) as error:
        print(f"{command}: {error}", file=sys.stderr)
        return 1
    return 0


def _run(
    spark: SparkSession,
    job: Callable,
    data: str,
    output: str | None,
    csv: str | None,
    show: int,
    **options,
):
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output
    result = job(spark, data, **options)
    if output:
        result = write_table(result, f"{output}/results/{job.__name__}")
    if csv:
        write_csv(result, f"{csv}/{job.__name__}")
    result.show(show)


def _run_import(
    spark: SparkSession,
    data: str,
    prices: str | None,
    answers: str | None,
    multi_line: bool,
    json: list,
):
    if not (prices or answers or json):
        raise ValueError("name what to import with --prices, --answers or --json")
    for table, path in json:
        imports.import_json(spark, path, data, table)
    if prices:
        imports.import_price_files(spark, prices, data)
    if answers:
        imports.import_survey_csv(spark, answers, data, multi_line)
