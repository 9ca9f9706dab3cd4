"""Command-line interface for running jobs. Each job's options are generated from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from pathlib import Path

import yaml
from pyspark.sql import DataFrame

from basinrank import jobs
from basinrank.errors import (
    EmptyInputError,
    MalformedInputError,
    MissingInputError,
    SummaryTooLargeError,
)
from basinrank.session import build_session
from basinrank.settings import Settings
from basinrank.sources import files, writers

_LIST_TYPES = ("InputDir", "Sequence")
_WRITERS = {".csv": writers.write_csv, ".json": writers.write_json}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: the public functions in the job modules that have a ``spark`` parameter."""
    module_names = [
        f"{jobs.__name__}.{module.name}"
        for module in pkgutil.iter_modules(jobs.__path__)
    ]
    return {
        name: function
        for module in map(import_module, [*module_names, "basinrank.streaming.jobs"])
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
    purpose: str = "Rank listed companies by water risk.",
) -> int:
    """Run the requested job from ``offered`` (default: all available jobs) and save or show its result."""
    options = vars(_build_parser(offered or available_jobs(), purpose).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("save", None)
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = _load_settings(
            options.get("settings"), options.pop("as_of", None)
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        if result_path and files.exists(spark, result_path):
            raise FileExistsError(f"{result_path} exists already")
        result_df = job(spark, **options)
    except (
        MissingInputError,
        EmptyInputError,
        MalformedInputError,
        SummaryTooLargeError,
        FileExistsError,
    ) as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    if result_path:
        _WRITERS.get(Path(result_path).suffix, writers.write_parquet)(
            result_df, result_path
        )
    else:
        result_df.show(truncate=False)
    return 0


def _build_parser(
    offered: Mapping[str, Callable[..., DataFrame]], purpose: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basinrank", description=purpose)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in offered.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0].replace("%", "%%"),
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.name == "settings":
                subparser.add_argument(
                    "--settings",
                    metavar="FILE",
                    help="YAML or JSON that overrides the defaults",
                )
                subparser.add_argument(
                    "--as-of", metavar="YYYY-MM-DD", help="the date that the run is for"
                )
            else:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    # Without output_dir, a job writes to a temporary directory that is removed on exit.
                    required=parameter.default is parameter.empty
                    or parameter.name == "output_dir",
                    nargs="+" if parameter.annotation.startswith(_LIST_TYPES) else None,
                )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="a new location for the result: Parquet, .csv or .json",
        )
    return parser


def _load_settings(path: str | None, as_of: str | None) -> Settings:
    overrides = (yaml.safe_load(Path(path).read_text("utf-8")) or {}) if path else {}
    return Settings.from_mapping(overrides | ({"as_of": as_of} if as_of else {}))
