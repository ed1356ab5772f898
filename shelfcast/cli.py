"""Run a job from the command line."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from shelfcast.models.boosting import BoostingSettings
from shelfcast.plans import (
    baselines,
    boosted,
    estimates,
    features,
    hierarchy,
    linear,
    loading,
    maintenance,
    preparation,
    profiles,
    reports,
    series,
)
from shelfcast.session import start_session
from shelfcast.sources import files
from shelfcast.sources.outputs import OutputFolder
from shelfcast.streaming import forecasts, sales

JOB_MODULES = (
    loading,
    preparation,
    profiles,
    reports,
    features,
    baselines,
    boosted,
    linear,
    series,
    hierarchy,
    maintenance,
    estimates,
    sales,
    forecasts,
)
# argparse spec for each option. The value is passed to the job as a keyword argument of the same name.
JOB_OPTIONS = {
    "target_month": {
        "type": int,
        "help": "block to forecast, evaluate or build features for",
    },
    "single_file": {
        "action": "store_true",
        "default": None,
        "help": "write one CSV file, such as submission.csv",
    },
    "files_per_batch": {
        "type": int,
        "help": "input files in each micro-batch of a stream",
    },
    "layout": {"help": "JSON file with the file and column names of a delivery"},
    "model": {"help": "location of a saved model, to use instead of training one"},
    "enriched": {
        "help": "location of stored enriched sales, to read instead of the raw ones"
    },
    "panel": {
        "help": "location of a stored monthly panel, to read instead of the raw sales"
    },
    "max_indicators": {
        "type": int,
        "help": "most indicator columns that a snapshot may have",
    },
    "depths": {"type": int, "nargs": "+", "help": "tree depths to compare"},
    "learning_rates": {
        "type": float,
        "nargs": "+",
        "help": "learning rates to compare",
    },
}
# Hyperparameter overrides, passed to gradient-boosted tree jobs through ``settings``.
SETTING_OPTIONS = {
    "depth": {"dest": "max_depth", "type": int, "help": "levels of a tree"},
    "learning_rate": {
        "dest": "learning_rate",
        "type": float,
        "help": "weight of each tree after the first",
    },
    "rounds": {"dest": "max_rounds", "type": int, "help": "most trees to grow"},
    "folds": {"dest": "folds", "type": int, "help": "folds of the cross-validation"},
    "min_rows_per_leaf": {
        "dest": "min_rows_per_leaf",
        "type": int,
        "help": "fewest rows in a leaf",
    },
    "row_share": {
        "dest": "row_share",
        "type": float,
        "help": "share of the rows that each tree sees",
    },
    "seed": {
        "dest": "seed",
        "type": int,
        "help": "seed of the folds and the row samples",
    },
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs by name. A job is a public function defined in ``modules`` with a ``spark`` parameter."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_parser(
    jobs: dict[str, Callable[..., DataFrame]], options: Mapping[str, dict]
) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="shelfcast",
        description="Run a job on Apache Spark.",
        epilog="jobs:\n" + "\n".join(summaries).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", help="folder for the results; without it they are only shown"
    )
    for name, arg_spec in options.items():
        parser.add_argument(_to_cli_flag(name), **arg_spec)
    parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    offered: Mapping[str, dict] = JOB_OPTIONS | SETTING_OPTIONS,
) -> None:
    """Parse the ``offered`` options, run the selected job, and print its first rows and output paths."""
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs, offered)
    args = parser.parse_args(argv)
    job_params = inspect.signature(jobs[args.job]).parameters
    job_kwargs = {}
    settings = {}
    for name, arg_spec in offered.items():
        key = arg_spec.get("dest", name)
        is_setting = name in SETTING_OPTIONS
        if (value := getattr(args, key)) is not None:
            if ("settings" if is_setting else key) not in job_params:
                parser.error(f"{args.job} does not take {_to_cli_flag(name)}")
            (settings if is_setting else job_kwargs)[key] = value
    if settings:
        try:
            job_kwargs["settings"] = BoostingSettings(**settings)
        except ValueError as error:
            parser.error(str(error))

    spark = start_session()
    out = OutputFolder(spark, args.output)
    if "output_dir" in job_params:
        result_df = jobs[args.job](spark, args.input, out.path, **job_kwargs)
    else:
        result_df = out.save(args.job, jobs[args.job](spark, args.input, **job_kwargs))
    result_df.show(args.show)
    if args.output:
        for name in out.names():
            folders = out.output(name).folders()
            print(
                f"{name}: {folders[0] if len(folders) == 1 else f'{len(folders)} folders'}"
            )
        for name in files.list_directory(spark, out.path):
            if name.endswith(".csv"):
                print(f"{name}: {out.path}/{name}")
