"""Run one job: ``python -m loanrisk JOB INPUT_FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from loanrisk.functions.draws import secret_seed
from loanrisk.plans import (
    comparison,
    csv_ingest,
    estimates,
    fully_private,
    linking,
    preparation,
    profiling,
    request_review,
    requests,
    staged,
    stored_models,
    studies,
    training,
    updates,
)
from loanrisk.session import build_session
from loanrisk.sources.stored import store
from loanrisk.sources.tables import MissingColumnError
from loanrisk.streaming import (
    account_labels,
    csv_payments,
    link,
    payment_moments,
    request_scores,
    wide_table,
)

_JOB_MODULES = (
    comparison,
    csv_ingest,
    staged,
    preparation,
    linking,
    profiling,
    estimates,
    training,
    fully_private,
    studies,
    stored_models,
    requests,
    request_review,
    updates,
    csv_payments,
    link,
    wide_table,
    account_labels,
    payment_moments,
    request_scores,
)

# Job parameters exposed as CLI options, mapped to (type, help text).
_OPTIONS = {
    "output": (str, "folder for what the job stores"),
    "seed": (
        int,
        "makes the random draws repeatable; without it, a secret seed is drawn",
    ),
    "test_share": (float, "share held out for testing"),
    "epsilon": (float, "privacy budget"),
    "delta": (float, "chance that the privacy guarantee fails"),
    "max_training_rows": (
        int,
        "most rows that the plain forest learns from; 0 for all",
    ),
    "models": (
        str,
        "output folder of refresh_stored_forests, to use instead of forest_trees",
    ),
    "multiline": (bool, "let quoted CSV cells span lines"),
    "holdouts": (int, "number of independent splits"),
}
_INPUTS = {"data_dir": "folder of Parquet tables", "csv_dir": "folder of CSV exports"}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take a session and an input directory, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _INPUTS.keys() & inspect.signature(function).parameters.keys()
    }


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanrisk", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _INPUTS:
                subparser.add_argument("input", help=_INPUTS[parameter.name])
            elif parameter.name in _OPTIONS:
                arg_type, help_text = _OPTIONS[parameter.name]
                option = "--" + parameter.name.replace("_", "-")
                required = (
                    parameter.default is parameter.empty or parameter.name == "output"
                )
                kwargs = (
                    {"action": "store_true"} if arg_type is bool else {"type": arg_type}
                )
                subparser.add_argument(
                    option, required=required, help=help_text, **kwargs
                )
        subparser.add_argument(
            "--save-to", help="also store the returned table in this folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to print"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    arg_values = vars(args)
    options = {
        name: arg_values[name] for name in _OPTIONS if arg_values.get(name) is not None
    }
    if "seed" in arg_values:
        options.setdefault("seed", secret_seed())

    try:
        result_df = jobs[args.job](build_session(args.master), args.input, **options)
    except MissingColumnError as error:
        parser.exit(1, f"loanrisk: {error}\n")
    if args.save_to:
        result_df = store(result_df, args.save_to, f"{args.job}_result")
    result_df.show(args.show, truncate=60)
