"""CLI entry point: `python -m holdfast <job> <data_dir> [options]`. A job's keyword-only arguments become options."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from holdfast.catalog import discover_jobs, get_job_summary
from holdfast.errors import DataError

_DIR_OPTION_HELP = {
    "output_dir": "folder for the tables, exports, models and reports that the job keeps",
    "model_dir": "output folder of the job that did the fitting (default: fit first)",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, data_dir, save_to, show = (
        options.pop(name) for name in ("job", "data_dir", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"holdfast {job.__name__}")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    try:
        result_df = job(spark, data_dir, **options)
    except DataError as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if save_to:
        result_df.write.parquet(save_to)
        result_df = spark.read.parquet(save_to)
    if show:
        result_df.show(show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Churn and retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save-to", help="new folder for the returned rows, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    **_infer_option_kwargs(parameter.name, parameter.default),
                )
    return parser


def _infer_option_kwargs(name: str, default: object) -> dict:
    """Infer an option's `add_argument` kwargs from its default value."""
    if default is None:
        return {"metavar": "PATH", "help": _DIR_OPTION_HELP[name]}
    help_kwargs = {"help": "default: %(default)s"}
    if isinstance(default, bool):
        return {**help_kwargs, "action": argparse.BooleanOptionalAction}
    if isinstance(default, date):
        return {**help_kwargs, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if isinstance(default, Mapping):
        return {**help_kwargs, "type": json.loads, "metavar": "JSON"}
    if isinstance(default, tuple):
        return {**help_kwargs, "type": type(default[0]), "nargs": "+"}
    return {**help_kwargs, "type": type(default)}
