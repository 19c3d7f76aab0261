"""Run any job from the command line: ``python -m ledger_risk JOB --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.models.families import FULL_GRIDS, QUICK_GRIDS, with_neighbour_recall
from ledger_risk.plans import (
    audits,
    detection,
    evaluation,
    features,
    flags,
    ingestion,
    investigations,
    preparation,
    streams,
    training,
)
from ledger_risk.runtime import build_session
from ledger_risk.sources.deliveries import ROSTER_NAME
from ledger_risk.sources.outputs import Output
from ledger_risk.sources.tables import FIRST_MONTH, LATER_MONTH

log = logging.getLogger(__name__)

_JOB_MODULES = (
    detection,
    ingestion,
    features,
    preparation,
    training,
    evaluation,
    flags,
    audits,
    investigations,
    streams,
)
_GRIDS = {"full": FULL_GRIDS, "quick": QUICK_GRIDS}

# Maps job parameters to their CLI flags and argparse settings.
_OPTIONS = {
    "earlier": ("--earlier", {"help": "flag file of the run whose flags to use"}),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "stop if a label has no features"},
    ),
    "model": ("--model", {"required": True, "help": "folder of a stored model"}),
    "roster_name": (
        "--roster-name",
        {"default": ROSTER_NAME, "help": "name of the roster files"},
    ),
    "roster_file": (
        "--roster-file",
        {"help": "CSV file to use instead of the roster table"},
    ),
    "month": (
        "--later-month",
        {
            "action": "store_const",
            "const": LATER_MONTH,
            "default": FIRST_MONTH,
            "help": "read the tables whose names begin with later_",
        },
    ),
}


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func, eval_str=True)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: func
    for module in _JOB_MODULES
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_") and _is_job(func)
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. Each job's options are derived from its function signature."""
    parser = argparse.ArgumentParser(
        prog="ledger_risk",
        description="Find money-laundering accounts in bank transactions.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        params = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=doc.split("\n")[0], description=doc
        )
        subparser.add_argument(
            "--input", required=True, help="data folder or folder of deliveries"
        )
        subparser.add_argument(
            "--output", required="output" in params, help="where to publish"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if "grids" in params:
            subparser.add_argument(
                "--grid", choices=_GRIDS, default="full", help="search size"
            )
            subparser.add_argument(
                "--neighbour-recall",
                type=float,
                help="oversample with approximate neighbours that reach this recall, such as 0.95",
            )
        for param, (flag, kwargs) in _OPTIONS.items():
            if param in params:
                subparser.add_argument(flag, dest=param, **kwargs)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job and publish its result as Parquet if an output path is given."""
    job = JOBS[args.job]
    options = dict(vars(args))
    if "grid" in args:
        options["grids"] = with_neighbour_recall(
            _GRIDS[args.grid], args.neighbour_recall
        )
    params = inspect.signature(job).parameters
    result = job(
        spark, args.input, **{name: options[name] for name in params.keys() & options}
    )
    if args.output:
        output = Output(spark, f"{args.output}/results/{args.job}")
        result = output.replace_table(result)
        log.info("Wrote the result to %s", output.location)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledger_risk").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args).show()
