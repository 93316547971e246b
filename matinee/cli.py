"""Run a job from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from matinee.plans import (
    collaborative,
    content,
    corpus,
    evaluation,
    ingest,
    learning,
    lists,
    maintenance,
    ratings,
    releases,
    replay,
    tuning,
)
from matinee.scratch import scratch_scope
from matinee.session import build_session
from matinee.sources.schemas import InputError
from matinee.sources.store import Table
from matinee.streaming import loading, scoring, signals, upkeep

BATCH = (
    ingest,
    ratings,
    collaborative,
    content,
    corpus,
    lists,
    maintenance,
    evaluation,
    learning,
)
END_TO_END = (tuning, releases, replay)
STREAMING = (loading, signals, scoring, upkeep)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in (*BATCH, *END_TO_END, *STREAMING)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(
        prog="matinee", description="Movie recommendation jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument("--data", required=True, help="folder of the inputs")
        command.add_argument(
            "--out", required=True, help="folder for models and results"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for param, default in (job.__kwdefaults__ or {}).items():
            arg_type = str if isinstance(default, str) else _literal
            command.add_argument(
                f"--{param.replace('_', '-')}",
                type=arg_type,
                default=default,
                help=f"default: {json.dumps(default)}",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its output to the ``results/<job>`` table."""
    args = vars(build_parser().parse_args(argv))
    name, data_dir, out_dir, show_limit = (
        args.pop(key) for key in ("job", "data", "out", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            job_df = discover_jobs()[name](spark, data_dir, out_dir, **args)
            result_df = Table(spark, f"{out_dir}/results/{name}").replace(job_df)
    except InputError as error:
        raise SystemExit(f"matinee: {error}") from error
    if show_limit:
        result_df.show(show_limit, truncate=40)


def _literal(text: str) -> Any:
    """Parse ``text`` as JSON, such as a number or list, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
