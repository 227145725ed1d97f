"""Command-line interface for running a job by name and showing or saving its result."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date

from areascore.jobs import Job, discover_jobs
from areascore.plans.ingest import load_sales_archive
from areascore.plans.retention import list_builds, prune_builds, roll_back_build
from areascore.runtime.reporting import LOGGER
from areascore.runtime.session import get_session
from areascore.sources.inputs import InputError

# These commands read an archive or stored tables instead of an input directory.
UTILITY_COMMANDS = (load_sales_archive, list_builds, prune_builds, roll_back_build)
USAGE_EXAMPLES = """examples:
  areascore full_rebuild inputs --output tables --set settings.as_of=2026-05-17
  areascore ranked_shortlist inputs --output tables --set buyer.weights.lifestyle=0.5 --set k=5
  areascore commute_lookup inputs --set 'names=["Vexholm", "Tindrawell"]'
  areascore roll_back_build tables
"""


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named in the arguments and return the exit status."""
    parser_kwargs = {
        "description": "Score and rank suburbs with Spark.",
        "epilog": USAGE_EXAMPLES,
    }
    commands = discover_jobs() | {
        command.__name__: command for command in UTILITY_COMMANDS
    }
    return run_command(commands, argv, prog="areascore", **parser_kwargs)


def run_command(
    jobs: dict[str, Job], argv: Sequence[str] | None, **parser_kwargs: str
) -> int:
    """Run the CLI for the given jobs, passing ``parser_kwargs`` to the argument parser."""
    parser = _build_parser(jobs, parser_kwargs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    overrides = args.set + ([f"output_dir={args.output}"] if args.output else [])
    try:
        options = parse_job_options(job, overrides)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    LOGGER.setLevel(logging.INFO)
    try:
        result = job(get_session(args.master), args.source, **options)
    except InputError as error:
        print(f"areascore: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


def parse_job_options(job: Job, overrides: Sequence[str]) -> dict[str, object]:
    """Return the job's keyword arguments with overrides like ``buyer.weights.growth=0.4``."""
    options = dict(job.__kwdefaults__ or {})
    for override in overrides:
        key, separator, text = override.partition("=")
        name, *path = key.split(".")
        if not separator or name not in options:
            raise ValueError(
                f"cannot set {override!r}; {job.__name__} takes {list(options)}"
            )
        options[name] = _apply_override(options[name], path, text)
    return options


def _apply_override(current: object, path: Sequence[str], text: str) -> object:
    """Return ``current`` with ``path`` overridden. Values other than strings and dates are JSON."""
    if path:
        name, *rest = path
        field_names = (
            [field.name for field in fields(current)] if is_dataclass(current) else []
        )
        if name not in field_names:
            raise ValueError(f"unknown field {name!r}; choose from {field_names}")
        return replace(
            current, **{name: _apply_override(getattr(current, name), rest, text)}
        )
    if current is None or isinstance(current, str):
        return text
    if isinstance(current, date):
        return date.today() if text == "today" else date.fromisoformat(text)
    return _coerce_like(current, json.loads(text))


def _coerce_like(template: object, value: object) -> object:
    if is_dataclass(template):
        return type(template)(*value)
    if isinstance(template, date):
        return date.fromisoformat(value)
    if isinstance(template, tuple):
        return tuple(_coerce_like(template[0], item) for item in value)
    return value


def _build_parser(
    jobs: dict[str, Job], texts: dict[str, str]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        formatter_class=argparse.RawDescriptionHelpFormatter, **texts
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        defaults = job.__kwdefaults__ or {}
        command = subparsers.add_parser(
            name,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            epilog="parameters:\n"
            + "\n".join(f"  {key}={defaults[key]!r}" for key in defaults),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, source, *_ = inspect.signature(job).parameters
        command.add_argument(
            "source", metavar=source, help="the path that the job starts from"
        )
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a parameter",
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=25, metavar="N", help="rows to print"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.set_defaults(output=None)
        if "output_dir" in defaults:
            command.add_argument(
                "--output", metavar="DIR", help="folder of the stored tables"
            )
    return parser
