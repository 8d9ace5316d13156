"""Command-line interface: one subcommand per job, with its keyword arguments as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import pkgutil
import typing
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timezone
from types import ModuleType
from typing import Any, Literal

from pyspark.sql import DataFrame

from ledgerloom import plans, streaming
from ledgerloom.operators.models import ModelLoader
from ledgerloom.session import build_session

Job = Callable[..., DataFrame]

_OPTION_HELP = {
    "output_dir": "folder of the tables that the job writes",
    "queue": "where the messages are, if not in data_dir",
    "queue_format": "a table, a folder of JSON envelopes, or the router's work_messages",
    "store": "where the objects are, if not in data_dir",
    "store_format": "a table, or a folder of files laid out by key",
    "registry": "the registry to start from, if not in data_dir",
    "size_threshold": "bytes above which a file goes to the batch tier",
    "entries": "where the search documents are, if not in data_dir; may be a written table",
    "models": "folder in which learn_annotator saved its models",
    "subwords": "measure chunks in the lexicon's subword pieces instead of in words",
    "mask_pii": "replace personal and financial identifiers before anything is stored",
    "mark_emoji": "mark emoji and keep symbols instead of removing both",
    "convert_numbers": "write number words as digits",
    "now": "the time of the run",
    "cutoff": "rows from before this time are for training",
    "dimension": "numbers in an embedding",
    "folder": "folder in which files arrive; without it the input table is replayed",
    "file_format": "Parquet, JSON lines, or the work_messages that a router has written",
    "horizon_days": "how long a message id is remembered, and how late a delivery may be",
    "idle_days": "how long an unfinished file may go without an update",
    "interval": "time between batches, such as '30 seconds'; without it the stream ends when done",
}


def get_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    return discover_jobs(
        pkgutil.resolve_name(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find the public functions defined in ``modules`` that take ``(spark, data_dir, ...)``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    options = vars(_build_parser(offered or get_jobs()).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    num_rows = options.pop("show")
    spark = build_session(options.pop("master"))
    for name, parameter in inspect.signature(job).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            settings = {field: options.pop(field) for field in vars(parameter.default)}
            options[name] = dataclasses.replace(parameter.default, **settings)
    result_df = job(spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(num_rows, truncate=40)


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Run one of the jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables")
        _add_options(command, job)
        command.add_argument(
            "--result", help="write the returned rows to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="otherwise print this many rows"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def _add_options(
    command: argparse.ArgumentParser, function: Callable[..., Any]
) -> None:
    for name, parameter in inspect.signature(
        function, eval_str=True
    ).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            _add_options(command, parameter.annotation)
            command.set_defaults(**vars(parameter.default))
        elif parameter.default is not parameter.empty:
            defaults_to_now = name == "now"
            default_note = " (default: %(default)s)" if parameter.default else ""
            command.add_argument(
                f"--{name.replace('_', '-')}",
                required=name == "output_dir",
                default=(
                    datetime.now(timezone.utc) if defaults_to_now else parameter.default
                ),
                help=_OPTION_HELP.get(name, "") + default_note,
                **_get_argument_kwargs(parameter.annotation),
            )


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    if typing.get_origin(annotation) is Literal:
        return {"choices": typing.get_args(annotation)}
    kwargs_by_type = [
        (bool, {"action": argparse.BooleanOptionalAction}),
        (int, {"type": int}),
        (float, {"type": float}),
        (datetime, {"type": _instant, "metavar": "ISO_TIME"}),
        (Sequence[str], {"nargs": "+"}),
        (
            ModelLoader | None,
            {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
        ),
    ]
    return next(
        (kwargs for arg_type, kwargs in kwargs_by_type if annotation == arg_type), {}
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
