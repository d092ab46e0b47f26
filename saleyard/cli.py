"""Run any job from the command line: ``python -m saleyard JOB DATA_DIR [options]``.

A job's keyword arguments are exposed as options. Pass lists and config objects as JSON, as in
--searches '["Arena"]' or --settings '{"n_trees": 200}'; omitted fields keep their defaults.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from types import ModuleType

from saleyard.plans import (
    auditing,
    cars,
    crawling,
    describing,
    end_to_end,
    evaluating,
    explaining,
    loading,
    preparing,
    profiling,
    scraping,
    serving,
    streams,
    training,
    validating,
)
from saleyard.session import build_session
from saleyard.sources import outputs

JOB_MODULES = (
    crawling,
    scraping,
    loading,
    preparing,
    auditing,
    profiling,
    describing,
    training,
    validating,
    evaluating,
    explaining,
    serving,
    end_to_end,
    streams,
    cars,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return jobs by name: public functions with positional parameters ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="saleyard", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save-to", help="publish the result as a table at this path"
        )
        for option, default in (job.__kwdefaults__ or {}).items():
            _add_option(subparser, option, default)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job, data_dir, save_to = (
        options.pop(name) for name in ("job", "data_dir", "save_to")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("saleyard").setLevel(logging.INFO)
    result = discover_jobs(modules)[job](build_session(), data_dir, **options)
    if save_to:
        outputs.overwrite_table(result, save_to)
    else:
        result.show(truncate=40)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    if default is None or isinstance(default, str):
        converter = str
    elif isinstance(default, int | float):
        converter = type(default)
    else:
        converter = partial(_read_json, default)
    parser.add_argument(
        flag, type=converter, default=default, help="default: %(default)s"
    )


def _read_json(default: object, text: str) -> object:
    try:
        return _coerce_to_default_type(default, json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _coerce_to_default_type(default: object, value: object) -> object:
    """Coerce parsed JSON to match the structure of the option's default value."""
    if not isinstance(value, list if isinstance(default, Sequence) else dict):
        raise TypeError(f"expected JSON of the same form as {default}")
    if dataclasses.is_dataclass(default):
        nested = {
            name
            for name, attr in vars(default).items()
            if dataclasses.is_dataclass(attr)
        }
        nested_overrides = {
            name: _coerce_to_default_type(getattr(default, name), value[name])
            for name in nested & {*value}
        }
        return dataclasses.replace(default, **value | nested_overrides)
    template = next(iter(default.values())) if isinstance(default, Mapping) else None
    if dataclasses.is_dataclass(template):
        return {
            name: _coerce_to_default_type(template, fields)
            for name, fields in value.items()
        }
    return value
