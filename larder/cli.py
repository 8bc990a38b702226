"""Run any job from the command line or with spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from types import ModuleType
from typing import get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from larder import plans, streaming
from larder.errors import DefinitionError, SchemaError
from larder.functions.times import as_utc
from larder.session import build_session, truncate_lineage, scratch_space

Job = Callable[..., DataFrame]

# Maps each known report status column to the SQL predicate that indicates failure.
FAILURE_CONDITIONS = {
    "suite_success": "NOT suite_success",
    "published": "NOT published",
    "overall_status": "overall_status != 'HEALTHY'",
    "coverage_status": "coverage_status != 'HEALTHY'",
    "drift_alert": "drift_alert",
    "smoke_passed": "verdict = 'FAIL'",
}

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs by name. A job is a public function taking ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def find_jobs() -> dict[str, Job]:
    """Discover all feature store jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def whole_number(text: str) -> int:
    """Parse a non-negative integer, as required for counts, lengths and seeds."""
    if int(text) < 0:
        raise ValueError(f"{text} is negative")
    return int(text)


def time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or ``now``. The time zone defaults to UTC."""
    return (
        datetime.now(timezone.utc)
        if text == "now"
        else as_utc(datetime.fromisoformat(text))
    )


def time_range(text: str) -> tuple[datetime, datetime]:
    """Parse a time range of the form ``start/end``."""
    start, end = map(time, text.split("/"))
    if start > end:
        raise ValueError(f"{text} ends before it starts")
    return start, end


def duration(text: str) -> timedelta:
    """Parse an integer duration in seconds, minutes, hours or days, such as ``90m``."""
    match = re.fullmatch(r"([0-9]+)([smhd])", text)
    if not match:
        raise ValueError(f"{text} is not a duration")
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


# argparse settings for each supported type of job keyword argument.
OPTION_FORMS = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": whole_number, "metavar": "N"},
    float: {"type": float, "metavar": "NUMBER"},
    str: {"metavar": "NAME"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": time, "metavar": "TIME"},
    timedelta: {"type": duration, "metavar": "DURATION"},
    Sequence[int]: {"type": whole_number, "nargs": "+", "metavar": "N"},
    Sequence[str]: {"nargs": "+", "metavar": "NAME"},
    Sequence[datetime]: {"type": time, "nargs": "*", "metavar": "TIME"},
    Sequence[tuple[datetime, datetime]]: {
        "type": time_range,
        "nargs": "+",
        "metavar": "TIME/TIME",
    },
}


def _add_job_parser(subparsers, name: str, job: Job) -> None:
    doc = inspect.getdoc(job)
    epilog = "A TIME is ISO 8601, in UTC by default, or 'now'. A DURATION is like 45s, 90m, 2h, 7d."
    parser = subparsers.add_parser(
        name, help=doc.splitlines()[0], description=doc, epilog=epilog
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; else it is previewed"
    )
    hints = get_type_hints(job)
    for option, default in (inspect.getfullargspec(job).kwonlydefaults or {}).items():
        flag = "--" + option.replace("_", "-")
        if option == "store_dir":
            parser.add_argument(flag, required=True, help="the feature store's folder")
        elif option.endswith("_dir"):
            parser.add_argument(flag, metavar="FOLDER")
        elif hints[option] in OPTION_FORMS:
            help_text = f"default: {_format_value(default)}"
            parser.add_argument(
                flag, default=default, help=help_text, **OPTION_FORMS[hints[option]]
            )


def _format_value(value: object, separator: str = " ") -> str:
    if isinstance(value, tuple):
        return separator.join(_format_value(item, "/") for item in value)
    if isinstance(value, timedelta):
        return f"{value.total_seconds():.0f}s"
    return f"{value:%Y-%m-%dT%H:%M}" if isinstance(value, datetime) else str(value)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job. The exit code is 1 for a failed check and 2 for invalid options or input."""
    jobs = jobs or find_jobs()
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_parser(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name, data_dir, output_dir = (
        options.pop(key) for key in ("job", "data_dir", "output")
    )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    spark = build_session(f"larder {name}")
    try:
        with scratch_space(spark):
            return _output_result(jobs[name](spark, data_dir, **options), output_dir)
    except (AnalysisException, DefinitionError, SchemaError) as error:
        parser.exit(2, f"larder {name}: {error}\n")


def _output_result(result: DataFrame, output_dir: str | None) -> int:
    """Write or preview a result, and return 1 if it reports a failure."""
    failure_conditions = [
        FAILURE_CONDITIONS[column]
        for column in result.columns
        if column in FAILURE_CONDITIONS
    ]
    if failure_conditions:
        result = truncate_lineage(result)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=40)
    return int(
        any(not result.filter(condition).isEmpty() for condition in failure_conditions)
    )
