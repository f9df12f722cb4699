"""Generate command-line options from a job's keyword-only parameters."""

import inspect
import json
import re
from argparse import SUPPRESS, ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from typing import Any

from streamtally.functions.formats import REPORT_STYLES
from streamtally.functions.times import DAY, HOUR, MINUTE, SECOND
from streamtally.jobs.pairs import REDUCERS
from streamtally.operators.folds import Reducer
from streamtally.operators.routing import Router
from streamtally.streaming.deadlines import DeadlineRule
from streamtally.streaming.firing import FiringRule

_DURATION_UNITS = {"d": DAY, "h": HOUR, "m": MINUTE, "s": SECOND, "ms": 1}


def duration(text: str) -> int:
    """Parse a duration such as `500ms`, `4s`, `5m`, `12h` or `1d` into milliseconds."""
    match = re.fullmatch(r"([0-9]+)(d|h|m|s|ms)", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is not a duration such as 4s, 5m or 12h")
    return int(match[1]) * _DURATION_UNITS[match[2]]


def positive_duration(text: str) -> int:
    """Parse a positive duration into milliseconds."""
    return positive_integer(str(duration(text)))


def positive_integer(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ArgumentTypeError("must be above zero")
    return int(text)


def fraction(text: str) -> float:
    """Parse a float strictly between 0 and 1."""
    if not 0 < float(text) < 1:
        raise ArgumentTypeError("must lie between 0 and 1")
    return float(text)


def reducer(name: str) -> Reducer:
    """Look up a reducer by name."""
    if name not in REDUCERS:
        raise ArgumentTypeError(f"choose one of {', '.join(REDUCERS)}")
    return REDUCERS[name]


def router(text: str) -> Router:
    """Parse routing rules from JSON."""
    return Router(**json.loads(text))


def firing_rule(text: str) -> FiringRule:
    """Parse a firing rule from JSON."""
    return FiringRule(**json.loads(text))


def expectation(text: str) -> DeadlineRule:
    """Parse a deadline rule from JSON."""
    config = json.loads(text)
    return DeadlineRule(
        **config | {"limit": positive_duration(config.get("limit", ""))}
    )


# Option definitions are shared: a parameter name has the same meaning in every job that uses it.
_OPTIONS: dict[str, dict[str, Any]] = {
    "at_least": {"type": positive_integer, "help": "the least count that qualifies"},
    "chunk": {"type": positive_integer, "help": "rows per chunk"},
    "clusters": {"type": positive_integer, "help": "number of clusters"},
    "delay": {"type": duration, "help": "how long to wait, in event time"},
    "every": {
        "type": positive_duration,
        "help": "time between two results of an open window",
    },
    "expectation": {
        "type": expectation,
        "help": '{"keys": ["<column>"], "request": "<SQL>", "response": "<SQL>", "limit": "1h"}',
    },
    "field": {"choices": ["pair_key", "pair_value"], "help": "the field to compare"},
    "gap": {"type": positive_duration, "help": "the longest pause within a session"},
    "history": {
        "help": "a folder of Parquet files whose `line`s came before the stream"
    },
    "language": {"choices": list(REPORT_STYLES), "help": "the wording of the report"},
    "lateness": {"type": duration, "help": "how long a closed window can be corrected"},
    "limit": {"type": positive_duration, "help": "time until an alert is raised"},
    "nth": {"type": positive_integer, "help": "rows between two early results"},
    "pattern": {"help": "the regular expression of a word"},
    "reducer": {"type": reducer, "help": f"one of {', '.join(REDUCERS)}"},
    "router": {
        "type": router,
        "help": '{"rules": [["<route>", "<SQL>"]], "default": "<route>"}',
    },
    "rule": {"type": firing_rule, "help": '{"on_row": "<SQL>", "on_close": "<SQL>"}'},
    "share": {"type": fraction, "help": "the least share of a window's views"},
    "size": {"type": positive_duration, "help": "length of a window"},
    "slide": {
        "type": positive_duration,
        "help": "time between the starts of two windows",
    },
    "timeout": {
        "type": positive_duration,
        "help": "idle time after which a key is forgotten",
    },
    "top": {"type": positive_integer, "help": "size of a ranking"},
}


def add_job_options(parser: ArgumentParser, job: Callable) -> None:
    """Add a command-line option for each keyword-only parameter of a job."""
    for parameter in _get_keyword_only_parameters(job):
        option_kwargs = dict(_OPTIONS[parameter.name])
        if option_kwargs.get("type") in (duration, positive_duration):
            option_kwargs[
                "help"
            ] += f" (default: {_format_duration(parameter.default)})"
        elif isinstance(parameter.default, int | float | str):
            option_kwargs["help"] += f" (default: {parameter.default})"
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=SUPPRESS,
            **option_kwargs,
        )


def get_job_options(arguments: Namespace, job: Callable) -> dict[str, Any]:
    """Return the job's keyword arguments that were set on the command line."""
    names = (parameter.name for parameter in _get_keyword_only_parameters(job))
    return {name: getattr(arguments, name) for name in names if name in arguments}


def _get_keyword_only_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind == parameter.KEYWORD_ONLY
    ]


def _format_duration(duration_ms: int) -> str:
    unit = next(
        name for name, unit_ms in _DURATION_UNITS.items() if duration_ms % unit_ms == 0
    )
    return f"{duration_ms // _DURATION_UNITS[unit]}{unit}" if duration_ms else "0s"
