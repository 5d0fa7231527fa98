"""Command-line interface: ``python -m enrollsync <job> <input_dir> [options]``.

Each job's options are derived from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import get_args, get_type_hints

from enrollsync.jobs import JOBS, STATEFUL_JOBS, Job
from enrollsync.model import SESSION_ZONE, CrmNames, Run
from enrollsync.session import build_session


def epoch_ms(text: str) -> int:
    """Parse epoch milliseconds or an ISO timestamp (UTC unless it has an offset) into epoch milliseconds."""
    if text.isdigit():
        return int(text)
    parsed = datetime.fromisoformat(text)
    return round(
        (parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)).timestamp() * 1000
    )


def crm_names(text: str) -> CrmNames:
    """Names given as ``courses=2-17,instances=2-18``; the others keep their defaults."""
    return CrmNames(**dict(pair.split("=", 1) for pair in text.split(",")))


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-start",
        type=epoch_ms,
        help="ISO time or epoch milliseconds (default: now)",
    )
    parser.add_argument(
        "--zone", default=SESSION_ZONE, help="of live sessions (default: %(default)s)"
    )
    parser.add_argument(
        "--recover-dates",
        action="store_true",
        help="stage courses with free-form dates too",
    )
    parser.add_argument(
        "--crm",
        type=crm_names,
        default=CrmNames(),
        help="the CRM's object names, as courses=2-17,...",
    )


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints, (_, (dir_param, _), *parameters) = (
        get_type_hints(job),
        inspect.signature(job).parameters.items(),
    )
    parser.add_argument(
        "input_dir",
        help=(
            "the outbox" if dir_param == "outbox_dir" else "the folder of landed tables"
        ),
    )
    for name, parameter in parameters:
        flag = f"--{name.replace('_', '-')}"
        if type_hints[name] is Run:
            _add_run_options(parser)
        elif name in ("state_dir", "outbox_dir") and job.__name__ in STATEFUL_JOBS:
            parser.add_argument(flag, required=True)
        elif parameter.default is False:
            parser.add_argument(flag, action="store_true")
        else:
            value_type, *_ = get_args(type_hints[name]) or (type_hints[name],)
            help_text = None if parameter.default is None else "default: %(default)s"
            converter = crm_names if value_type is CrmNames else value_type
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="enrollsync", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    if "run_start" in options:
        start_ms = options.pop("run_start")
        settings = {
            setting: options.pop(setting)
            for setting in ("zone", "recover_dates", "crm")
        }
        options["run"] = Run(
            Run.now().start_ms if start_ms is None else start_ms, **settings
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("enrollsync").setLevel(logging.INFO)
    result = jobs[job_name](
        build_session(f"enrollsync {job_name}"), options.pop("input_dir"), **options
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=80)
