"""Command-line interface: ``python -m marketlake <job> [options]``.

Each job is a subcommand whose options mirror the job's parameters. The exit status is 0 if the
job ran and its checks passed, and 1 otherwise, so that any scheduler can act on it.
"""

import argparse
import datetime as dt
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs import JOBS, Job
from marketlake.plans.gold.replenishment import ReorderPolicy
from marketlake.plans.quality.keys import FAILED
from marketlake.plans.quality.rules import RuleSuite
from marketlake.session import build_session
from marketlake.sources import (
    CatalogSource,
    FileSource,
    JdbcSource,
    Lake,
    MixedSource,
    Source,
)
from marketlake.sources.tables import Table
from marketlake.workspace import materialize

log = logging.getLogger(__name__)

_SOURCE_KINDS = {
    "files": FileSource,
    "jdbc": JdbcSource,
    "catalog": CatalogSource,
    "lake": Lake,
}


def _make_no_rows_check(condition: str) -> Callable[[DataFrame], bool]:
    return lambda df: df.where(condition).isEmpty()


# Success checks for the jobs whose result determines the exit status.
_RESULT_CHECKS = {
    "replenishment_daily_run": _make_no_rows_check("NOT passed"),
    "review_order_integrity_check": _make_no_rows_check(f"result = '{FAILED}'"),
    "foreign_key_audit": _make_no_rows_check("NOT passed"),
    "quality_rule_suite": _make_no_rows_check("NOT passed"),
    "lake_full_refresh": lambda summary_df: not summary_df.isEmpty(),
}


def _reorder_policy(text: str) -> ReorderPolicy:
    return ReorderPolicy(*map(float, text.split(",")))


def _rule_suite(file: str) -> RuleSuite:
    return RuleSuite.from_json(Path(file).read_text(encoding="utf-8"))


def _get_option_overrides() -> dict[str, dict[str, Any]]:
    """Return the argparse settings that cannot be inferred from parameter defaults."""
    now = dt.datetime.now(dt.UTC)
    return {
        "source": {
            "help": "a folder of Parquet tables, or a JSON file that describes the sources"
        },
        "target": {
            "required": True,
            "help": "root folder of the lake that keeps the job's tables",
        },
        "every": {
            "help": "keep running, with a batch at this interval, such as '1 minute'"
        },
        "names": {"nargs": "+", "type": str, "metavar": "TABLE"},
        "run_at": {
            "default": now,
            "help": "ISO time, UTC unless it says otherwise; default: now",
        },
        "run_date": {"default": now.date(), "help": "ISO date; default: today in UTC"},
        "policy": {"type": _reorder_policy, "metavar": "URGENT_ABOVE,MONITOR_ABOVE"},
        "suite": {
            "type": _rule_suite,
            "help": "a JSON file of rules; default: those for items",
        },
    }


def _infer_option(default: Any) -> dict[str, Any]:
    if default is inspect.Parameter.empty:
        return {"required": True}
    if default is None:
        return {}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, "default": default}
    parse = (
        type(default).fromisoformat if isinstance(default, dt.date) else type(default)
    )
    return {"type": parse, "default": default, "help": "default: %(default)s"}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    overrides = _get_option_overrides()
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            settings = _infer_option(parameter.default) | overrides.get(
                parameter.name, {}
            )
            subparser.add_argument("--" + parameter.name.replace("_", "-"), **settings)
        subparser.add_argument(
            "--output", help="store the whole result as a table in this folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print; default: 20"
        )
    return parser


def read_source(spark: SparkSession, path: str) -> Source:
    """Build the source specified by ``--source``.

    A JSON config is a list of objects, each with a ``kind``, that source's arguments and an
    optional ``tables`` list. The entry without ``tables`` is the default source. JDBC ``options``
    may reference environment variables as ``${NAME}`` to keep passwords out of the file.
    """
    if not path.endswith(".json"):
        return FileSource(spark, path)
    sources_by_table, default_source = {}, None
    for entry in json.loads(Path(path).read_text(encoding="utf-8")):
        kind = entry.pop("kind")
        table_names = entry.pop("tables", None)
        if kind not in _SOURCE_KINDS:
            raise ValueError(
                f"kind must be one of {sorted(_SOURCE_KINDS)}, not {kind!r}"
            )
        if "options" in entry:
            entry["options"] = {
                k: os.path.expandvars(str(v)) for k, v in entry["options"].items()
            }
        source = _SOURCE_KINDS[kind](spark, **entry)
        if table_names is None:
            default_source = source
        else:
            sources_by_table |= dict.fromkeys(table_names, source)
    return MixedSource(spark, sources_by_table, default_source)


def _run_job(
    spark: SparkSession, job: Job, output: str | None, show: int, **job_args: Any
) -> bool:
    if "source" in job_args:
        job_args["source"] = read_source(spark, job_args["source"])
    result_df = job(spark, **job_args)
    check_result = _RESULT_CHECKS.get(job.__name__)
    if output:
        result_df = Table(spark, output).replace(result_df)
    elif check_result:
        result_df = materialize(result_df)
    result_df.show(show, truncate=False)
    return check_result is None or check_result(result_df)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, reusing the active session if there is one, and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"marketlake {job_name}"
        )
        if _run_job(spark, JOBS[job_name], **args):
            return 0
        log.error("%s: a check failed", job_name)
    except Exception:
        log.exception("%s failed", job_name)
    return 1
