"""Command-line interface: load extracts, build tables, show the dashboard, and run queries and streams."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from auditlake.analytics import queries as analytics
from auditlake.changes import queries as changes
from auditlake.changes.reports import AmberReport, FindingCounts, RiskReport
from auditlake.changes.store import FindingsStore
from auditlake.functions.dates import reporting_date
from auditlake.learning import queries as learning
from auditlake.plans import bronze, build, dashboard, evidence, steps
from auditlake.plans import queries as plans
from auditlake.plans.register import MixedDatesError, Register
from auditlake.plans.risk_report import RISK_REPORT
from auditlake.quality import queries as quality
from auditlake.session import start_session
from auditlake.sources.folders import read_source
from auditlake.sources.lineage import Batch
from auditlake.sources.warehouse import DEFAULT_DATABASE, Warehouse
from auditlake.streaming.landing import BronzeStream, SilverFindingsStream
from auditlake.streaming.risks import EarlyHighRiskLinks, WeeklyRiskScores
from auditlake.streaming.updates import AmberAlerts, RagEscalations, UpdateStream

QUERY_MODULES = (plans, quality, changes, analytics, learning, steps)
STREAMS = {
    "bronze": BronzeStream,
    "silver-findings": SilverFindingsStream,
    "rag-escalations": RagEscalations,
    "weekly-risk-scores": WeeklyRiskScores,
    "early-high-risk-links": EarlyHighRiskLinks,
}
INCREMENTAL_REPORTS = {
    "amber_report": AmberReport,
    "risk_report": RiskReport,
    "finding_counts": FindingCounts,
}

_SELECT_NULL_OPTION = {
    "action": "append_const",
    "const": None,
    "help": "select the entities that have none",
}
OPTIONS = {
    "name": {"help": "the query; see the list command"},
    "job": {"choices": list(STREAMS), "help": "the streaming job"},
    "--raw": {"required": True, "help": "folder with the six <source>.csv extracts"},
    "--format": {
        "choices": list(bronze.EXTRACT_READERS),
        "default": "csv",
        "help": "the extracts' format and suffix",
    },
    "--bronze": {
        "required": True,
        "help": "register folder with the bronze copies and load log",
    },
    "--warehouse": {"required": True, "help": "folder with the silver and gold tables"},
    "--database": {
        "default": DEFAULT_DATABASE,
        "help": "catalog database of those tables",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "reporting date (default: today in UTC, or silver's)",
    },
    "--batch-id": {"help": "id of the batch (default: a new one)"},
    "--load-timestamp": {
        "help": "time of the batch; give both to resume a load that failed"
    },
    "--layer": {"choices": build.LAYERS, "help": "rebuild this layer alone"},
    "--business-unit": {
        "action": "append",
        "default": [],
        "help": "may be given several times",
    },
    "--region": {
        "action": "append",
        "default": [],
        "help": "may be given several times",
    },
    "--no-business-unit": {**_SELECT_NULL_OPTION, "dest": "business_unit"},
    "--no-region": {**_SELECT_NULL_OPTION, "dest": "region"},
    "--inbox": {"required": True, "help": "folder in which files arrive"},
    "--folder": {
        "required": True,
        "help": "folder for the job's tables and checkpoint",
    },
    "--interval": {
        "help": "keep running, and look for files this often, such as '5 minutes'"
    },
    "--output": {
        "help": "new folder for the whole result as Parquet (default: show its start)"
    },
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries by name. Each takes a Spark session and a register folder."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "name" in args and args.name not in get_named_queries():
        parser.error(f"there is no query named {args.name}")
    if args.command is _follow and args.as_of is None:
        parser.error("follow needs --as-of, and the same one each time it is started")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("auditlake").setLevel(logging.INFO)
    try:
        args.command(args)
    except (
        FileNotFoundError,
        FileExistsError,
        MixedDatesError,
        bronze.UnfinishedLoadError,
    ) as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    load_options = ["--raw", "--bronze", "--batch-id", "--load-timestamp"]
    warehouse_options = ["--warehouse", "--database"]
    stream_options = ["--inbox", "--folder", "--interval"]
    commands = {
        "ingest": (_ingest, [*load_options, "--format"]),
        "build": (_build, ["--bronze", *warehouse_options, "--as-of", "--layer"]),
        "refresh": (_refresh, [*load_options, *warehouse_options, "--as-of"]),
        "trace": (_trace, ["--bronze", *warehouse_options, "--as-of"]),
        "dashboard": (
            _dashboard,
            [
                *warehouse_options,
                "--business-unit",
                "--no-business-unit",
                "--region",
                "--no-region",
            ],
        ),
        "query": (_query, ["name", "--bronze", "--as-of", "--output"]),
        "list": (_list, []),
        "stream": (_stream, ["job", *stream_options]),
        "alert": (_alert, ["--bronze", *stream_options]),
        "follow": (_follow, ["--bronze", "--as-of", *stream_options]),
    }
    parser = argparse.ArgumentParser(prog="auditlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (command, options) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _ingest(args: argparse.Namespace) -> None:
    """Land the extracts as bronze Parquet, and log the load."""
    bronze.ingest(
        _get_or_create_session(),
        args.raw,
        args.bronze,
        _create_batch(args),
        args.format,
    ).show(truncate=False)


def _build(args: argparse.Namespace) -> None:
    """Rebuild the silver and gold tables from bronze."""
    warehouse = _create_warehouse(args)
    results = build.rebuild(
        args.bronze, warehouse, args.as_of, [args.layer] if args.layer else build.LAYERS
    )
    if failures := [
        f"{name} {status}: {reason}"
        for name, (status, reason) in results.items()
        if status != "built"
    ]:
        raise SystemExit("\n".join(failures))
    if args.layer != "silver":
        build.summarize_tables(warehouse).show(truncate=False)


def _trace(args: argparse.Namespace) -> None:
    """Store row-level bronze lineage for every finding and entity in the reports, and show row counts."""
    lineage = evidence.store_report_lineage(
        args.bronze, _create_warehouse(args), reporting_date(args.as_of)
    )
    lineage.groupBy("report", "_source_file").count().orderBy(
        "report", "_source_file"
    ).show(truncate=False)


def _refresh(args: argparse.Namespace) -> None:
    """Ingest and build, then show the KPIs for the largest business units and regions."""
    kpis = build.full_refresh(
        args.raw, args.bronze, _create_warehouse(args), args.as_of, _create_batch(args)
    )
    kpis.orderBy("entities_monitored", ascending=False).show()


def _dashboard(args: argparse.Namespace) -> None:
    """Show the dashboard metrics from the stored risk report."""
    selection = dashboard.Selection(args.business_unit, args.region)
    panels = dashboard.build_risk_dashboard(
        _create_warehouse(args).scan_table(RISK_REPORT), selection
    )
    for title, df in panels._asdict().items():
        print(title)
        df.show(truncate=False)


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query on a register folder."""
    query = get_named_queries()[args.name]
    accepts_as_of = "as_of" in inspect.signature(query).parameters
    query_kwargs = {"as_of": reporting_date(args.as_of)} if accepts_as_of else {}
    df = query(_get_or_create_session(), args.bronze, **query_kwargs)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _list(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_named_queries().items():
        print(f"{name:30} {query.__doc__}")


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on new files in the inbox."""
    job = STREAMS[args.job](_get_or_create_session(), args.inbox, args.folder)
    job.start(args.interval).awaitTermination()


def _alert(args: argparse.Namespace) -> None:
    """Record an alert for each incoming update that shows an overdue Amber finding."""
    register = Register.from_bronze(_get_or_create_session(), args.bronze)
    job = AmberAlerts(_get_or_create_session(), args.inbox, args.folder, register)
    job.start(args.interval).awaitTermination()


def _follow(args: argparse.Namespace) -> None:
    """Upsert incoming updates into a copy of the findings, and refresh its reports incrementally."""
    spark = _get_or_create_session()
    register = Register.from_bronze(spark, args.bronze, args.as_of)
    store = FindingsStore(spark, f"{args.folder}/findings")
    store.start_from(read_source(spark, args.bronze, "findings"))
    reports = [
        report_cls(spark, f"{args.folder}/{name}", store, register)
        for name, report_cls in INCREMENTAL_REPORTS.items()
    ]
    job = UpdateStream(spark, args.inbox, args.folder, store, reports)
    job.refresh_reports()
    job.start(args.interval).awaitTermination()


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()


def _create_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_or_create_session(), args.warehouse, args.database)


def _create_batch(args: argparse.Namespace) -> Batch:
    return Batch.new(args.batch_id, args.load_timestamp)
