"""Score customers for churn, estimate revenue at risk and queue retention actions."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from holdfast import tables, views
from holdfast.feeds import FEEDS
from holdfast.learning.outcomes import get_latest_cutoff
from holdfast.operators.quality import QualityCheckError
from holdfast.operators.reports import executive_dashboard
from holdfast.operators.signals import SIGNALS, Facts
from holdfast.plans import (
    backfill,
    dashboard,
    dimension,
    end_to_end,
    experiments,
    exports,
    gate,
    incremental,
    loading,
    monitoring,
    nightly,
    operations,
    payments,
    replay,
    seeding,
    staging,
    statuses,
    tickets,
    training,
)
from holdfast.queries.catalog import QUERIES
from holdfast.session import create_session
from holdfast.settings import Period, Run, ScoreModel
from holdfast.sources.checked_write import ConstraintViolation
from holdfast.sources.extract import FORMATS, Extract
from holdfast.sources.warehouse import ConcurrentWriteError, Warehouse
from holdfast.streaming.catalog import STREAMS
from holdfast.streaming.sink import Sink

_FEEDS = {feed.name: feed for feed in FEEDS}

_OPTIONS = {
    "--warehouse": {"help": "folder of the warehouse"},
    "--source": {
        "help": "folder of the tables that the warehouse starts from; never written to"
    },
    "--input": {
        "help": "folder of the arriving tables, such as raw_transactions.parquet"
    },
    "--format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format of the input",
    },
    "--run-date": {"type": date.fromisoformat, "help": "default: today"},
    "--weights": {"type": Decimal, "nargs": 3, "metavar": ("DAY", "FAILURE", "TICKET")},
    "--calendar": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
    },
    "--output": {
        "help": "new folder for the whole result, instead of showing its first rows"
    },
    "--customers": {"type": int, "default": 500},
    "--resume": {
        "action": "store_true",
        "help": "skip the stages that the last attempt finished",
    },
    "--stop-after": {"choices": nightly.STAGES},
    "--repair": {
        "action": "store_true",
        "help": "set aside the rows that would fail the checks",
    },
    "--strict": {"action": "store_true", "help": "fail on the lowest failing check"},
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--files-per-batch": {"type": int},
    "--until": {
        "type": datetime.fromisoformat,
        "help": "leave later arrivals for another night",
    },
    "--view": {
        "default": dashboard.DASHBOARD_VIEW,
        "help": "name of the view in Spark's catalog",
    },
    "days": {"type": date.fromisoformat, "nargs": "+", "help": "any day of each month"},
    "number": {"type": int},
    "feed": {"choices": _FEEDS},
    "stream": {"choices": STREAMS},
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": "one of %(choices)s"},
}
_STREAM_OPTIONS = ("--interval", "--files-per-batch")
_COMMON_OPTIONS = (
    "--source",
    "--format",
    "--run-date",
    "--weights",
    "--calendar",
    "--output",
)


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed arguments passed to a command handler."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def run(self) -> Run:
        calendar = Period(*self.args.calendar) if self.args.calendar else Run.calendar
        model = ScoreModel(*self.args.weights or ())
        return Run(self.args.run_date or date.today(), model, calendar)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse, self.args.source)

    @cached_property
    def input(self) -> Extract | None:
        return (
            Extract(self.spark, self.args.input, self.args.format)
            if self.args.input
            else None
        )


Command = Callable[[CommandContext], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str], Sequence[str]]] = {}


def _register_command(
    name: str, needs: Sequence[str] = ("--warehouse",), takes: Sequence[str] = ()
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, needs, takes)
        return handler

    return register


@_register_command("seed", takes=["--customers"])
def _seed(call: CommandContext) -> None:
    """Seed an empty warehouse with synthetic customers."""
    seeding.seed_warehouse(call.warehouse, call.args.customers, call.run)


@_register_command("stage-lines", needs=["--warehouse", "--input"])
def _stage_lines(call: CommandContext) -> DataFrame:
    """Load the input feed_lines table into the staging tables."""
    outcomes = staging.stage_lines(call.warehouse, call.input.read(tables.FEED_LINES))
    return outcomes.groupBy("feed", "outcome").count()


@_register_command("stage-files", needs=["feed", "path", "--warehouse"])
def _stage_files(call: CommandContext) -> DataFrame:
    """Load a feed's CSV files into its staging table."""
    outcomes = staging.stage_files(
        call.warehouse, _FEEDS[call.args.feed], call.args.path
    )
    return outcomes.groupBy("feed", "outcome").count()


@_register_command("load", takes=["--input"])
def _load(call: CommandContext) -> DataFrame:
    """Load all four feeds from --input, or from the staging tables if it is omitted."""
    loads = loading.load_warehouse(call.warehouse, call.input, call.run)
    return loading.load_report(call.warehouse.snapshot(), loads.values())


@_register_command("load-and-score", takes=["--input"])
def _load_and_score(call: CommandContext) -> DataFrame:
    """Load all four feeds and run the nightly job on the result."""
    return end_to_end.load_and_score(call.warehouse, call.input, call.run)


@_register_command("load-deliveries", needs=["--warehouse", "--input"])
def _load_deliveries(call: CommandContext) -> DataFrame:
    """Load each payment delivery atomically."""
    load = loading.load_deliveries(call.warehouse, call.input, call.run)
    return loading.delivery_report(load.outcomes(call.warehouse.snapshot()))


@_register_command("add-months", needs=["days", "--warehouse"])
def _add_months(call: CommandContext) -> None:
    """Add months to the calendar, so that their payments can be loaded or replayed."""
    payments.add_months(call.warehouse, call.args.days)


@_register_command("replay", needs=["feed", "--warehouse"])
def _replay_quarantine(call: CommandContext) -> DataFrame:
    """Revalidate a feed's quarantined rows and load those that now pass."""
    replayed = replay.replay_quarantine(
        call.warehouse, _FEEDS[call.args.feed], call.run
    )
    return replayed.groupBy("first_outcome", "outcome").count()


@_register_command("upsert-tickets", needs=["--warehouse", "--input"])
def _upsert_tickets(call: CommandContext) -> DataFrame:
    """Insert new tickets and update existing ones."""
    return (
        tickets.upsert_tickets(call.warehouse, call.input, call.run)
        .groupBy("action")
        .count()
    )


@_register_command("restate-payments", needs=["--warehouse", "--input"])
def _restate_payments(call: CommandContext) -> DataFrame:
    """Update stored payments with restated amounts and statuses."""
    return payments.restate_payments(
        call.warehouse, call.input.read(tables.RAW_PAYMENTS)
    )


@_register_command("store-by-month")
def _partition_payments_by_month(call: CommandContext) -> None:
    """Rewrite the payments table partitioned by month."""
    payments.store_by_month(call.warehouse, call.run.calendar)


@_register_command("apply-changes", needs=["--warehouse", "--input"])
def _apply_changes(call: CommandContext) -> None:
    """Merge customer changes into the dimension table and write audit records."""
    dimension.apply_changes(call.warehouse, call.input.read(tables.CUSTOMER_CHANGES))


@_register_command("update-statuses", needs=["--warehouse", "--input"])
def _update_statuses(call: CommandContext) -> None:
    """Apply status changes made by staff to the retention queue."""
    statuses.update_statuses(call.warehouse, call.input.read(tables.STATUS_CHANGES))


@_register_command("run-night", needs=["--warehouse", "--input"], takes=["--until"])
def _run_daily_cycle(call: CommandContext) -> DataFrame:
    """Run the full daily cycle: customer changes, loads, status updates, scoring and queueing."""
    return operations.run_night(call.warehouse, call.input, call.run, call.args.until)


@_register_command("publish-dashboard", takes=["--view"])
def _publish_dashboard(call: CommandContext) -> DataFrame:
    """Publish the dashboard at a stable name and location, always reflecting the latest run."""
    dashboard.set_up_dashboard(call.warehouse, call.args.view)
    return call.spark.table(call.args.view)


@_register_command("nightly", takes=["--resume", "--stop-after"])
def _run_nightly(call: CommandContext) -> DataFrame:
    """Refresh the summary, scores and revenue at risk, queue offers and show the dashboard."""
    nightly.run_nightly(
        call.warehouse,
        call.run,
        resume=call.args.resume,
        stop_after=call.args.stop_after,
    )
    return executive_dashboard(call.warehouse.read(tables.FEATURES))


@_register_command("nightly-gated", takes=["--repair"])
def _run_nightly_gated(call: CommandContext) -> DataFrame:
    """Run the nightly job and publish the results only if all quality checks pass."""
    attempt = gate.run_gated(call.warehouse, call.run, repair=call.args.repair)
    if attempt.failure:
        raise attempt.failure
    return executive_dashboard(call.warehouse.read(tables.FEATURES))


@_register_command("merge-totals", needs=["number", "--warehouse", "--input"])
def _merge_totals(call: CommandContext) -> DataFrame:
    """Merge a numbered batch of new facts into the stored totals and show the updated signals."""
    incremental.merge_load(call.warehouse, call.args.number, Facts.read(call.input))
    summary = incremental.summary_from_totals(call.warehouse.snapshot(), call.run)
    return summary.select("customer_id", *SIGNALS)


@_register_command("check", takes=["--strict"])
def _run_quality_checks(call: CommandContext) -> DataFrame:
    """Run the quality checks on the published tables."""
    report = gate.check_stored_run(call.warehouse, call.run, strict=call.args.strict)
    return report.orderBy("check_id")


@_register_command("export", needs=["folder", "--warehouse"])
def _export(call: CommandContext) -> None:
    """Export the three CSV reports to a folder."""
    exports.export_reports(call.warehouse.snapshot(), call.args.folder)


@_register_command("backfill")
def _backfill(call: CommandContext) -> None:
    """Backfill month-end scores for every customer up to the run date."""
    backfill.backfill_scores(call.warehouse, call.run.history, call.run.model)


@_register_command("learn")
def _retrain_models(call: CommandContext) -> DataFrame:
    """Retrain the churn and offer models, store their predictions and show the new weights."""
    training.train_churn_model(
        call.warehouse, get_latest_cutoff(call.run.as_of), call.run
    )
    training.store_learned_revenue_at_risk(call.warehouse, call.run)
    training.recommend_offers(call.warehouse, call.run)
    return call.warehouse.read(training.SCORE_WEIGHTS)


@_register_command("experiment", needs=["name", "--warehouse"])
def _assign_experiment_arms(call: CommandContext) -> DataFrame:
    """Assign the latest run's at-risk customers to treatment and control arms."""
    snapshot = call.warehouse.snapshot()
    features = snapshot.read(tables.FEATURES).join(
        snapshot.read(tables.CUSTOMERS), "customer_id"
    )
    return experiments.start_experiment(
        call.warehouse, call.args.name, features, call.run
    )


@_register_command("experiment-results", needs=["name", "--warehouse"])
def _experiment_results(call: CommandContext) -> DataFrame:
    """Compare customer return rates between the two arms of an experiment."""
    return experiments.experiment_results(call.warehouse.snapshot(), call.args.name)


@_register_command(
    "stream", needs=["stream", "--warehouse", "--input"], takes=_STREAM_OPTIONS
)
def _stream(call: CommandContext) -> None:
    """Run a streaming query over the available input, or continuously if --interval is set."""
    source = replace(call.input, files_per_batch=call.args.files_per_batch)
    sink = Sink(call.warehouse, call.args.interval)
    STREAMS[call.args.stream](source, sink, call.run).awaitTermination()


@_register_command("sql", needs=["statement", "--warehouse"])
def _sql(call: CommandContext) -> DataFrame:
    """Run Spark SQL over the warehouse's tables and the dashboard view."""
    views.create_views(call.warehouse.snapshot(), call.run)
    return call.spark.sql(call.args.statement)


@_register_command("query", needs=["query", "folder"])
def _query(call: CommandContext) -> DataFrame:
    """Run a report or dry-run a job on a folder of tables without modifying it."""
    query = QUERIES[call.args.query]
    kwargs = {"run": call.run} if "run" in inspect.signature(query).parameters else {}
    return query(call.spark, call.args.folder, **kwargs)


@_register_command("timings")
def _timings(call: CommandContext) -> DataFrame:
    """Show stage durations for the nightly job."""
    return monitoring.stage_times(call.warehouse.read(tables.STAGE_LOG))


@_register_command("unlisted")
def _list_unreferenced_folders(call: CommandContext) -> None:
    """List superseded and orphaned folders for cleanup by a retention policy."""
    for folder in call.warehouse.unlisted_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdfast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required_args, optional_args) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(perform=handler)
        for option in (*required_args, *optional_args, *_COMMON_OPTIONS):
            kwargs = (
                {"required": option in required_args} if option.startswith("--") else {}
            )
            subparser.add_argument(option, **_OPTIONS.get(option, {}), **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 on a constraint violation, failed quality check or write conflict."""
    args = build_parser().parse_args(argv)
    try:
        result = args.perform(CommandContext(create_session(), args))
    except (ConstraintViolation, QualityCheckError, ConcurrentWriteError) as error:
        print(f"holdfast: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(50, truncate=False)
    return 0
