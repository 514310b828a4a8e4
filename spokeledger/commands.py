"""CLI command handlers. The first line of each handler's docstring is its help text."""

from argparse import Namespace
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, fields
from datetime import datetime
from functools import cached_property
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from spokeledger.jobs import history
from spokeledger.jobs.books import Books, configured_books
from spokeledger.jobs.exports import export_daily_rides, export_ride_facts
from spokeledger.jobs.extract import extract_sources
from spokeledger.jobs.report_table import ReportTable
from spokeledger.jobs.ride_rollup import StoredRideRollup
from spokeledger.jobs.ride_store import RideStore
from spokeledger.jobs.snapshot import append_snapshot, history_table, read_history
from spokeledger.jobs.validation import validate_sources
from spokeledger.jobs.vehicle_states import VehicleStates
from spokeledger.named_queries import NAMED_QUERIES
from spokeledger.period import Period, utc_run_time
from spokeledger.plans.runs import ReportOptions, ReportRun
from spokeledger.session import build_session
from spokeledger.sources.schemas import REPORT_SOURCES
from spokeledger.sources.settings import SOURCE, TARGET, configured_store
from spokeledger.sources.stores import HISTORY, Folder, Needs, VersionedFolder
from spokeledger.sources.tables import ParquetTables, Tables
from spokeledger.storage.files import temporary_steps
from spokeledger.storage.versioned import LoadId, VersionedTable
from spokeledger.streaming.conversion import ConversionStream
from spokeledger.streaming.corrections import RideCorrectionsStream
from spokeledger.streaming.debts import DebtStream
from spokeledger.streaming.fleet import FleetStream
from spokeledger.streaming.gateways import GatewayTotalsStream
from spokeledger.streaming.rides import DailyRidesStream, RideRateStream

STREAMS = {
    "daily-rides": DailyRidesStream,
    "ride-rate": RideRateStream,
    "ride-corrections": RideCorrectionsStream,
    "gateway-totals": GatewayTotalsStream,
    "conversion": ConversionStream,
    "debts": DebtStream,
    "fleet": FleetStream,
}


@dataclass
class Invocation:
    """A command's arguments and settings. The Spark session is started lazily."""

    arguments: Namespace
    environ: Mapping[str, str]
    cleanup: ExitStack

    @cached_property
    def spark(self) -> SparkSession:
        """The command's Spark session. Intermediate files are deleted when the command ends."""
        spark = SparkSession.getActiveSession() or build_session()
        self.cleanup.enter_context(temporary_steps(spark))
        return spark

    @cached_property
    def run_time(self) -> datetime:
        """The requested run time, defaulting to the current time at first access."""
        return utc_run_time(self.arguments.run_time)

    def require_settings(self, *roles: str) -> None:
        """Fail fast with ``MissingSettings``, before Spark starts, if a role is not configured."""
        for role in roles:
            configured_store(role, self.environ)

    def sources(
        self, *names: str, free_text: bool = False
    ) -> AbstractContextManager[Tables]:
        """Open the named source tables, defaulting to the report's eight sources."""
        requirements = Needs(names or REPORT_SOURCES, free_text=free_text)
        return configured_store(SOURCE, self.environ).sources(self.spark, requirements)

    def report_sources(
        self, open_days: Period | None = None
    ) -> AbstractContextManager[Tables]:
        """Open the source tables with only the columns that the report requires."""
        requirements = Needs(open_days=open_days, report_only=True)
        return configured_store(SOURCE, self.environ).sources(self.spark, requirements)

    def source_folder(self) -> str:
        """Return the source path, for commands that only support file sources."""
        store = configured_store(SOURCE, self.environ)
        if not isinstance(store, Folder) or store.names.stored:
            raise ValueError(
                f"this command needs {SOURCE} to name a folder with the usual names"
            )
        return store.path

    def options(self) -> ReportOptions:
        """Build the report options from the command-line arguments."""
        arg_values = vars(self.arguments)
        return ReportOptions(
            **{field.name: arg_values[field.name] for field in fields(ReportOptions)}
        )

    def deliver(self, df: DataFrame) -> None:
        """Write ``df`` as Parquet if an output folder was given; otherwise show its first rows."""
        if self.arguments.output:
            df.write.parquet(self.arguments.output)
        else:
            df.show(truncate=False)

    @contextmanager
    def report_run(self, period: Period) -> Iterator[ReportRun]:
        """Yield a report run over the source, using the closed books if they end before ``period``."""
        self.require_settings(SOURCE)
        books = configured_books(self.spark, self.environ)
        usable_books = books if books and books.through < period.first else None
        with self.report_sources(
            usable_books.open_days(period) if usable_books else None
        ) as tables:
            yield ReportRun(tables, period, self.run_time, self.options(), usable_books)


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return function.__doc__.partition("\n")[0].replace("``", "")


def snapshot(call: Invocation) -> None:
    """Append the run day's report to the history table in SPOKELEDGER_TARGET."""
    call.require_settings(SOURCE, TARGET)
    append_snapshot(call.spark, call.environ, call.run_time, call.options())
    print(f"the history holds the snapshot of {call.run_time}")


def audit_history(call: Invocation) -> None:
    """Reconcile the history table with the report recomputed from the current sources."""
    call.require_settings(SOURCE, TARGET)
    period = Period(call.arguments.first, call.arguments.last or call.run_time.date())
    with call.report_run(period) as run:
        call.deliver(history.audit_history(read_history(call.spark, call.environ), run))


def compact_history(call: Invocation) -> None:
    """Keep only the latest snapshot of each completed day in a versioned history table."""
    target = configured_store(TARGET, call.environ)
    if not isinstance(target, VersionedFolder):
        raise ValueError(f"this command needs {TARGET} to name a versioned folder")
    table = target.history(call.spark, history_table(call.environ))
    run_time_col = target.names.column(HISTORY, "run_time")
    print(
        f"compacted {history.compact_history(table, call.run_time.date(), run_time_col)} days"
    )


def backfill(call: Invocation) -> None:
    """Backfill the report table's missing and incomplete days. Safe to rerun if interrupted."""
    period = Period(call.arguments.first, call.arguments.last or call.run_time.date())
    with call.report_run(period) as run:
        written_days = ReportTable(call.spark, call.arguments.table).backfill(run)
    print(
        f"stored {len(written_days)} of {len(period.days())} days; any others were finished before"
    )


def rerun(call: Invocation) -> None:
    """Recompute and overwrite a day or date range of the report table."""
    period = Period(call.arguments.first, call.arguments.last or call.arguments.first)
    with call.report_run(period) as run:
        ReportTable(call.spark, call.arguments.table).rerun(run)
    print(f"replaced {period.first} through {period.last}")


def close_books(call: Invocation) -> None:
    """Materialize the rollups of past days, which reports then read from SPOKELEDGER_BOOKS."""
    call.require_settings(SOURCE)
    books = Books(call.spark, call.arguments.books)
    close_date = call.arguments.through
    if call.arguments.restate or not books.table.exists():
        with call.report_sources() as tables:
            books.restate(tables, close_date)
    elif not call.arguments.unchecked:
        with call.report_sources() as tables:
            books.close(tables, close_date)
    elif days := books.days_to_add(close_date):
        with call.report_sources(days) as tables:
            books.extend(tables, close_date)
    print(f"the books are closed through {books.closed().through}")


def extract(call: Invocation) -> None:
    """Copy the source's changed days to a folder and verify that the copy is complete."""
    call.require_settings(SOURCE)
    lookback_days = call.arguments.last_days
    period = (
        None
        if lookback_days is None
        else Period.ending(call.run_time.date(), lookback_days)
    )
    totals = extract_sources(call.spark, call.arguments.folder, call.environ, period)
    totals.groupBy("table_name").sum("row_count", "money_total").orderBy(
        "table_name"
    ).show()


def validate(call: Invocation) -> None:
    """Count and quarantine the source rows that the report would drop or misattribute."""
    with call.sources(free_text=True) as tables:
        findings = validate_sources(tables, call.arguments.quarantine, call.run_time)
        findings.orderBy("check_name").show(truncate=False)


def load_rides(call: Invocation) -> None:
    """Add a batch of new rides to the stored daily rollup."""
    batch_path = call.arguments.batch
    with call.sources("vehicles") as tables:
        tables = tables.replacing(rides=call.spark.read.parquet(batch_path)).verified(
            ["rides"]
        )
        rollup = StoredRideRollup(call.spark, call.arguments.table)
        rollup.load(LoadId(batch_path.rstrip("/")), tables["rides"], tables["vehicles"])
    print(f"the rollup holds {batch_path}")


def merge_rides(call: Invocation) -> None:
    """Merge the change feed into a stored copy of rides, creating it on the first run."""
    store = RideStore(call.spark, call.arguments.table)
    if not store.table.exists():
        with call.sources("rides") as tables:
            store.seed(tables["rides"])
    with call.sources("ride_changes") as tables:
        store.merge(tables["ride_changes"])
    if call.arguments.compact:
        store.compact()
    print(f"the stored rides are at version {store.table.version}")


def read_rides(call: Invocation) -> None:
    """Preview or export the stored rides, with all merged changes applied."""
    call.deliver(RideStore(call.spark, call.arguments.table).read())


def upsert_vehicles(call: Invocation) -> None:
    """Upsert the heartbeat feed into a stored copy of vehicles, creating it on the first run."""
    states = VehicleStates(call.spark, call.arguments.table)
    if not states.table.exists():
        with call.sources("vehicles") as tables:
            states.seed(tables["vehicles"])
    with call.sources("vehicle_heartbeats") as tables:
        states.upsert(tables["vehicle_heartbeats"])
    print(f"the stored states are at version {states.table.version}")


def export_rides(call: Invocation) -> None:
    """Write reported rides with their cities and first-day flag as Parquet partitioned by day."""
    with call.sources("rides", "vehicles", "riders", "cities") as tables:
        exported = export_ride_facts(tables, call.arguments.folder)
    print(f"exported {exported.count()} rides")


def export_days(call: Invocation) -> None:
    """Write rides and fares per day and city as CSV, newest day first."""
    with call.sources("rides", "vehicles") as tables:
        exported = export_daily_rides(
            tables["rides"], tables["vehicles"], call.arguments.folder
        )
    print(f"exported {exported.count()} rows")


def stream(call: Invocation) -> None:
    """Run a streaming job that updates metrics as files arrive in the source folder."""
    source = call.source_folder()
    stream_job = STREAMS[call.arguments.name](
        call.spark, call.arguments.folder, call.arguments.interval
    )
    stream_job.follow(ParquetTables(call.spark, source)).awaitTermination()
    stream_job.result().show(truncate=False)


def query(call: Invocation) -> None:
    """Run a named query and preview or export its result."""
    source = call.source_folder()
    query_fn = NAMED_QUERIES[call.arguments.name]
    kwargs = (
        {"run_time": call.run_time}
        if "run_time" in signature(query_fn).parameters
        else {}
    )
    call.deliver(query_fn(call.spark, source, **kwargs))


def read_table(call: Invocation) -> None:
    """Preview or export a table maintained by a batch or streaming job."""
    call.deliver(VersionedTable(call.spark, call.arguments.table).read())


def list_superseded(call: Invocation) -> None:
    """List the paths that a stored table no longer needs. Nothing is deleted."""
    for path in VersionedTable(call.spark, call.arguments.table).superseded_paths():
        print(path)


def list_queries(_: Invocation) -> None:
    """List the named queries and what each of them returns."""
    width = max(map(len, NAMED_QUERIES))
    for name, query_fn in NAMED_QUERIES.items():
        print(f"{name:{width}}  {get_docstring_summary(query_fn)}")
