"""The command line. Each command is one Spark application, for any scheduler to start."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.catalogue import all_queries
from quotemill.operators.merges import replace_groups
from quotemill.plans import companies, maintenance, prices, recovery, restore
from quotemill.plans.build import BuildOptions, BuildResult, build
from quotemill.plans.daily import Providers, run_daily, dry_run_fetch
from quotemill.plans.gaps import fill_gaps
from quotemill.plans.pruning import prune_objects
from quotemill.plans.retirement import retire_unwatched
from quotemill.plans.windows import build_shared_windows
from quotemill.run import Run
from quotemill.session import build_session, checkpoint, create_small_df
from quotemill.sources.archive import Archive
from quotemill.sources.documents import DATASETS, OBJECT_STORE, STOCK_PRICES
from quotemill.sources.folders import read_folder_objects
from quotemill.sources.live import (
    LivePriceFeed,
    LiveProvider,
    UrlTransport,
    price_library_transport,
)
from quotemill.sources.providers import (
    FetchPolicy,
    JsonProvider,
    PriceProvider,
    RecordedPriceFeed,
    RecordedProvider,
)
from quotemill.sources.snapshot import Snapshot
from quotemill.sources.watchlist import watched_tickers
from quotemill.streaming import loads, marts, monitors
from quotemill.streaming.runner import read_document_stream, read_parquet_stream
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import (
    DEFAULT_TICKER_BUCKETS,
    RAW_COMPANY_PROFILES,
    RAW_STOCK_PRICES,
    RAW_TABLES,
)

TESTS_FAILED = 1


class Invocation:
    """Turns the options of one command into the objects that jobs take."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    @cached_property
    def warehouse(self) -> Warehouse:
        given = self.options
        return Warehouse(
            self.spark,
            given.warehouse,
            given.environment,
            given.name,
            given.ticker_buckets,
        )

    @cached_property
    def run(self) -> Run:
        return Run(self.options.run_date, self.options.run_time)

    @cached_property
    def tickers(self) -> DataFrame:
        if self.options.tickers:
            lists = create_small_df(
                self.spark, [("", self.options.tickers)], schemas.WATCHLIST
            )
        elif self.options.watchlist:
            reader = self.spark.read.schema(schemas.to_ddl(schemas.WATCHLIST))
            lists = reader.parquet(self.options.watchlist)
        else:
            raise SystemExit("give --tickers or --watchlist")
        return watched_tickers(lists)

    @cached_property
    def build_options(self) -> BuildOptions:
        given = self.options
        return BuildOptions(
            given.gate, given.quarantine, given.full_refresh, given.lookback_days
        )

    @cached_property
    def policy(self) -> FetchPolicy:
        return FetchPolicy(
            pause_seconds=self.options.pause, connections=self.options.connections
        )

    def live_prices(self) -> LivePriceFeed:
        url = self.options.prices_url
        return LivePriceFeed(
            UrlTransport(url) if url else price_library_transport, self.policy
        )

    def prices(self) -> PriceProvider:
        if self.options.recorded:
            return RecordedPriceFeed(
                Snapshot(self.spark, self.options.recorded).read("price_feed")
            )
        return self.live_prices()

    def provider(self, kind: str) -> JsonProvider:
        """The provider of a 'profile' or a 'statement'."""
        if self.options.recorded:
            recording = Snapshot(self.spark, self.options.recorded)
            return RecordedProvider(recording.read(f"{kind}_responses"))
        if url := getattr(self.options, f"{kind}s_url"):
            return LiveProvider(UrlTransport(url), self.policy)
        raise SystemExit(f"give --{kind}s-url or --recorded")

    def arriving(self, table: str, columns: schemas.Columns) -> DataFrame:
        return read_parquet_stream(
            self.spark, f"{self.options.landing}/{table}", columns
        )


def _exit_code(result: BuildResult) -> int:
    return 0 if result.passed else TESTS_FAILED


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _daily(given: Invocation) -> int:
    """load profiles and prices, then build and test the models"""
    statements = given.provider("statement") if given.options.with_statements else None
    providers = Providers(given.prices(), given.provider("profile"), statements)
    job = (given.warehouse, providers, given.tickers, given.run, given.build_options)
    if not given.options.attempts:
        return _exit_code(run_daily(*job).build)
    if not given.options.gate:
        raise SystemExit(
            "--attempts completes a run only if its tests pass, so it needs the gate"
        )
    retries = recovery.Retries(given.options.attempts, given.options.retry_wait)
    return 0 if recovery.run_with_retries(*job, retries) else TESTS_FAILED


def _recover(given: Invocation) -> int:
    """set aside the raw rows that fail any test, and build afresh"""
    return (
        0
        if recovery.recover_build(given.warehouse, given.tickers, given.run)
        else TESTS_FAILED
    )


def _prices(given: Invocation) -> None:
    """load the bars that are not stored yet, or reload from a date"""
    job = (given.warehouse, given.prices(), given.tickers)
    if given.options.start:
        prices.backfill(*job, given.options.start, given.run)
    elif given.options.per_ticker:
        prices.catch_up(*job, given.run)
    else:
        prices.load_prices(*job, given.run)


def _profiles(given: Invocation) -> None:
    """fetch and upsert company profiles"""
    companies.load_profiles(
        given.warehouse, given.provider("profile"), given.tickers, given.run
    )


def _statements(given: Invocation) -> None:
    """fetch income statements and replace each ticker's stored ones"""
    provider = given.provider("statement")
    companies.load_statements(given.warehouse, provider, given.tickers, given.run)


def _build(given: Invocation) -> int:
    """build and test staging and the marts"""
    return _exit_code(
        build(given.warehouse, given.tickers, given.run, given.build_options)
    )


def _trial(given: Invocation) -> None:
    """ask the live providers about every ticker, and store nothing"""
    providers = (
        given.live_prices(),
        given.provider("profile"),
        given.provider("statement"),
    )
    _write_or_show(
        dry_run_fetch(*providers, given.tickers, given.run), given.options.output
    )


def _import(given: Invocation) -> None:
    """replace the three raw tables by those of a snapshot folder"""
    snapshot = Snapshot(given.spark, given.options.snapshot)
    tables = {name: snapshot.read(name) for name in RAW_TABLES}
    maintenance.import_raw(given.warehouse, tables)


def _restore(given: Invocation) -> None:
    """rebuild a dataset from the archive"""
    dataset = DATASETS[given.options.dataset]
    warehouse = given.warehouse
    if given.options.documents:
        objects = read_folder_objects(
            given.spark, given.options.documents, f"{dataset.name}/"
        )
        records = restore.read_documents(warehouse, objects, dataset)
    else:
        records = Archive(warehouse, dataset).read()
    restored = restore.restore(warehouse, records, dataset)
    if given.options.promote:
        restore.promote(warehouse, restored, dataset, given.run, given.options.force)


def _repair(given: Invocation) -> None:
    """reload the tickers whose stored prices predate a split"""
    offered = (
        given.prices()
        .ask(build_shared_windows(given.tickers, given.options.start, given.run))
        .bars
    )
    _write_or_show(
        maintenance.repair_splits(given.warehouse, offered, given.run),
        given.options.output,
    )


def _fill(given: Invocation) -> None:
    """refetch the holes in the watched price histories"""
    report = fill_gaps(given.warehouse, given.prices(), given.tickers, given.run)
    _write_or_show(report, given.options.output)


def _retire(given: Invocation) -> None:
    """move all rows of tickers that are no longer watched to the retired layer"""
    _write_or_show(
        retire_unwatched(given.warehouse, given.tickers, given.run),
        given.options.output,
    )


def _prune(given: Invocation) -> None:
    """move the archived documents that no restore needs to the cold layer"""
    if given.options.documents:
        objects = checkpoint(read_folder_objects(given.spark, given.options.documents))
        same_key = partial(replace_groups, keys=["object_key"])
        given.warehouse.table(OBJECT_STORE).merge(objects, same_key)
    _write_or_show(prune_objects(given.warehouse), given.options.output)


def _compact(given: Invocation) -> None:
    """write a price table with one current bar per ticker and day"""
    maintenance.compact_prices(
        given.warehouse, given.warehouse.table(RAW_STOCK_PRICES).read()
    )


def _sample(given: Invocation) -> None:
    """fill another environment with a share of each sector's companies"""
    options = given.options
    warehouse = given.warehouse
    if options.target == options.environment:
        raise SystemExit(
            "the sample would replace its own source; choose another target"
        )
    source = {name: warehouse.table(spec).read() for name, spec in RAW_TABLES.items()}
    target = warehouse.in_environment(options.target)
    _write_or_show(
        maintenance.copy_sample(source, target, options.share, options.seed),
        options.output,
    )


def _stream(given: Invocation) -> None:
    """apply what has landed since the last run to a streaming table"""
    warehouse = given.warehouse

    def bars() -> DataFrame:
        return given.arriving("raw_stock_prices", schemas.RAW_STOCK_PRICES)

    def answers(kind: str) -> DataFrame:
        return given.arriving(f"{kind}_responses", schemas.RESPONSES)

    match given.options.job:
        case "documents":
            objects = read_document_stream(warehouse, given.options.landing)
            loads.load_price_documents(warehouse, objects)
        case "profiles":
            loads.upsert_profiles(warehouse, answers("profile"))
        case "statements":
            loads.replace_statements(warehouse, answers("statement"))
        case "fact":
            marts.merge_fact(
                warehouse, bars(), warehouse.table(RAW_COMPANY_PROFILES).read()
            )
        case "weeks":
            marts.update_weekly_closes(warehouse, bars())
        case "quotes":
            marts.update_latest_quotes(warehouse, bars())
        case "faults":
            monitors.count_faults(warehouse, bars(), given.tickers)
        case "health":
            logs = {"profiles": answers("profile"), "statements": answers("statement")}
            monitors.monitor_providers(warehouse, logs)


def _follow(given: Invocation) -> None:
    """merge the bars that an environment has archived since the last run into a streaming table"""
    source = given.warehouse.in_environment(given.options.source)
    loads.load_prices_from_archive(given.warehouse, Archive(source, STOCK_PRICES))


def _query(given: Invocation) -> None:
    """run a named query on a snapshot folder"""
    query = all_queries()[given.options.query]
    _write_or_show(query(given.spark, given.options.snapshot), given.options.output)


def _shared_options() -> dict[str, argparse.ArgumentParser]:
    names = ("place", "clock", "tickers", "providers", "models", "output")
    groups = {name: argparse.ArgumentParser(add_help=False) for name in names}

    option = groups["place"].add_argument
    option("--warehouse", required=True, help="root folder of the warehouse")
    option(
        "--environment", default="dev", help="for example dev or prod (default: dev)"
    )
    option(
        "--name",
        default="market",
        help="prefix of the catalog namespaces (default: market)",
    )
    option(
        "--ticker-buckets",
        type=int,
        default=DEFAULT_TICKER_BUCKETS,
        help="for new tables",
    )

    option = groups["clock"].add_argument
    now = datetime.now(UTC)
    option(
        "--run-date",
        type=date.fromisoformat,
        default=now.date(),
        help="default: today, UTC",
    )
    option(
        "--run-time",
        type=time.fromisoformat,
        default=now.time(),
        help="default: now, UTC",
    )

    option = groups["tickers"].add_mutually_exclusive_group().add_argument
    option("--watchlist", help="Parquet table of labelled ticker lists")
    option(
        "--tickers", type=lambda text: text.split(","), help="comma-separated tickers"
    )

    option = groups["providers"].add_argument
    option(
        "--recorded",
        help="snapshot folder whose recorded answers stand in for the providers",
    )
    for kind in ("prices", "profiles", "statements"):
        option(
            f"--{kind}-url",
            type=os.path.expandvars,
            help="with {ticker} and any $VARIABLE",
        )
    option(
        "--connections",
        type=int,
        default=FetchPolicy.connections,
        help="requests at a time",
    )
    option(
        "--pause",
        type=float,
        default=FetchPolicy.pause_seconds,
        help="seconds after each",
    )

    option = groups["models"].add_argument
    option(
        "--no-gate",
        dest="gate",
        action="store_false",
        help="build marts despite failed tests",
    )
    option(
        "--quarantine",
        action="store_true",
        help="set aside rows that would fail staging tests",
    )
    option("--full-refresh", action="store_true", help="rebuild the whole fact")
    option(
        "--lookback-days",
        type=int,
        default=0,
        help="merge this many stored days in again",
    )

    groups["output"].add_argument(
        "--output", help="new folder for the result (default: show it)"
    )
    return groups


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("quotemill", description=__doc__)
    commands = parser.add_subparsers(required=True)
    groups = _shared_options()

    def command(
        action: Callable[[Invocation], int | None], *uses: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.lstrip("_"),
            help=action.__doc__,
            parents=[groups[name] for name in uses],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(action=action)
        return sub

    load = ("place", "clock", "tickers", "providers")
    option = command(_daily, *load, "models").add_argument
    option("--with-statements", action="store_true")
    option("--attempts", type=int, help="try each task this often, and log its status")
    option(
        "--retry-wait",
        type=float,
        default=recovery.Retries.wait_seconds,
        help="in seconds",
    )
    command(_recover, "place", "clock", "tickers")
    window = command(_prices, *load).add_mutually_exclusive_group()
    window.add_argument(
        "--start", type=date.fromisoformat, help="reload from this date on"
    )
    window.add_argument(
        "--per-ticker", action="store_true", help="resume each ticker on its own"
    )
    command(_profiles, *load)
    command(_statements, *load)
    command(_build, "place", "clock", "tickers", "models")
    command(_trial, "clock", "tickers", "providers", "output")
    command(_import, "place").add_argument("snapshot")

    option = command(_restore, "place", "clock").add_argument
    option("dataset", choices=DATASETS)
    option(
        "--documents",
        help="folder of JSON documents (default: the warehouse's own archive)",
    )
    option(
        "--promote",
        action="store_true",
        help="also replace the raw table by the result",
    )
    option(
        "--force",
        action="store_true",
        help="promote even if stored tickers or dates are lost",
    )

    option = command(_repair, *load, "output").add_argument
    option(
        "--start", type=date.fromisoformat, required=True, help="first date to compare"
    )
    command(_fill, *load, "output")
    command(_retire, "place", "clock", "tickers", "output")
    option = command(_prune, "place", "output").add_argument
    option(
        "--documents",
        help="folder of JSON documents to copy in first; it is left as it is",
    )
    command(_compact, "place")

    option = command(_sample, "place", "output").add_argument
    option("target", help="the environment to fill")
    option("--share", type=float, default=0.1)
    option("--seed", type=int, default=0)

    option = command(_stream, "place", "tickers").add_argument
    option(
        "job",
        choices="documents profiles statements fact weeks quotes faults health".split(),
    )
    option(
        "--landing",
        required=True,
        help="folder with a subfolder per arriving table or dataset",
    )
    command(_follow, "place").add_argument(
        "source", help="the environment whose archive to read"
    )

    named = command(_query, "output")
    queries = all_queries()
    named.add_argument(
        "query", choices=queries, metavar="query", help="one of those below"
    )
    named.add_argument("snapshot")
    named.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in queries.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    return options.action(Invocation(spark, options)) or 0
