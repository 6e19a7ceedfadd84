"""Batch job entry points that read a snapshot folder. Each call uses its own sandbox warehouse."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quotemill import schemas
from quotemill.models.marts import (
    build_company_dimension,
    fact_from_raw,
    with_traded_value,
)
from quotemill.models.staging import STG_COMPANY_PROFILES
from quotemill.plans import maintenance, prices, recovery
from quotemill.plans.build import NODE_COLUMNS, BuildOptions, build
from quotemill.plans.companies import load_profiles, load_statements
from quotemill.plans.daily import Providers, run_daily
from quotemill.plans.facts import update_fact
from quotemill.plans.gaps import fill_gaps
from quotemill.plans.load_report import LOAD_REPORT
from quotemill.plans.pruning import prune_objects
from quotemill.plans.restore import mark_latest, read_documents, restore
from quotemill.plans.retirement import retire_unwatched
from quotemill.plans.windows import (
    FIRST_LOAD_DAYS,
    compare_windows,
    latest_trade_date,
    build_shared_windows,
    get_resume_date,
)
from quotemill.run import Run
from quotemill.session import run_concurrently, create_small_df
from quotemill.sources.documents import (
    COMPANY_PROFILES,
    FINANCIAL_STATEMENTS,
    OBJECT_STORE,
    STOCK_PRICES,
    Dataset,
)
from quotemill.sources.payloads import normalize_bars
from quotemill.sources.providers import RecordedPriceFeed, RecordedProvider
from quotemill.sources.snapshot import DEFAULT_RUN, Snapshot
from quotemill.sources.watchlist import get_tickers_with_sector
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import (
    DIM_COMPANY,
    FCT_STOCK_PRICES,
    RAW_COMPANY_PROFILES,
    RAW_FINANCIAL_STATEMENTS,
    RAW_STOCK_PRICES,
    RAW_TABLES,
    TableSpec,
)

# Simulates a week with a missed Friday run and a duplicate Tuesday run.
DEFAULT_SCHEDULE = tuple(date(2026, 3, day) for day in (4, 5, 9, 10, 10))
DEFAULT_BACKFILL_START = date(2026, 2, 2)
DEFAULT_FIRST_BUILD = date(2026, 2, 1)


def create_sandbox(
    snapshot: Snapshot, *tables: TableSpec, environment: str = "dev"
) -> Warehouse:
    """Create a sandbox warehouse seeded with the given raw tables from the snapshot."""
    warehouse = Warehouse.sandbox(snapshot.spark, environment)
    maintenance.import_raw(
        warehouse, {spec.name: snapshot.read(spec.name) for spec in tables}
    )
    return warehouse


def create_populated_sandbox(snapshot: Snapshot) -> Warehouse:
    """Create a sandbox with raw prices, profiles and the fact table, as after prior daily runs."""
    warehouse = Warehouse.sandbox(snapshot.spark)
    fact_rows = fact_from_raw(snapshot.prices, snapshot.profiles)
    run_concurrently(
        snapshot.spark,
        lambda: warehouse.replace(RAW_STOCK_PRICES, snapshot.prices),
        lambda: warehouse.replace(RAW_COMPANY_PROFILES, snapshot.profiles),
        lambda: warehouse.replace(FCT_STOCK_PRICES, fact_rows),
    )
    return warehouse


def recorded_providers(snapshot: Snapshot) -> Providers:
    """Return price and profile providers that replay the snapshot's recorded responses."""
    return Providers(
        _recorded_price_feed(snapshot),
        RecordedProvider(snapshot.read("profile_responses")),
    )


def _recorded_price_feed(snapshot: Snapshot) -> RecordedPriceFeed:
    return RecordedPriceFeed(snapshot.read("price_feed"))


def load_windows(spark: SparkSession, folder: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Return each watchlist ticker's shared and per-ticker windows for the next price fetch."""
    snapshot = Snapshot(spark, folder)
    return compare_windows(
        get_tickers_with_sector(snapshot.read("watchlist")), snapshot.prices, run
    )


def fetch_prices(spark: SparkSession, folder: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Dry-run the daily load and return the fetched bars, with a `reason` on rejected ones."""
    snapshot = Snapshot(spark, folder)
    start = get_resume_date(latest_trade_date(snapshot.prices), run)
    return normalize_bars(
        _recorded_price_feed(snapshot)
        .ask(build_shared_windows(snapshot.tickers, start, run))
        .bars
    )


def ingest_prices(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run one daily load and return the raw price table."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_sandbox(snapshot, RAW_STOCK_PRICES)
    prices.load_prices(warehouse, _recorded_price_feed(snapshot), snapshot.tickers, run)
    return warehouse.table(RAW_STOCK_PRICES).read()


def ingest_prices_first_load(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the initial two-year load in a new environment and return the raw price table."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    prices.load_prices(warehouse, _recorded_price_feed(snapshot), snapshot.tickers, run)
    return warehouse.table(RAW_STOCK_PRICES).read()


def first_load_report(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the initial price load and return its load report, covering every watchlist ticker."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    prices.load_prices(warehouse, _recorded_price_feed(snapshot), snapshot.tickers, run)
    return warehouse.table(LOAD_REPORT).read().drop("logged_at")


def scheduled_price_runs(
    spark: SparkSession, folder: str, run_dates: Sequence[date] = DEFAULT_SCHEDULE
) -> DataFrame:
    """Run an incremental price load for each run date and return one summary row per run."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_sandbox(snapshot, RAW_STOCK_PRICES)
    feed = _recorded_price_feed(snapshot)
    tickers = snapshot.tickers
    table = warehouse.table(RAW_STOCK_PRICES)
    summaries = []
    for run_no, run_date in enumerate(run_dates, start=1):
        result = prices.load_prices(warehouse, feed, tickers, Run(run_date))
        counts = (
            result.tickers_loaded,
            result.rows_loaded,
            result.rows_rejected,
            table.read().count(),
        )
        summaries.append((run_no, run_date, result.resumed_after, *counts))
    schema = {
        "run_no": "int",
        "run_date": "date",
        "resumed_after": "date",
        **dict.fromkeys(
            ("tickers_loaded", "rows_loaded", "rows_rejected", "table_rows"), "bigint"
        ),
    }
    start_sql = (
        f"coalesce(date_add(resumed_after, 1), date_sub(run_date, {FIRST_LOAD_DAYS}))"
    )
    runs = create_small_df(spark, summaries, schema).withColumn(
        "resumed_after", expr(start_sql)
    )
    return runs.withColumnRenamed("resumed_after", "window_start")


def backfill_prices(
    spark: SparkSession,
    folder: str,
    start: date = DEFAULT_BACKFILL_START,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Backfill prices from `start` onwards and return the raw price table."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_sandbox(snapshot, RAW_STOCK_PRICES)
    prices.backfill(
        warehouse, _recorded_price_feed(snapshot), snapshot.tickers, start, run
    )
    return warehouse.table(RAW_STOCK_PRICES).read()


def catch_up_prices(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load each ticker from its own watermark and return the added rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_sandbox(snapshot, RAW_STOCK_PRICES)
    return prices.catch_up(
        warehouse, _recorded_price_feed(snapshot), snapshot.tickers, run
    ).added


def fill_price_gaps(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Backfill gaps in watchlist tickers' price histories and return the outcome per gap."""
    snapshot = Snapshot(spark, folder)
    return fill_gaps(
        create_populated_sandbox(snapshot),
        _recorded_price_feed(snapshot),
        snapshot.tickers,
        run,
    )


def ingest_profiles(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run one daily load and return the raw profile table."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_sandbox(snapshot, RAW_COMPANY_PROFILES)
    provider = RecordedProvider(snapshot.read("profile_responses"))
    load_profiles(warehouse, provider, snapshot.tickers, run)
    return warehouse.table(RAW_COMPANY_PROFILES).read()


def ingest_financials(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run one load and return the raw financial statement table."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_sandbox(snapshot, RAW_FINANCIAL_STATEMENTS)
    provider = RecordedProvider(snapshot.read("statement_responses"))
    load_statements(warehouse, provider, snapshot.tickers, run)
    return warehouse.table(RAW_FINANCIAL_STATEMENTS).read()


def daily_run(spark: SparkSession, folder: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Run the daily job and return the fact table. Test failures are reported but non-blocking."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_populated_sandbox(snapshot)
    providers = recorded_providers(snapshot)
    run_daily(warehouse, providers, snapshot.tickers, run, BuildOptions(gate=False))
    return warehouse.table(FCT_STOCK_PRICES).read()


def gated_run_log(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the gated daily job, rebuild with failing rows quarantined and return the task log."""
    snapshot = Snapshot(spark, folder)
    retry_policy = recovery.Retries(wait_seconds=0)
    warehouse = create_sandbox(snapshot, RAW_STOCK_PRICES, RAW_COMPANY_PROFILES)
    providers = recorded_providers(snapshot)
    recovery.run_with_retries(
        warehouse, providers, snapshot.tickers, run, retries=retry_policy
    )
    recovery.recover_build(warehouse, snapshot.tickers, run, retry_policy)
    return warehouse.table(recovery.TASK_LOG).read().drop("run_date")


def build_models(
    spark: SparkSession,
    folder: str,
    environment: str = "dev",
    options: BuildOptions = BuildOptions(),
) -> DataFrame:
    """Run a gated build in an empty environment and return the status of every model and test."""
    snapshot = Snapshot(spark, folder)
    raw_tables = (RAW_STOCK_PRICES, RAW_COMPANY_PROFILES)
    warehouse = create_sandbox(snapshot, *raw_tables, environment=environment)
    result = build(warehouse, snapshot.tickers, DEFAULT_RUN, options)
    return create_small_df(spark, result.nodes, NODE_COLUMNS)


def build_models_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Like `build_models`, but first quarantine raw rows that would fail a staging test."""
    return build_models(spark, folder, options=BuildOptions(quarantine=True))


def _create_sandbox_as_of(snapshot: Snapshot, as_of_date: date) -> Warehouse:
    """Create a sandbox with a fact table built from raw rows loaded before `as_of_date`."""
    warehouse = Warehouse.sandbox(snapshot.spark)
    loaded_prices = snapshot.prices.filter(col("_loaded_at").cast("date") < as_of_date)
    model = partial(fact_from_raw, raw_profiles=snapshot.profiles)
    update_fact(warehouse, loaded_prices, model, Run(as_of_date), full_refresh=True)
    return warehouse


def fct_incremental(
    spark: SparkSession,
    folder: str,
    first_build_date: date = DEFAULT_FIRST_BUILD,
    lookback_days: int = 0,
) -> DataFrame:
    """Build the fact table as of `first_build_date`, update it incrementally and return it."""
    snapshot = Snapshot(spark, folder)
    model = partial(fact_from_raw, raw_profiles=snapshot.profiles)
    warehouse = _create_sandbox_as_of(snapshot, first_build_date)
    return update_fact(
        warehouse, snapshot.prices, model, DEFAULT_RUN, lookback_days=lookback_days
    )


def fct_lookback_merge(
    spark: SparkSession, folder: str, lookback_days: int = 7
) -> DataFrame:
    """Like `fct_incremental`, but also upsert recent late-arriving bars and corrections."""
    return fct_incremental(spark, folder, lookback_days=lookback_days)


def fct_sync_schema(
    spark: SparkSession, folder: str, first_build_date: date = DEFAULT_FIRST_BUILD
) -> DataFrame:
    """Like `fct_incremental`, but the second build evolves the schema to include traded value."""
    snapshot = Snapshot(spark, folder)

    def model(raw_prices: DataFrame) -> DataFrame:
        return with_traded_value(fact_from_raw(raw_prices, snapshot.profiles))

    return update_fact(
        _create_sandbox_as_of(snapshot, first_build_date),
        snapshot.prices,
        model,
        DEFAULT_RUN,
    )


def compact_raw_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the compacted price table, deduplicated to one current bar per ticker and day."""
    return maintenance.compact_prices(
        Warehouse.sandbox(spark), Snapshot(spark, folder).prices
    )


def repair_adjusted_history(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Reload price histories that predate a stock split and return the repaired tickers."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_sandbox(snapshot, RAW_STOCK_PRICES, RAW_COMPANY_PROFILES)
    return maintenance.repair_splits(
        warehouse, _recorded_price_feed(snapshot).offered(), run
    )


def retire_tickers(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Retire tickers not on the watchlist; return kept and moved counts per table and ticker."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    seed_tables = [
        *(
            (spec, snapshot.read(spec.name))
            for spec in (*RAW_TABLES.values(), OBJECT_STORE)
        ),
        (
            DIM_COMPANY,
            build_company_dimension(STG_COMPANY_PROFILES.apply(snapshot.profiles)),
        ),
        (FCT_STOCK_PRICES, fact_from_raw(snapshot.prices, snapshot.profiles)),
    ]
    run_concurrently(
        spark, *(partial(warehouse.replace, *table) for table in seed_tables)
    )
    return retire_unwatched(
        warehouse, snapshot.tickers, run, [spec for spec, _ in seed_tables]
    )


def prune_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Prune archived objects not needed for a restore and return every object's classification."""
    warehouse = Warehouse.sandbox(spark)
    warehouse.replace(OBJECT_STORE, Snapshot(spark, folder).read(OBJECT_STORE.name))
    return prune_objects(warehouse)


def dev_sample(
    spark: SparkSession, folder: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample companies into a development environment and return their copied row counts."""
    snapshot = Snapshot(spark, folder)
    source = {name: snapshot.read(name) for name in RAW_TABLES}
    return maintenance.copy_sample(source, Warehouse.sandbox(spark), share, seed)


def _read_archived_records(
    warehouse: Warehouse, folder: str, dataset: Dataset
) -> DataFrame:
    objects = Snapshot(warehouse.spark, folder).read("archive_objects")
    return read_documents(warehouse, objects, dataset)


def _restore_dataset(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    warehouse = Warehouse.sandbox(spark)
    return restore(
        warehouse, _read_archived_records(warehouse, folder, dataset), dataset
    )


def read_archive_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return all bars from the archive's readable price documents."""
    return _read_archived_records(Warehouse.sandbox(spark), folder, STOCK_PRICES)


def read_archive_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return all archived profiles, flagging the latest for each ticker."""
    profiles = _read_archived_records(
        Warehouse.sandbox(spark), folder, COMPANY_PROFILES
    )
    return mark_latest(profiles.drop("item_no"))


def restore_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Restore price bars by replaying all archived loads in order."""
    return _restore_dataset(spark, folder, STOCK_PRICES)


def restore_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Restore each ticker's profile from its latest readable document."""
    return _restore_dataset(spark, folder, COMPANY_PROFILES).drop("item_no")


def restore_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Restore each ticker's financial statements from its latest readable document."""
    restored = _restore_dataset(spark, folder, FINANCIAL_STATEMENTS)
    return restored.select(
        "ticker", "item_no", "run_date", *schemas.STATEMENT_VALUE_COLUMNS
    )
