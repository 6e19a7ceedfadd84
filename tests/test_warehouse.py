"""Catalog tables, environments, the run log and the shared directory."""

import pickle
import subprocess
import sys
from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from quotemill import schemas
from quotemill.operators.joins import fits_broadcast
from quotemill.operators.merges import replace_groups
from quotemill.session import (
    broadcast_object,
    checkpoint,
    run_concurrently,
    estimate_size_bytes,
    get_shared_dir,
)
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import BAR_KEY, RAW_COMPANY_PROFILES, RAW_STOCK_PRICES
from quotemill.warehouse.run_log import RunLog
from tests.faults import Crash, crash_during_append
from tests.rows import RUN, bag, bar, bars, march, profile, profiles

JANUARY = march(-40)
FEBRUARY = march(-10)
MARCH = march(2)


@pytest.fixture
def table(warehouse):
    prices = warehouse.table(RAW_STOCK_PRICES)
    prices.append(
        bars(bar("A", JANUARY), bar("A", FEBRUARY), bar("B", FEBRUARY), bar("A", None))
    )
    return prices


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same root under new catalog names to simulate a new session without a metastore."""
    return Warehouse(warehouse.spark, warehouse.root, name=f"{warehouse.name}_again")


def test_new_table_is_empty_and_hides_partition_column(warehouse):
    new_table = warehouse.table(RAW_STOCK_PRICES)
    assert new_table.read().dtypes == list(schemas.RAW_STOCK_PRICES.items())
    assert new_table.read().isEmpty() and new_table.latest("trade_date") is None


def test_sql_insert_applies_audit_column_defaults(spark, warehouse):
    table_name = warehouse.table(RAW_STOCK_PRICES).name
    spark.sql(f"INSERT INTO {table_name} (ticker, trade_month) VALUES ('A', 0)")
    row = spark.table(table_name).first()
    assert row["_source"] == "yfinance" and row["_loaded_at"] is not None


def test_writes_match_columns_by_name(table):
    df = bars(bar("C", MARCH, 3.0, open_price=1.0))
    table.append(df.select(*reversed(df.drop("_source").columns)))
    assert bag(table.read().filter("ticker = 'C'")) == bag(df)


def test_merge_rewrites_only_affected_partitions(table):
    old_files = set(table.scan().inputFiles())
    table.merge(bars(bar("A", FEBRUARY, 2.0)), partial(replace_groups, keys=BAR_KEY))
    assert all(
        "trade_month=202602" in file
        for file in old_files ^ set(table.scan().inputFiles())
    )
    assert bag(table.read(), "ticker", "trade_date", "close_price") == Counter(
        [
            ("A", JANUARY, 10.0),
            ("A", FEBRUARY, 2.0),
            ("B", FEBRUARY, 10.0),
            ("A", None, 10.0),
        ]
    )


def test_merge_keys_is_idempotent_when_new_partition_is_unregistered(spark, table):
    batch_df = bars(bar("C", MARCH), bar("C", JANUARY), bar("A", None, 2.0))
    table.merge_keys(batch_df, BAR_KEY, lambda _, updates: updates)
    merged_rows = bag(table.read())
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (trade_month = 202603)")
    table.merge_keys(batch_df, BAR_KEY, lambda _, updates: updates)
    assert bag(table.read()) == merged_rows > bag(batch_df) and merged_rows.total() == 6


def test_merge_keys_replay_completes_upsert_after_partial_append(table):
    batch_df = bars(bar("C", JANUARY), bar("D", JANUARY), bar("A", FEBRUARY, 2.0))
    with crash_during_append(RAW_STOCK_PRICES, "ticker = 'C'"), pytest.raises(Crash):
        table.merge_keys(batch_df, BAR_KEY, lambda _, updates: updates)
    table.merge_keys(batch_df, BAR_KEY, lambda _, updates: updates)
    unchanged_df = bars(bar("A", JANUARY), bar("B", FEBRUARY), bar("A", None))
    assert bag(table.read()) == bag(batch_df) + bag(unchanged_df)


def test_overwrite_clears_partitions_absent_from_input(warehouse, table):
    table.overwrite(bars(bar("C", JANUARY)))
    assert table.latest("trade_date") == JANUARY
    assert bag(
        reopen_warehouse(warehouse).table(RAW_STOCK_PRICES).read(), "ticker"
    ) == Counter([("C",)])


def test_overwrite_evaluates_input_once(spark, table):
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    df = bars(bar("C", JANUARY))
    table.overwrite(df.mapInArrow(count_rows, df.schema))
    assert (row_count.value, table.read().count()) == (1, 1)


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), name="test_narrow", ticker_buckets=3)
    warehouse.replace(
        RAW_COMPANY_PROFILES, profiles(*(profile(f"T{n}") for n in range(40)))
    )
    table = reopen_warehouse(warehouse).table(RAW_COMPANY_PROFILES)
    updates_df = profiles(*(profile(f"T{n}", "Shops") for n in range(40)))
    table.merge(updates_df, partial(replace_groups, keys=["ticker"]))
    assert len(table.partitions()) == 3 and bag(table.read()) == bag(updates_df)


def test_table_can_be_emptied_and_reopened(warehouse, table):
    table.overwrite(bars())
    assert reopen_warehouse(warehouse).table(RAW_STOCK_PRICES).read().isEmpty()


def test_failed_overwrite_preserves_existing_rows(table):
    original_rows = bag(table.read())
    failing_df = table.read().withColumn("volume", raise_error("lost").cast("long"))
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(failing_df)
    assert bag(table.read()) == original_rows


def test_schema_changes_preserve_rows_and_persist_across_sessions(warehouse, table):
    columns = {
        "ticker": "string",
        "trade_date": "date",
        "volume": "double",
        "note": "string",
    }
    assert table.sync_schema(columns) and not table.sync_schema(columns)
    reopened_df = reopen_warehouse(warehouse).table(RAW_STOCK_PRICES).read()
    assert reopened_df.dtypes == list(columns.items())
    assert bag(reopened_df) == bag(table.read())
    assert bag(reopened_df, "volume", "note") == {(100.0, None): 4}


def test_sync_schema_handles_table_without_files(warehouse):
    new_table = warehouse.table(RAW_STOCK_PRICES)
    assert new_table.sync_schema({"ticker": "string", "trade_date": "date"})
    assert new_table.read().columns == ["ticker", "trade_date"]


def test_profile_table_is_broadcast_only_within_threshold(warehouse, setting):
    warehouse.replace(RAW_COMPANY_PROFILES, profiles(profile("A")))
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert fits_broadcast(instance.table(RAW_COMPANY_PROFILES).read())
    setting("spark.sql.autoBroadcastJoinThreshold", "100")
    assert not fits_broadcast(warehouse.table(RAW_COMPANY_PROFILES).read())


@pytest.mark.usefixtures("table")
def test_environments_do_not_share_tables(warehouse):
    assert warehouse.in_environment("prod").table(RAW_STOCK_PRICES).read().isEmpty()


def test_warehouse_path_allows_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the desk's data"), name="test_quoted")
    assert warehouse.replace(RAW_STOCK_PRICES, bars(bar("A", MARCH))).count() == 1
    assert reopen_warehouse(warehouse).table(RAW_STOCK_PRICES).read().count() == 1


def test_warehouse_name_cannot_be_reused_with_different_root(
    spark, warehouse, tmp_path
):
    warehouse.namespace("raw")
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, str(tmp_path / "elsewhere"), name=warehouse.name).namespace(
            "raw"
        )


def test_environment_names_must_be_identifiers(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, str(tmp_path), "../prod")


def test_run_log_reports_unfinished_step(warehouse):
    log = RunLog(warehouse)
    log.started("load", RUN, JANUARY)
    log.completed("load", RUN, 5)
    log.started("load", RUN, FEBRUARY)
    log.completed("other", RUN)
    assert log.unfinished("load").watermark == FEBRUARY
    assert log.unfinished("other") is None


def test_size_estimates_do_not_compound_across_checkpoints(spark):
    df = spark.range(1000)
    for _ in range(6):
        df = checkpoint(df.join(df, "id"))
    assert estimate_size_bytes(df) < 2**63 and df.count() == 1000


def test_broadcast_object_deserializes_without_package_installed(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(spark.sparkContext, "broadcast", pickle.dumps)
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).run_date)"
    payload = broadcast_object(spark, RUN)
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert output.strip() == b"2026-03-10"


def test_sandbox_uses_configured_shared_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Warehouse.sandbox(spark).root


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
