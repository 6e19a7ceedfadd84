"""End-to-end tests for the command-line interface."""

import pytest

from quotemill.catalogue import all_queries
from quotemill.cli import TESTS_FAILED, main
from quotemill.plans.moves import companion_table_spec
from quotemill.sources.documents import OBJECT_STORE
from quotemill.sources.snapshot import Snapshot
from quotemill.streaming.marts import LATEST_QUOTES
from quotemill.warehouse.layout import (
    FCT_STOCK_PRICES,
    RAW_COMPANY_PROFILES,
    RAW_STOCK_PRICES,
)
from tests.rows import bag, bar, bars, march


@pytest.fixture
def command(warehouse):
    def run(*arguments: str) -> int:
        return main(
            [*arguments, "--warehouse", warehouse.root, "--name", warehouse.name]
        )

    return run


@pytest.fixture
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


def test_import_then_daily_then_sample(warehouse, command, tiny):
    input_args = ["--recorded", tiny, "--watchlist", f"{tiny}/watchlist.parquet"]
    prod_args = ["--environment", "prod"]
    assert command("import", tiny, *prod_args) == 0
    exit_code = command(
        "daily", *input_args, *prod_args, "--run-date", "2026-03-10", "--quarantine"
    )
    assert exit_code == TESTS_FAILED
    prod_env = warehouse.in_environment("prod")
    assert prod_env.table(FCT_STOCK_PRICES).latest("trade_date") == march(9)

    assert command("sample", "dev", *prod_args) == 0
    sample_count, prod_count = (
        env.table(RAW_STOCK_PRICES).read().count() for env in (warehouse, prod_env)
    )
    assert 0 < sample_count < prod_count


def test_profiles_loaded_from_url_can_be_restored(
    warehouse, command, tmp_path, monkeypatch
):
    # Dummy API key for testing.
    monkeypatch.setenv("PROFILE_KEY", "not-a-key")
    (tmp_path / "A.not-a-key").write_text('{"name": "A Ltd"}')
    url = f"{tmp_path.as_uri()}/{{ticker}}.$PROFILE_KEY"
    assert (
        command("profiles", "--tickers", "A,A", "--profiles-url", url, "--pause", "0")
        == 0
    )
    table = warehouse.table(RAW_COMPANY_PROFILES)
    table.overwrite(table.read().limit(0))

    assert command("restore", "company_profiles") == 0 and table.read().isEmpty()
    assert command("restore", "company_profiles", "--promote") == 0
    assert bag(table.read(), "ticker", "company_name") == {("A", "A Ltd"): 1}


def test_maintenance_commands(warehouse, command, tiny, tmp_path):
    watchlist_args = ["--watchlist", f"{tiny}/watchlist.parquet"]
    (tmp_path / "store" / "stock_prices").mkdir(parents=True)
    (tmp_path / "store" / "stock_prices" / ".keep").touch()
    assert command("import", tiny) == 0
    assert command("fill", *watchlist_args, "--recorded", tiny) == 0
    assert command("prune", "--documents", str(tmp_path / "store")) == 0
    assert command("retire", *watchlist_args) == 0
    assert command("recover", *watchlist_args) == 0
    cold_storage_df = warehouse.table(companion_table_spec(OBJECT_STORE, "cold")).read()
    assert bag(cold_storage_df, "object_key", "body", "reason") == {
        ("stock_prices/.keep", "", "stray"): 1
    }
    assert (tmp_path / "store" / "stock_prices" / ".keep").exists()


def test_stream_command(warehouse, command, tmp_path):
    bars(bar("A", march(2))).write.parquet(
        str(tmp_path / "landing" / "raw_stock_prices")
    )
    assert command("stream", "quotes", "--landing", str(tmp_path / "landing")) == 0
    assert warehouse.table(LATEST_QUOTES).read().count() == 1


def test_query_command_writes_result(spark, tiny, tmp_path):
    output_path = str(tmp_path / "result")
    assert main(["query", "ticker_universe", tiny, "--output", output_path]) == 0
    assert bag(spark.read.parquet(output_path), "ticker") == bag(
        Snapshot(spark, tiny).tickers
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["build"], "--tickers or --watchlist"),
        (["profiles", "--tickers", "A"], "--profiles-url"),
        (["sample", "dev"], "its own source"),
    ],
)
def test_invalid_arguments_exit_with_error_message(command, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        command(*arguments)


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in all_queries().values())
