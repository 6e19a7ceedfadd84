"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from quotemill import schemas
from quotemill.catalogue import all_queries
from quotemill.models.current import get_current_closes
from quotemill.models.marts import fact_from_raw
from quotemill.sources.documents import list_objects
from quotemill.sources.folders import read_folder_objects
from quotemill.sources.snapshot import Snapshot
from quotemill.warehouse.layout import RAW_STOCK_PRICES, filter_traded_since
from tests.costs import random_bars
from tests.rows import bar, bars, make_df, march


@pytest.fixture
def plan(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_fact_table_uses_single_filtered_scan_without_shuffle(spark, market, plan):
    snapshot = Snapshot(spark, market)
    plan_text = plan(fact_from_raw(snapshot.prices, snapshot.profiles))
    assert (
        "BroadcastHashJoin" in plan_text
        and "Exchange hashpartitioning" not in plan_text
    )
    assert "GreaterThan(close_price,0.0)" in plan_text
    assert (
        "ReadSchema: struct<ticker:string,sector:string,market_cap:double>" in plan_text
    )


@pytest.mark.usefixtures("no_broadcast")
def test_fact_table_salts_hot_ticker_when_profiles_cannot_be_broadcast(
    spark, rough_market, plan
):
    snapshot = Snapshot(spark, rough_market)
    plan_text = plan(fact_from_raw(snapshot.prices, snapshot.profiles))
    assert (
        re.search(r"hashpartitioning\(ticker#\d+, _salt", plan_text)
        and "Broadcast" not in plan_text
    )


def test_duplicate_bars_are_partially_aggregated_before_shuffle(spark, market, plan):
    plan_text = plan(get_current_closes(Snapshot(spark, market).prices))
    assert (
        plan_text.index("Exchange") < plan_text.index("partial_max")
        and "volume" not in plan_text
    )


def test_trade_date_filter_prunes_older_partitions(warehouse, plan):
    warehouse.replace(RAW_STOCK_PRICES, bars(bar("A", march(-40)), bar("A", march(2))))
    plan_text = plan(
        filter_traded_since(warehouse.table(RAW_STOCK_PRICES).scan(), march(1))
    )
    assert "trade_month=202603" in plan_text and "trade_month=202601" not in plan_text


def test_small_stored_tables_are_broadcast(spark, warehouse, plan):
    stored_df = warehouse.replace(RAW_STOCK_PRICES, bars(bar("A", march(2))))
    large_df = spark.range(10**9).selectExpr("string(id) AS ticker")
    assert "BroadcastHashJoin" in plan(large_df.join(stored_df, "ticker"))


def test_quality_checks_share_one_scan_per_model(spark, market, plan):
    plan_text = plan(all_queries()["dq_report"](spark, market))
    # Two of the four models read prices, and three read profiles.
    assert plan_text.count("raw_stock_prices.parquet") == 2
    assert plan_text.count("raw_company_profiles.parquet") == 3


def test_similarity_search_does_not_recompute_signatures(spark, market, plan):
    assert "signatures" not in plan(
        all_queries()["similar_ticker_pairs"](spark, market)
    )


def test_folder_listing_does_not_read_file_contents(spark, tmp_path, plan):
    assert "read_file" not in plan(
        list_objects(read_folder_objects(spark, str(tmp_path)), "")
    )


@pytest.mark.parametrize("name", ["top_movers", "fetch_profiles"])
def test_window_group_limit_is_applied_before_shuffle(spark, market, plan, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan(all_queries()[name](spark, market))
    )


@pytest.mark.parametrize(
    "name",
    [
        "fetch_financials",
        "fetch_profiles",
        "normalize_financials",
        "reconcile_archive",
        "tier_migrations",
    ],
)
def test_each_json_body_is_parsed_once(spark, market, plan, name):
    assert plan(all_queries()[name](spark, market)).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "dq_report",
        "fct_drift_audit",
        "fct_point_in_time",
        "filled_price_panel",
        "market_breadth",
        "missing_bar_ranges",
        "price_earnings_asof",
        "sector_correlations",
        "sector_daily_returns",
        "universe_coverage",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, market, plan, name):
    plan_text = plan(all_queries()[name](spark, market))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas", plan_text)


@pytest.mark.parametrize("name", ["market_breadth", "load_audit", "reconcile_archive"])
def test_window_shuffle_partition_count_scales_with_input_size(
    spark, tmp_path, plan, setting, name
):
    setting("spark.sql.files.maxPartitionBytes", "16k")

    def count_shuffle_partitions(num_tickers: int) -> int:
        folder = f"{tmp_path}/{num_tickers}"
        random_bars(num_tickers, 50).write.parquet(f"{folder}/raw_stock_prices.parquet")
        make_df(schemas.ARCHIVE_OBJECTS, []).write.parquet(
            f"{folder}/archive_objects.parquet"
        )
        window_subplan = plan(all_queries()[name](spark, folder)).rpartition(
            "Window ["
        )[2]
        return int(
            re.search(r"Exchange hashpartitioning\(.*, (\d+)\)", window_subplan)[1]
        )

    assert count_shuffle_partitions(400) > 3 * count_shuffle_partitions(100)
