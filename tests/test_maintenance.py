"""Tests for compaction, stock split repair and development sampling."""

import math
from collections import Counter

import pytest

from quotemill.models.current import get_current_bars, get_current_profiles
from quotemill.plans import maintenance
from quotemill.plans.queries import dev_sample
from quotemill.quality.audits import find_unadjusted_splits
from quotemill.sources.snapshot import Snapshot
from quotemill.warehouse.layout import FCT_STOCK_PRICES, RAW_STOCK_PRICES, RAW_TABLES
from tests.rows import (
    NAN,
    RUN,
    RUN_AT,
    bag,
    bar,
    bars,
    feed,
    march,
    feed_bar,
    profile,
    profiles,
)


def test_compaction_accounts_for_every_row(warehouse):
    raw_df = bars(
        *[bar("A", march(2), 1.0, loaded=None)] * 2,
        bar("A", march(2), 2.0),
        bar("A", march(2), NAN, loaded=RUN_AT),
        bar("A", None),
        bar(None, march(2)),
    )
    compacted_df = maintenance.compact_prices(warehouse, raw_df)
    assert bag(compacted_df, "close_price", "n_superseded") == Counter([(2.0, 2)])
    assert bag(warehouse.table(maintenance.UNUSABLE_BARS).read(), "reason") == Counter(
        [("unusable_close",), ("missing_trade_date",), ("missing_ticker",)]
    )


def test_split_repair_reloads_only_stale_tickers_and_refreshes_fact_table(warehouse):
    existing_df = bars(
        *(
            bar(ticker, march(day))
            for ticker in ("SPLIT", "NOISY")
            for day in range(1, 7)
        )
    )
    warehouse.replace(RAW_STOCK_PRICES, existing_df)
    feed_df = feed(
        *(feed_bar("SPLIT", march(day), 5.0) for day in range(2, 8)),
        *(feed_bar("NOISY", march(day), 5.0) for day in range(3, 8)),
    ).offered()

    repairs_df = maintenance.repair_splits(warehouse, feed_df, RUN)
    assert bag(repairs_df) == Counter([("SPLIT", 5, march(2), 5, 6, 7)])
    assert bag(
        warehouse.table(FCT_STOCK_PRICES).read(), "ticker", "close_price"
    ) == Counter({("SPLIT", 10.0): 1, ("SPLIT", 5.0): 6, ("NOISY", 10.0): 6})
    assert maintenance.repair_splits(warehouse, feed_df, RUN).isEmpty()


def test_split_detection_ignores_bad_bars_and_price_crashes():
    histories = {
        "SPLIT": [30.0, 30.0, 10.2, 10.0],
        "REVERSE": [1.0, 1.0, 10.0, 10.0],
        "BAD_BAR": [10.0, 10.0, 100.0, 10.0, 10.0],
        "CRASH": [25.0, 25.0, 10.0, 10.0],
    }
    raw_df = bars(
        *(bar(t, march(n), c) for t in histories for n, c in enumerate(histories[t]))
    )
    splits_df = find_unadjusted_splits(get_current_bars(raw_df))
    assert bag(splits_df, "ticker", "trade_date", "shares_per_old") == Counter(
        [("SPLIT", march(2), 3.0), ("REVERSE", march(2), 0.1)]
    )


def test_fractional_splits_require_precise_ratio_and_matching_volume_change():
    histories = {
        "THREE_2": ([30.0, 30.0, 20.1, 20.0], 150),
        "FIVE_2": ([25.0, 25.0, 10.0, 10.0], 250),
        "TWO_3": ([20.0, 20.0, 30.0, 30.0], 70),
        "CRASH": ([30.0, 30.0, 18.5, 18.5], 300),
        "SLUMP": ([30.0, 30.0, 20.0, 20.0], 90),
        "BAD_BAR": ([30.0, 30.0, 20.0, 30.0, 30.0], 150),
    }
    raw_rows = [
        bar(ticker, march(day), close, volume=100 if day < 2 else later_volume)
        for ticker, (closes, later_volume) in histories.items()
        for day, close in enumerate(closes)
    ]
    splits_df = find_unadjusted_splits(get_current_bars(bars(*raw_rows)))
    assert bag(splits_df, "ticker", "shares_per_old") == Counter(
        [("THREE_2", 1.5), ("FIVE_2", 2.5), ("TWO_3", 1 / 1.5)]
    )


@pytest.mark.usefixtures("many_tasks")
def test_sample_depends_on_seed_not_row_order():
    sector_sizes = {"large": 100, "small": 15, None: 1}
    companies = [
        profile(f"{sector}{n}", sector)
        for sector in sector_sizes
        for n in range(sector_sizes[sector])
    ]

    def draw_sample(rows, seed) -> Counter:
        return bag(maintenance.sample_companies(profiles(*rows), 0.07, seed))

    baseline = draw_sample(companies, seed=1)
    assert Counter(sector for _, sector in baseline) == {
        "large": 7,
        "small": 2,
        None: 1,
    }
    assert (
        draw_sample(companies[::-1] * 2, seed=1)
        == baseline
        != draw_sample(companies, seed=2)
    )


def test_sample_rejects_out_of_range_fraction():
    with pytest.raises(ValueError, match="share"):
        maintenance.sample_companies(profiles(), 10, seed=0)


def test_dev_sample_includes_ten_percent_of_each_sector_with_all_related_rows(
    spark, rough_market
):
    snapshot = Snapshot(spark, rough_market)
    sample = dev_sample(spark, rough_market).collect()
    sector_sizes = bag(get_current_profiles(snapshot.profiles), "sector")
    assert Counter((row.sector,) for row in sample) == {
        sector: math.ceil(size / 10) for sector, size in sector_sizes.items()
    }
    counts_per_table = [bag(snapshot.read(table), "ticker") for table in RAW_TABLES]
    for row in sample:
        assert list(row[2:]) == [
            ticker_counts[row.ticker,] for ticker_counts in counts_per_table
        ]
