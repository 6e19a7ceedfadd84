"""Tests for the JSON archive, folder document sources and table restores."""

import gzip
import json
import os
import random
from collections import Counter
from dataclasses import replace
from datetime import UTC
from pathlib import Path

import pytest

from quotemill import schemas
from quotemill.plans.prices import backfill, load_prices
from quotemill.plans.restore import (
    UNREADABLE_OBJECTS,
    promote,
    read_documents,
    replayed_bars,
    restore,
)
from quotemill.run import Run
from quotemill.sources.archive import Archive, archive_table
from quotemill.sources.documents import STOCK_PRICES, list_objects
from quotemill.sources.folders import read_folder_objects
from quotemill.sources.snapshot import Snapshot
from quotemill.warehouse.environment import Warehouse
from quotemill.warehouse.layout import RAW_STOCK_PRICES
from tests.costs import random_bars
from tests.rows import (
    EARLIER_RUN_AT,
    RUN,
    bag,
    bar,
    bars,
    document,
    feed,
    make_df,
    march,
    feed_bar,
    tickers,
)

BAR_JSON = '[\n  {"trade_date": "2026-03-02", "close_price": 1.5, "note": "é"}\n]'


@pytest.fixture
def documents(tmp_path) -> str:
    # The second document is intentionally truncated.
    contents = {
        "stock_prices/0700/2026-03-03.json": BAR_JSON,
        "stock_prices/A B/2026-03-03.json": BAR_JSON[:-1],
        "stock_prices/0700/2026-03-04.json.tmp": BAR_JSON,
        "stock_prices_old/0700/2026-03-03.json": BAR_JSON,
    }
    for key, body in contents.items():
        path = tmp_path / "object store" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body, "utf-8")
        os.utime(path, (0, EARLIER_RUN_AT.replace(tzinfo=UTC).timestamp()))
    return str(tmp_path / "object store")


def test_rerun_overwrites_only_matching_archive_entries(warehouse):
    archive = Archive(warehouse, STOCK_PRICES)
    other_tickers = [f"T{n}" for n in range(20)]
    archive.write(bars(bar("A", march(1), 1.0)), Run(march(9)))
    archive.write(
        bars(
            *(bar(ticker, march(2), 2.0) for ticker in ["A", "A", "a", *other_tickers])
        ),
        RUN,
    )
    archive.write(bars(bar("A", march(3), 3.0)), RUN)

    assert bag(archive.entry("A", RUN.run_date), "close_price") == Counter([(3.0,)])
    assert bag(archive.entry("A", march(9)), "close_price") == Counter([(1.0,)])
    assert archive.read(RUN.run_date).count() == 2 + len(other_tickers)


def test_archive_files_are_json_with_explicit_nulls(warehouse, tmp_path):
    Archive(warehouse, STOCK_PRICES).write(bars({"ticker": "007"}), RUN)
    partition_dir = Path(
        tmp_path, "warehouse/dev/archive/stock_prices/run_date=2026-03-10"
    )
    [file] = partition_dir.glob("*/*.json.gz")
    text = gzip.decompress(file.read_bytes())
    assert json.loads(text) == {
        "ticker": "007",
        **dict.fromkeys(schemas.BAR_VALUE_COLUMNS),
    }


def test_archive_writes_gzip_and_still_reads_uncompressed_files(warehouse, tmp_path):
    uncompressed_spec = replace(
        archive_table(STOCK_PRICES), options={"ignoreNullFields": "false"}
    )
    legacy_warehouse = Warehouse(
        warehouse.spark, warehouse.root, name=f"{warehouse.name}_earlier"
    )
    legacy_warehouse.replace(
        uncompressed_spec, Run(march(9)).dated(bars(bar("A", march(2))))
    )
    archive = Archive(warehouse, STOCK_PRICES)
    history_df = random_bars(20, 100)
    archive.write(history_df, RUN)

    payloads = [
        file.read_bytes() for file in tmp_path.rglob("run_date=2026-03-10/*/part-*")
    ]
    assert 3 * sum(map(len, payloads)) < sum(
        len(gzip.decompress(payload)) for payload in payloads
    )
    columns = ["ticker", *schemas.BAR_VALUE_COLUMNS]
    assert bag(archive.read(RUN.run_date), *columns) == bag(history_df, *columns)
    assert bag(archive.read(march(9)), "ticker") == {("A",): 1}


def test_lists_folder_objects_by_prefix(spark, documents):
    listing_df = list_objects(read_folder_objects(spark, documents), "stock_prices/0")
    size = len(BAR_JSON.encode())
    assert bag(listing_df) == Counter(
        [
            (
                "stock_prices/0700/2026-03-03.json",
                "0700",
                march(3),
                size,
                EARLIER_RUN_AT,
            ),
            ("stock_prices/0700/2026-03-04.json.tmp", None, None, size, EARLIER_RUN_AT),
        ]
    )


def test_folder_and_table_sources_produce_same_listing_records_and_quarantine(
    spark, warehouse, market, tmp_path
):
    names = [
        *(f"{ticker}/2026-03-03.json" for ticker in (".SPX", "_X", "A%20*")),
        "_X/_t",
        ".keep",
    ]
    edge_cases = [document(f"stock_prices/{name}", BAR_JSON) for name in names]
    edge_cases.append(document("stock_prices/_X/2026-03-04.json", ""))
    inventory_df = Snapshot(spark, market).read("archive_objects")
    table_df = inventory_df.union(make_df(schemas.ARCHIVE_OBJECTS, edge_cases))
    for key, modified_at, body in table_df.collect():
        path = tmp_path / "store" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())
        os.utime(
            path,
            ns=(0, round(modified_at.replace(tzinfo=UTC).timestamp() * 1e6) * 1000),
        )

    def collect_outputs(objects_df, environment: str) -> list[Counter]:
        env = warehouse.in_environment(environment)
        records_df = read_documents(env, objects_df, STOCK_PRICES).selectExpr(
            "to_json(struct(*))"
        )
        listing_df = list_objects(objects_df, "stock_prices/")
        return [
            bag(listing_df),
            bag(records_df),
            bag(env.table(UNREADABLE_OBJECTS).read()),
        ]

    folder_df = read_folder_objects(spark, str(tmp_path / "store"))
    assert collect_outputs(folder_df, "folder") == collect_outputs(
        table_df, "inventory"
    )


def test_missing_folder_returns_no_objects(spark, documents):
    assert list_objects(read_folder_objects(spark, f"{documents}/absent"), "").isEmpty()
    assert read_folder_objects(spark, documents, "company_profiles/").isEmpty()


def test_repeated_reads_quarantine_each_invalid_object_once(
    spark, warehouse, documents
):
    objects_df = read_folder_objects(spark, documents, "stock_prices/")
    read_documents(warehouse, objects_df, STOCK_PRICES)
    records_df = read_documents(warehouse, objects_df, STOCK_PRICES)
    assert bag(records_df, "ticker", "run_date", "close_price") == Counter(
        [("0700", march(3), 1.5)]
    )
    assert bag(
        warehouse.table(UNREADABLE_OBJECTS).read(), "object_key", "reason"
    ) == Counter(
        [
            ("stock_prices/A B/2026-03-03.json", "broken_body"),
            ("stock_prices/0700/2026-03-04.json.tmp", "stray_key"),
        ]
    )


def test_replay_matches_sequential_loads():
    rng, records, expected = random.Random(4), [], []
    for run_day in range(12):
        for ticker in "ABC":
            days = [
                march(run_day + rng.randrange(-4, 3)) for _ in range(rng.randrange(4))
            ]
            batch = [(ticker, march(run_day), day) for day in days]
            records += [*batch, (ticker, march(run_day), None)]
            if days:
                expected = [
                    row for row in expected if row[0] != ticker or row[2] < min(days)
                ] + batch
    archived_df = make_df("ticker string, run_date date, trade_date date", records)
    assert bag(replayed_bars(archived_df)) == Counter(expected)


def test_restores_truncated_price_table_from_archive(warehouse):
    watchlist = tickers("A", "B")
    table = warehouse.table(RAW_STOCK_PRICES)
    initial_feed = feed(
        *(feed_bar(ticker, march(day)) for ticker in "AB" for day in (2, 3, 4))
    )
    load_prices(warehouse, initial_feed, watchlist, Run(march(5)))
    backfill(warehouse, feed(feed_bar("A", march(3), 5.0)), watchlist, march(3), RUN)
    load_prices(warehouse, feed(feed_bar("A", march(9))), watchlist, RUN)
    expected = bag(table.read(), "ticker", *schemas.BAR_VALUE_COLUMNS)

    table.overwrite(bars())
    restored = restore(warehouse, Archive(warehouse, STOCK_PRICES).read(), STOCK_PRICES)
    promote(warehouse, restored, STOCK_PRICES, RUN)
    assert (
        bag(table.read(), "ticker", *schemas.BAR_VALUE_COLUMNS) == expected
        and expected.total() == 6
    )


def test_promote_rejects_empty_restore(warehouse):
    existing_df = warehouse.replace(RAW_STOCK_PRICES, bars(bar("A", march(2))))
    restored = restore(warehouse, Archive(warehouse, STOCK_PRICES).read(), STOCK_PRICES)
    with pytest.raises(ValueError, match="nothing was restored"):
        promote(warehouse, restored, STOCK_PRICES, RUN)
    assert existing_df.count() == 1


def test_promote_requires_force_for_partial_restore(warehouse):
    table = warehouse.table(RAW_STOCK_PRICES)
    table.append(bars(bar("A", march(2))))
    load_prices(warehouse, feed(feed_bar("A", march(9))), tickers("A"), RUN)
    restored = restore(warehouse, Archive(warehouse, STOCK_PRICES).read(), STOCK_PRICES)
    with pytest.raises(ValueError, match="lacks 1 keys"):
        promote(warehouse, restored, STOCK_PRICES, RUN)
    assert table.read().count() == 2
    assert promote(warehouse, restored, STOCK_PRICES, RUN, force=True).count() == 1
