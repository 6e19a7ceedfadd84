"""Streaming jobs produce the same table regardless of arrival order or batch replays."""

import json
import os
import time
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from quotemill import schemas
from quotemill.plans.restore import UNREADABLE_OBJECTS
from quotemill.run import Run
from quotemill.sources.archive import Archive
from quotemill.sources.documents import STOCK_PRICES
from quotemill.streaming import loads, marts, monitors
from quotemill.streaming.runner import (
    read_document_stream,
    read_parquet_stream,
    process_available_batches,
    replay,
)
from quotemill.warehouse.layout import RAW_STOCK_PRICES, TableSpec
from tests import rows
from tests.costs import random_bars, measure_shuffle_bytes
from tests.faults import crash_after_merge
from tests.rows import (
    EARLIER_RUN_AT,
    RUN_AT,
    answers,
    bag,
    bar,
    bars,
    document,
    make_df,
    march,
)


class Case(NamedTuple):
    job: Callable
    spec: TableSpec
    columns: schemas.Columns
    older: list[dict]
    newer: list[dict]
    shown: list[str]
    expected: list[tuple]


def make_price_document(day: int, *closes: float) -> dict:
    items = [{"trade_date": march(2), "close_price": close} for close in closes]
    return document(f"stock_prices/A/{march(day)}.json", items)


INITIAL_BARS = [
    bar("A", march(2), 99.0),
    bar("A", march(3), 4.0),
    bar("X", None, loaded=None),
]
CORRECTIONS = [
    bar("A", march(2), 2.0, loaded=RUN_AT),
    bar("A", march(3), 0.0, loaded=RUN_AT),
]
BARS = (schemas.RAW_STOCK_PRICES, INITIAL_BARS, CORRECTIONS)

CASES = {
    "documents": Case(
        loads.load_price_documents,
        loads.STREAMED_BARS,
        schemas.ARCHIVE_OBJECTS,
        [make_price_document(3, 9.0)],
        [make_price_document(4, 8.0, 7.0)],
        ["close_price", "run_date"],
        [(7.0, march(4))],
    ),
    "profiles": Case(
        loads.upsert_profiles,
        loads.STREAMED_PROFILES,
        schemas.RESPONSES,
        answers(("A", 200, {"name": "Old", "country": "XA"}), run_date=march(3)),
        answers(
            ("A", 200, {"name": "New"}), ("A", 200, {}), ("A", 500, {"name": "No"})
        ),
        ["company_name", "country", "date(_extracted_at)", "date(_loaded_at)"],
        [("New", None, march(3), march(10))],
    ),
    "statements": Case(
        loads.replace_statements,
        loads.STREAMED_STATEMENTS,
        schemas.RESPONSES,
        answers(("A", 200, [{"revenue": 1}] * 3), run_date=march(3)),
        answers(("A", 200, [{"revenue": 2}] * 2), ("A", 200, [])),
        ["recency", "revenue"],
        [(1, 2.0), (2, 2.0)],
    ),
    "fact": Case(
        lambda warehouse, raw: marts.merge_fact(
            warehouse, raw, rows.profiles(rows.profile("A"))
        ),
        marts.LIVE_FACT,
        *BARS,
        ["close_price", "sector"],
        [(2.0, "Software"), (4.0, "Software")],
    ),
    "weeks": Case(
        marts.update_weekly_closes,
        marts.WEEKLY_CLOSES,
        *BARS,
        ["*"],
        [("A", march(2), 2, 2.0, 4.0, 4.0, 2.0)],
    ),
    "quotes": Case(
        marts.update_latest_quotes,
        marts.LATEST_QUOTES,
        *BARS,
        ["*"],
        [("A", march(3), 4.0, march(2), 2.0, 100.0)],
    ),
    "faults": Case(
        lambda warehouse, raw: monitors.count_faults(warehouse, raw, rows.tickers("A")),
        monitors.LOAD_FAULTS,
        schemas.RAW_STOCK_PRICES,
        INITIAL_BARS,
        INITIAL_BARS + CORRECTIONS,
        ["load_date", "n_rows", "unwatched", "bad_closes"],
        [(None, 2, 2, 0), (march(3), 4, 0, 0), (march(10), 2, 0, 1)],
    ),
    "health": Case(
        lambda warehouse, log: monitors.monitor_providers(warehouse, {"only": log}),
        monitors.FETCH_HEALTH,
        schemas.RESPONSES,
        answers(("A", 429, "")),
        answers(*[("A", 200, "")] * 4),
        ["window_start", "n_responses", "n_throttled", "degraded"],
        [(RUN_AT, 5, 1, False)],
    ),
}


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_handles_late_data_and_replayed_batches(spark, warehouse, tmp_path, case):
    landing = str(tmp_path / "landing")

    def run_job():
        return case.job(warehouse, read_parquet_stream(spark, landing, case.columns))

    make_df(case.columns, case.newer).write.parquet(landing)
    run_job()
    make_df(case.columns, case.older).write.mode("append").parquet(landing)
    with crash_after_merge(case.spec), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        run_job()
    assert bag(run_job().selectExpr(*case.shown)) == Counter(case.expected)


def test_replay_is_processed_incrementally_without_data_loss(warehouse, tmp_path):
    times = [
        None,
        EARLIER_RUN_AT,
        EARLIER_RUN_AT,
        *(datetime(2026, 3, day) for day in range(4, 10)),
    ]
    history_df = bars(*(bar("A", march(1), loaded=ts) for ts in times))
    batches = []
    for stream in replay(
        history_df, "_loaded_at", str(tmp_path / "landing"), deliveries=3
    ):
        process_available_batches(
            warehouse,
            stream,
            RAW_STOCK_PRICES,
            lambda _, batch: batches.append(bag(batch)),
        )
    assert [batch.total() for batch in batches] == [3, 3, 3]
    assert sum(batches, Counter()) == bag(history_df)


def test_loads_json_files_and_quarantines_malformed_ones(warehouse, tmp_path):
    ticker_dir = tmp_path / "store" / "stock_prices" / "007"
    ticker_dir.mkdir(parents=True)
    body = json.dumps([{"trade_date": "2026-03-02", "close_price": 1.5}], indent=2)
    (ticker_dir / "2026-03-03.json").write_text(body)
    # Intentionally truncated JSON.
    (ticker_dir / "2026-03-04.json").write_text(body[:-1])

    stream = read_document_stream(warehouse, str(tmp_path / "store"))
    loaded_df = loads.load_price_documents(warehouse, stream)
    assert bag(loaded_df, "ticker", "close_price", "run_date") == Counter(
        [("007", 1.5, march(3))]
    )
    quarantined_df = warehouse.table(UNREADABLE_OBJECTS).read()
    assert bag(quarantined_df, "object_key") == Counter(
        [("stock_prices/007/2026-03-04.json",)]
    )


def test_streams_from_archive_in_another_environment(warehouse):
    archive = Archive(warehouse.in_environment("prod"), STOCK_PRICES)
    assert loads.load_prices_from_archive(warehouse, archive).isEmpty()
    archive.write(
        bars(bar("007", march(2), 9.0), bar("B", march(2), 5.0)), Run(march(4))
    )
    assert loads.load_prices_from_archive(warehouse, archive).count() == 2

    archive.write(bars(bar("007", march(2), 1.0)), Run(march(4)))
    archive.write(bars(bar("B", march(2), 7.0), bar("B", march(1), 6.0)), Run(march(3)))
    df = loads.load_prices_from_archive(warehouse, archive)
    assert bag(df, "ticker", "close_price") == Counter(
        [("007", 1.0), ("B", 5.0), ("B", 6.0)]
    )


@pytest.mark.parametrize("reader", ["rows", "documents", "archive"])
def test_loads_files_with_year_old_modification_time(
    spark, warehouse, tmp_path, reader
):
    landing = tmp_path / "landing"
    archive = Archive(warehouse, STOCK_PRICES)

    def write_input(ticker: str) -> None:
        if reader == "rows":
            bars(bar(ticker, march(2))).write.mode("append").parquet(str(landing))
        elif reader == "archive":
            archive.write(bars(bar(ticker, march(2))), Run(march(len(ticker))))
        else:
            (landing / "stock_prices" / ticker).mkdir(parents=True)
            file = landing / "stock_prices" / ticker / "2026-03-03.json"
            file.write_text('[{"trade_date": "2026-03-02"}]')

    def run_job():
        if reader == "rows":
            stream = read_parquet_stream(spark, str(landing), schemas.RAW_STOCK_PRICES)
            return marts.update_latest_quotes(warehouse, stream)
        if reader == "archive":
            return loads.load_prices_from_archive(warehouse, archive)
        return loads.load_price_documents(
            warehouse, read_document_stream(warehouse, str(landing))
        )

    write_input("A")
    run_job()
    existing_paths = set(tmp_path.rglob("*"))
    write_input("_X")
    for path in set(tmp_path.rglob("*")) - existing_paths:
        os.utime(path, (0, time.time() - 365 * 86_400))
    assert bag(run_job(), "ticker") == {("A",): 1, ("_X",): 1}


@pytest.mark.parametrize("case", [CASES["fact"], CASES["weeks"]], ids=["fact", "weeks"])
def test_correction_rewrites_one_partition_and_redelivery_is_noop(
    spark, warehouse, tmp_path, case
):
    def ingest(*records: dict) -> set[Path]:
        bars(*records).write.mode("append").parquet(str(tmp_path / "landing"))
        df = case.job(
            warehouse,
            read_parquet_stream(spark, str(tmp_path / "landing"), case.columns),
        )
        return set(map(Path, df.inputFiles()))

    history = [bar(f"T{n}", march(day)) for n in range(30) for day in (-20, 2)]
    correction = bar("T7", march(-20), 11.0, loaded=RUN_AT)
    files_before = ingest(*history)
    files_after = ingest(correction)
    [rewritten_partition] = {file.parent for file in files_before ^ files_after}
    assert (
        "month=202602/ticker_bucket=" in str(rewritten_partition)
        and len(files_before) > 10
    )
    assert ingest(correction, *history) == files_after


@pytest.mark.usefixtures("no_broadcast")
def test_corrections_shuffle_only_existing_fact_keys(spark, warehouse, tmp_path):
    landing = str(tmp_path / "landing")

    def run_job():
        stream = read_parquet_stream(spark, landing, schemas.RAW_STOCK_PRICES)
        return marts.merge_fact(warehouse, stream, rows.profiles())

    history_df = random_bars(1000, 30)
    history_df.write.parquet(landing)
    run_job()
    trade_date = history_df.first().trade_date
    corrections = [
        bar(f"T{n}", trade_date, 1.005, loaded=RUN_AT) for n in range(950, 1010)
    ]
    bars(*corrections).write.mode("append").parquet(landing)
    assert measure_shuffle_bytes(run_job) < 25 * 30_000
    fact_df = warehouse.table(marts.LIVE_FACT).read()
    assert (fact_df.count(), fact_df.filter("close_price = 1.01").count()) == (
        30_010,
        60,
    )


@pytest.mark.usefixtures("no_broadcast")
def test_corrections_do_not_shuffle_unaffected_weekly_closes(
    spark, warehouse, tmp_path
):
    landing = str(tmp_path / "landing")

    def run_job():
        stream = read_parquet_stream(spark, landing, schemas.RAW_STOCK_PRICES)
        return marts.update_weekly_closes(warehouse, stream)

    history_df = random_bars(1000, 30)
    history_df.write.parquet(landing)
    run_job()
    trade_date = history_df.tail(1)[0].trade_date
    corrections = [bar(f"T{n}", trade_date, 1.0, loaded=RUN_AT) for n in range(50)]
    bars(*corrections).write.mode("append").parquet(landing)
    assert measure_shuffle_bytes(run_job) < 8 * 30_000
    weekly_df = warehouse.table(marts.WEEKLY_CLOSES).read()
    totals_df = weekly_df.selectExpr(
        "sum(n_days)", "count_if(low_close = 1 AND last_close = 1)"
    )
    assert tuple(totals_df.first()) == (30_000, 50)
