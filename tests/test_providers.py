"""Tests for retry rules and live fetching, using stub transports with no network access."""

import json
import sys
import time
from collections import Counter
from dataclasses import dataclass, replace
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pandas as pd
import pytest
from pyspark import cloudpickle

from quotemill.plans.windows import build_shared_windows
from quotemill.sources import live
from quotemill.sources.live import LivePriceFeed, LiveProvider, UrlTransport
from quotemill.sources.payloads import (
    PROFILE_PAYLOAD,
    STATEMENT_PAYLOAD,
    normalize_bars,
)
from quotemill.sources.providers import NO_WAIT_POLICY, FetchPolicy, fetch
from tests.rows import RUN, bag, make_df, march, provider, tickers

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Synthetic provider responses, some intentionally malformed, and each request's expected outcome.
STATEMENT_JSON = '[{"revenue": 1}]'
STATEMENT_CASES = {
    "third_time": ([(500, ""), (None, None), (200, STATEMENT_JSON)], ("ok", 3, 200)),
    "fourth_time": (
        [(500, ""), (502, ""), (429, ""), (200, STATEMENT_JSON)],
        ("failed", 3, 429),
    ),
    "not_covered": ([(403, STATEMENT_JSON), (200, STATEMENT_JSON)], ("empty", 1, 403)),
    "bad_key": ([(401, ""), (200, STATEMENT_JSON)], ("failed", 1, 401)),
    "unknown": ([(404, ""), (200, STATEMENT_JSON)], ("failed", 1, 404)),
    "error_object": (
        [(200, '{"error": "x"}'), (200, STATEMENT_JSON[:-1]), (200, "{}")],
        ("empty", 3, 200),
    ),
    "nothing": ([(200, "[]"), (200, STATEMENT_JSON)], ("empty", 1, 200)),
}
PROFILE_CASES = {
    "any_error": ([(404, ""), (403, ""), (200, '{"name": "A"}')], ("ok", 3, 200)),
    "unknown": ([(200, "{}"), (200, '{"name": "A"}')], ("empty", 1, 200)),
    "garbled": ([(200, "<html>"), (200, "[]"), (None, None)], ("failed", 3, None)),
}


@dataclass(frozen=True)
class ScriptedTransport:
    """Return each ticker's scripted responses in order, recording call times in files shared by workers."""

    script: dict
    folder: Path

    def calls(self, ticker: str) -> list[float]:
        return sorted(
            float(file.read_text()) for file in self.folder.glob(f"{ticker}.*")
        )

    def __call__(self, request, timeout):
        ticker = request["ticker"]
        call_count = len(self.calls(ticker))
        (self.folder / f"{ticker}.{call_count}").write_text(str(time.time()))
        return self.script[ticker][call_count]


@pytest.mark.parametrize(
    ("payload", "cases"),
    [(STATEMENT_PAYLOAD, STATEMENT_CASES), (PROFILE_PAYLOAD, PROFILE_CASES)],
)
def test_recorded_and_live_providers_follow_same_retry_rules(tmp_path, payload, cases):
    responses = {ticker: attempts for ticker, (attempts, _) in cases.items()}
    expected = Counter((ticker, *outcome) for ticker, (_, outcome) in cases.items())
    transport = ScriptedTransport(responses, tmp_path)
    recorded = provider(
        *((ticker, *response) for ticker in responses for response in responses[ticker])
    )

    for source in (
        recorded,
        LiveProvider(transport, replace(NO_WAIT_POLICY, connections=3)),
    ):
        results_df = fetch(source, RUN.dated(tickers(*cases)), payload)
        assert (
            bag(results_df, "ticker", "outcome", "attempts", "last_status") == expected
        )
        assert results_df.where("(outcome = 'ok') = (records IS NULL)").isEmpty()
    assert all(len(transport.calls(ticker)) == n for ticker, _, n, _ in expected)


def test_request_without_response_is_marked_failed():
    results_df = fetch(provider(), RUN.dated(tickers("A")), PROFILE_PAYLOAD)
    assert bag(results_df, "outcome", "attempts") == Counter([("failed", 0)])


def test_live_requests_respect_rate_limit_and_backoff(tmp_path):
    transport = ScriptedTransport(
        {"A": [(503, ""), (200, "{}")], "B": [(200, "{}")]}, tmp_path
    )
    policy = FetchPolicy(min_wait_seconds=2, pause_seconds=0.3, connections=1)
    fetch(
        LiveProvider(transport, policy), RUN.dated(tickers("A", "B")), PROFILE_PAYLOAD
    )
    (a_called_at, a_retried_at), (b_called_at,) = transport.calls("A"), transport.calls(
        "B"
    )
    assert abs(a_called_at - b_called_at) >= 0.3 and a_retried_at - a_called_at >= 2


def test_backoff_is_exponential_within_bounds():
    assert [FetchPolicy().wait_after(attempt) for attempt in range(1, 6)] == [
        4,
        4,
        4,
        8,
        10,
    ]


def test_url_transport_reports_http_errors_and_timeouts(monkeypatch):
    def raise_http_error(url, timeout):
        assert (url, timeout) == ("https://provider.example/A%2FB%20C", 30)
        raise HTTPError(url, 429, "slow down", None, None)

    def raise_timeout(url, timeout):
        raise TimeoutError

    transport = UrlTransport("https://provider.example/{ticker}")
    monkeypatch.setattr(live, "urlopen", raise_http_error)
    assert transport({"ticker": "A/B C"}, 30) == (429, None)
    monkeypatch.setattr(live, "urlopen", raise_timeout)
    assert transport({"ticker": "A"}, 30) == (None, None)


def test_live_prices_ignore_column_name_case_and_preserve_local_date(tmp_path):
    prices = {"OPEN": 1, "High": 2.0000004, "low": 0.5, "Close": 1.5, "Volume": 10.9}
    timestamps = ["2026-03-02", "2026-03-03 23:30:00-11:00", "2026-03-10"]
    (tmp_path / "A-2026-03-03").write_text(
        json.dumps([{"Date": ts, **prices} for ts in timestamps])
    )
    transport = UrlTransport(f"{tmp_path.as_uri()}/{{ticker}}-{{window_start}}")
    requests_df = build_shared_windows(tickers("A", "SILENT"), march(3), RUN)
    fetched_df = normalize_bars(
        LivePriceFeed(transport, NO_WAIT_POLICY).ask(requests_df).bars
    )
    assert bag(fetched_df, "ticker", "trade_date", "high_price", "volume") == Counter(
        [("A", march(3), 2.0, 10)]
    )


def test_price_library_transport_serializes_dataframe_to_json(monkeypatch):
    index = pd.DatetimeIndex(["2026-03-03"], tz="Asia/Tokyo", name="Date")
    ticker_stub = SimpleNamespace(
        history=lambda **_: pd.DataFrame({"Close": [1.5]}, index)
    )
    monkeypatch.setitem(
        sys.modules, "yfinance", SimpleNamespace(Ticker=lambda _: ticker_stub)
    )
    request = {"ticker": "A", "window_start": march(3), "window_end": march(4)}
    status, body = live.price_library_transport(request, 30)
    assert status == 200
    assert json.loads(body) == [{"Date": "2026-03-03 00:00:00+09:00", "Close": 1.5}]


def test_normalize_bars_raises_on_missing_price_columns():
    with pytest.raises(ValueError, match="no high, low, close, volume"):
        normalize_bars(make_df("Ticker string, DATE date, Open double", []))
