"""Gaps, correlations and signals over several tickers, on rows invented for the tests."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from builders import bar, write_folder

from tickerlake.operators import history, signals
from tickerlake.plans import jobs


def price(number, stock, day, close=1.0):
    return (number, stock, day, None, close, None, None)


def test_price_gaps(spark, tmp_path):
    days = [20240102, 20240103, 20240104, 20240105, 20240108, 20240109]
    calendar = [price(i, 9, day) for i, day in enumerate(days)]
    own = [price(10, 1, days[0], None), price(11, 1, days[0]), price(12, 1, days[3]), price(13, 1, days[5]), price(14, 1, None),
           price(20, 2, days[1]), price(21, 2, days[2])]
    landed = [bar("AAA", dt.date(2024, 1, d), 1.0, hour=23) for d in (2, 3, 6, 8, 9, 10)]
    folder = write_folder(spark, tmp_path / "t", stocks=[(1, "AAA"), (2, "BBB"), (3, "CCC")], stock_prices=calendar + own,
                          price_feed=landed + landed[:3] + [bar("aaa", dt.date(2024, 1, 4), 1.0)])
    assert {tuple(r) for r in jobs.price_gaps(spark, folder).collect()} == {
        ("AAA", 20240103, 20240104, 2, 1), ("AAA", 20240108, 20240108, 1, 1)}


def expected_matches(closes: pd.DataFrame, k: int, min_days: int) -> dict:
    """The same ranking from one table of closes, pair by pair."""
    moves = closes / closes.shift(1).replace(0, np.nan) - 1
    best = {}
    for a in moves:
        found = []
        for b in moves.columns.drop(a):
            both = moves[[a, b]].dropna()
            if len(both) >= min_days and both[a].nunique() > 1 and both[b].nunique() > 1:
                found.append((-np.corrcoef(both[a], both[b])[0, 1], b, len(both)))
        for rank, (value, b, n) in enumerate(sorted(found)[:k], 1):
            best[a, rank] = (b, -value, n)
    return best


@pytest.mark.parametrize("block", [3, 256])
def test_correlated_tickers_equal_a_comparison_pair_by_pair(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(history, "_BLOCK_TICKERS", block)
    random = np.random.default_rng(5)
    days = [int(d.strftime("%Y%m%d")) for d in pd.bdate_range("2024-01-01", periods=40)]
    common = random.normal(0, 0.02, (40, 1))
    closes = 100 * np.exp(np.cumsum(common + random.normal(0, 0.02, (40, 9)), axis=0))
    closes[random.random(closes.shape) < 0.1] = np.nan
    closes[:, 7] = 5.0  # never moves
    closes[5:, 8] = 3.0  # moves only at the start
    closes[10, 0] = 0.0
    names = [f"T{i}" for i in range(9)]
    table = pd.DataFrame(closes, index=days, columns=names)
    rows = [price(100 * s + i, s, day, float(c)) for s in range(9) for i, (day, c) in enumerate(zip(days, closes[:, s]))]
    rows += [price(-1, 0, days[0], 7.0), price(9000, 77, days[0], 7.0), price(9001, 0, None, 7.0), price(9002, 0, days[0], None)]
    folder = write_folder(spark, tmp_path / "t", stocks=list(enumerate(names)), stock_prices=rows)
    found = {(r["ticker"], r["rank"]): (r["other_ticker"], r["correlation"], r["n_days"])
             for r in jobs.correlated_tickers(spark, folder, k=3, min_days=20).collect()}
    expected = expected_matches(table, 3, 20)
    assert found.keys() == expected.keys() and len(found) > 20
    for key, (other, value, n) in expected.items():
        assert found[key][0] == other and found[key][2] == n and found[key][1] == pytest.approx(value, abs=1e-9)
    assert jobs.correlated_tickers(spark, write_folder(spark, tmp_path / "none")).count() == 0


@pytest.mark.parametrize("groups", [1, 2])
def test_groups_of_several_blocks(spark, tmp_path, monkeypatch, groups):
    monkeypatch.setattr(history, "_GROUPS", groups)
    test_correlated_tickers_equal_a_comparison_pair_by_pair(spark, tmp_path, monkeypatch, 2)


def test_returns_are_sent_equally_often_for_more_tickers():
    assert history._n_groups(5_000) == history._n_groups(300_000) == 16


def test_signals_against_the_next_month(spark):
    columns = "ticker string, month int, monthly_return double, net_change bigint, n_articles bigint, avg_sentiment double"
    now = [("A", 202312, 0.1, 5, 1, 0.5), ("B", 202312, 0.2, 5, 2, None), ("C", 202312, 0.2 + 1e-12, 5, 3, 0.1), ("D", 202312, 0.3, 5, 9, 0.9)]
    later = [("A", 202401, 1.0, 0, 0, None), ("B", 202401, 3.0, 0, 0, None), ("C", 202401, 2.0, 0, 0, None), ("D", 202402, 9.0, 0, 0, None)]
    found = {(r.signal, r.month): (r.n_tickers, r.rank_correlation)
             for r in signals.signal_strength(spark.createDataFrame(now + later, columns)).collect()}
    assert found.keys() == {(s, 202312) for s in signals.SIGNALS}
    # Ranks 1, 2.5, 2.5 against 1, 3, 2.
    assert found["monthly_return", 202312] == (3, pytest.approx(0.75**0.5))
    assert found["net_change", 202312] == (3, None)
    assert found["n_articles", 202312] == (3, pytest.approx(0.5))
    assert found["avg_sentiment", 202312] == (2, pytest.approx(-1.0))
