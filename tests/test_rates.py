"""Rate histories and volatility against values worked out by hand. All rates are made up for these tests."""

from __future__ import annotations

import itertools
import math
import random
import statistics

import pytest

from serieslake.operators import rates
from serieslake.operators.rates import rate_consensus, rate_correlations, rate_history, rate_volatility

SCHEMA = "dataset string, currency_pair string, date int, series_member string, fx_rate double, source string"


def test_later_members_correct_earlier_ones(spark):
    rows = [
        ("D", "EURUSD", 20240102, "20240102", 1.0, "A"),
        ("D", "EURUSD", 20240102, "20240102", 1.0, "A"),  # repeated
        ("D", "EURUSD", 20240102, "20240102", 2.0, "B"),
        ("D", "EURUSD", 20240102, "20240103", 4.0, "A"),
        ("D", "EURUSD", 20240102, "20240104", None, "A"),
        ("D", "EURUSD", 20240102, "20240105", float("nan"), "A"),
        ("D", "EURUSD", 20240103, "20240103", 5.0, "A"),
        ("D", "GBPUSD", 20240103, "sample", 7.0, "A"),
        ("D", "GBPUSD", 20240103, "20240103", 6.0, "A"),
    ]
    got = {(r.currency_pair, r.date): tuple(r)[3:] for r in rate_history(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        ("EURUSD", 20240102): ("20240103", 1, 4.0, 1.5),
        ("EURUSD", 20240103): ("20240103", 1, 5.0, None),
        ("GBPUSD", 20240103): ("sample", 1, 7.0, 6.0),
    }


def test_volatility_of_the_latest_returns(spark):
    rates = {1: 1.0, 2: 2.0, 3: 0.0, 5: 1.0, 6: 1.5, 9: float("inf"), 12: 1.2, 13: -1.0}
    rows = [("D", "EURUSD", day, rate) for day, rate in rates.items()] + [("E", "EURUSD", 1, 3.0), ("D", "GBPUSD", 1, 3.0), ("D", "GBPUSD", 2, None)]
    history = spark.createDataFrame(rows, "dataset string, currency_pair string, date int, rate double").repartition(3)
    got = {(r.dataset, r.currency_pair, r.date): r for r in rate_volatility(history, window=3).collect()}
    assert len(got) == 7
    days = [1, 2, 5, 6, 12]
    returns = [math.log(rates[b] / rates[a]) for a, b in zip(days, days[1:])]
    assert [got["D", "EURUSD", d].log_return for d in days] == [None, *map(pytest.approx, returns)]
    expected = [None, None, None, statistics.stdev(returns[:3]), statistics.stdev(returns[1:])]
    assert [got["D", "EURUSD", d].volatility for d in days] == [v if v is None else pytest.approx(v) for v in expected]
    assert got["E", "EURUSD", 1].log_return is got["D", "GBPUSD", 1].volatility is None


def test_consensus_of_datasets_that_quote_a_pair(spark):
    quotes = [("A", 1, 1.0), ("B", 1, 1.005), ("C", 1, 1.2), ("A", 2, 2.0), ("B", 2, 3.0), ("A", 3, 2.0), ("B", 3, float("inf")), ("C", 3, 0.0), ("A", 4, None)]
    for scale in (1.0, 8.0):
        rows = [(d, "EURUSD", day, rate and rate * scale) for d, day, rate in quotes] + [("B", "GBPUSD", 3, 7.0)]
        got = rate_consensus(spark.createDataFrame(rows, "dataset string, currency_pair string, date int, rate double")).collect()
        assert {(r.dataset, r.date): (r.datasets, r.consensus / scale, r.strays) for r in got} == {
            ("A", 1): (3, 1.005, False), ("B", 1): (3, 1.005, False), ("C", 1): (3, 1.005, True), ("A", 2): (2, 2.5, True), ("B", 2): (2, 2.5, True),
        }
        assert {r.dataset: r.ratio for r in got if r.date == 2} == {"A": 0.8, "B": 1.2}


def test_correlations_over_shared_days(spark):
    series = {
        ("D", "AAA"): {1: 0.1, 2: -0.2, 3: 0.4, 4: 0.0, 9: 5.0},
        ("D", "BBB"): {1: 0.3, 2: 0.1, 3: -0.2, 4: 0.2, 8: 5.0},
        ("D", "CCC"): {1: 0.5, 2: 0.5, 3: 0.5},
        ("D", "DDD"): {1: 0.5, 2: 0.1, 3: None},
        ("E", "AAA"): {1: 0.1, 2: 0.2, 3: 0.3},
    }
    rows = [(*key, day, x) for key, days in series.items() for day, x in days.items()]
    returns = spark.createDataFrame(rows, "dataset string, currency_pair string, date int, log_return double")
    got = {(r.dataset, r.pair_a, r.pair_b): (r.days, r.correlation) for r in rate_correlations(returns, least_days=3).collect()}
    expected = statistics.correlation([0.1, -0.2, 0.4, 0.0], [0.3, 0.1, -0.2, 0.2])
    assert got == {("D", "AAA", "BBB"): (4, pytest.approx(expected)), ("D", "AAA", "CCC"): (3, None), ("D", "BBB", "CCC"): (3, None)}


def test_correlations_shuffle_returns_and_not_their_combinations(spark, monkeypatch):
    monkeypatch.setattr(rates, "PAIRS_IN_BLOCK", 3)
    draw = random.Random(5)
    series = {f"P{k}": {day: draw.gauss(0, 1) for day in range(12) if draw.random() < 0.8} for k in range(10)}
    series["P10"] = {day: 0.25 if day < 9 else 0.5 for day in range(12)}
    series["P11"] = {day: draw.gauss(0, 1) for day in range(9)}  # P10 stands still on these days
    rows = [("D", pair, day, x) for pair, days in series.items() for day, x in days.items()]
    returns = spark.createDataFrame(rows, "dataset string, currency_pair string, date int, log_return double")
    found = rate_correlations(returns, least_days=5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "pair_a" not in "".join(line for line in plan.splitlines() if "Exchange" in line)
    expected = {}
    for a, b in itertools.combinations(sorted(series), 2):
        days = sorted(series[a].keys() & series[b].keys())
        if len(days) >= 5:
            x, y = [series[a][d] for d in days], [series[b][d] for d in days]
            expected[a, b] = len(days), pytest.approx(statistics.correlation(x, y)) if len({*x}) > 1 and len({*y}) > 1 else None
    got = [((r.pair_a, r.pair_b), (r.days, r.correlation)) for r in found.collect()]
    assert len(got) == len(expected) and dict(got) == expected and expected["P10", "P11"] == (9, None)
