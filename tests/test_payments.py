"""Payments at rates that were known when they were made. All payments and quotes are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

from serieslake.operators.payments import convert_payments

QUOTE = "dataset string, series_member string, date int, currency_pair string, fx_rate double, source string"
MEMBER = "catalog string, dataset string, identifier string, created_date string"
PAYMENT = "event_id long, ts timestamp_ntz, value double, currency_pair string"
T0 = dt.datetime(2024, 1, 1)


def converted(spark, payments, quotes, members):
    frames = (spark.createDataFrame(rows, schema) for rows, schema in ((payments, PAYMENT), (quotes, QUOTE), (members, MEMBER)))
    return sorted((tuple(r) for r in convert_payments(*frames).collect()), key=str)


def test_no_later_knowledge(spark):
    members = [
        ("c", "D", "m1", "2024-01-02T10:00:00Z"),
        ("c2", "D", "m1", "2024-01-02T09:00:00Z"),  # listed earlier by another catalog
        ("c", "D", "m2", "2024-01-02T09:30:00Z"),
        ("c", "D", "m3", "2024-01-05T00:00:00Z"),
        ("c", "D", "never", None),
    ]
    quotes = [
        ("D", "m1", 20240101, "EURUSD", 2.0, "A"),
        ("D", "m1", 20240101, "EURUSD", 2.0, "A"),  # repeated
        ("D", "m1", 20240101, "EURUSD", 4.0, "B"),
        ("D", "m2", 20240101, "EURUSD", 5.0, "A"),
        ("D", "m2", 20240101, "EURUSD", float("nan"), "A"),
        ("D", "m2", 20240101, "EURUSD", 0.0, "B"),
        ("D", "m3", 20231231, "EURUSD", 9.0, "A"),  # published later, but about an earlier day
        ("D", "never", 20240109, "EURUSD", 9.0, "A"),
    ]
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    payments = [
        (1, at(2, 8, 59), 10.0, "EURUSD"),
        (2, at(2, 9), 10.0, "EURUSD"),
        (3, at(2, 9, 30), 10.0, "EURUSD"),
        (4, at(9, 0), None, "EURUSD"),
        (4, at(9, 0), None, "EURUSD"),
        (5, at(9, 0), 1.0, "GBPUSD"),
        (6, None, 1.0, "EURUSD"),
        (7, at(9, 0), 1.0, None),
    ]
    assert converted(spark, payments, quotes, members) == [
        (1, "EURUSD", None, None, None),
        (2, "EURUSD", 20240101, 3.0, 30.0),
        (3, "EURUSD", 20240101, 5.0, 50.0),
        (4, "EURUSD", 20240101, 5.0, None),
        (4, "EURUSD", 20240101, 5.0, None),
        (5, "GBPUSD", None, None, None),
        (6, "EURUSD", None, None, None),
        (7, None, None, None, None),
    ]
    assert converted(spark, payments[:1], [], []) == [(1, "EURUSD", None, None, None)]


def test_against_a_plain_search(spark):
    draw = random.Random(5)
    moment = lambda: T0 + dt.timedelta(minutes=draw.randrange(60 * 24 * 4))
    created = {f"m{k}": moment() for k in range(60)}
    members = [("c", "D", m, t.strftime("%Y-%m-%dT%H:%M:%SZ")) for m, t in created.items()]
    quotes = [("D", m, draw.randrange(20240101, 20240106), draw.choice(["P", "Q"]), float(draw.randrange(1, 99)), m) for m in created for _ in range(3)]
    payments = [(k, moment(), 2.0, draw.choice(["P", "Q"])) for k in range(200)]
    expected = []
    for k, ts, value, pair in payments:
        known = {(q[2], created[q[1]], q[4], q[1]) for q in quotes if q[3] == pair and created[q[1]] <= ts}
        best = max(((d, t) for d, t, *_ in known), default=None)
        rates = [rate for d, t, rate, _ in known if (d, t) == best]
        rate = sum(rates) / len(rates) if rates else None
        expected.append((k, pair, best and best[0], rate, rate and rate * value))
    assert converted(spark, payments, quotes, members) == sorted(expected, key=str)
