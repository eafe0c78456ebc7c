"""Rate histories put together from all members of a series, and what follows from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.session import checkpoint_root, ship_package

SERIES = ["dataset", "currency_pair"]
#: Currency pairs of a dataset that a task correlates with as many others at once.
PAIRS_IN_BLOCK = 256


def rate_history(series_rows: DataFrame) -> DataFrame:
    """One rate per dataset, currency pair and date: dataset, currency_pair, date, series_member, quotes, rate, previous_rate.

    A later member (greater identifier) corrects what earlier ones said about
    a date. ``rate`` is the mean of the ``quotes`` rows of the latest member
    with a rate for it, and ``previous_rate`` that of the member before.
    Repeated rows count once; rows without a rate don't count.
    """
    rows = series_rows.where(F.col("fx_rate").isNotNull() & ~F.isnan("fx_rate")).distinct()
    key = [*SERIES, "date"]
    said = rows.groupBy(*key, "series_member").agg(F.count("*").alias("quotes"), F.avg("fx_rate").alias("rate"))
    latest = Window.partitionBy(*key).orderBy(F.desc("series_member"))
    said = said.withColumns({"previous_rate": F.lead("rate").over(latest), "_n": F.row_number().over(latest)})
    return said.where("_n = 1").select(*key, "series_member", "quotes", "rate", "previous_rate")


def rate_volatility(history: DataFrame, window: int = 20) -> DataFrame:
    """Daily log returns and their rolling sample standard deviation: dataset, currency_pair, date, rate, log_return, volatility.

    ``history`` holds one ``rate`` per dataset, pair and date. Only finite
    rates above 0 count, and days without one are skipped. ``volatility``
    covers the latest ``window`` returns and is null while there are fewer.
    """
    rates = history.where("rate > 0 AND rate < double('Infinity')").select(*SERIES, "date", "rate")
    by_date = Window.partitionBy(*SERIES).orderBy("date")
    returns = rates.withColumn("log_return", F.ln(F.col("rate") / F.lag("rate").over(by_date)))
    latest = by_date.rowsBetween(1 - window, 0)
    full = F.count("log_return").over(latest) == window
    return returns.withColumn("volatility", F.when(full, F.stddev_samp("log_return").over(latest)))


def rate_consensus(history: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Each dataset's rate beside the median of all datasets that quote the pair that day: datasets, rate, consensus, ratio, strays.

    ``history`` is as rate_volatility takes it. Days on which only one dataset
    quotes a pair give no row. ``strays`` marks rates that differ from the
    consensus by more than ``tolerance`` of it. A window holds one row per dataset.
    """
    day = Window.partitionBy("currency_pair", "date")
    rates = history.where("rate > 0 AND rate < double('Infinity')").select(*SERIES, "date", "rate")
    rates = rates.withColumns({"datasets": F.count("*").over(day), "consensus": F.median("rate").over(day)}).where("datasets > 1")
    ratio = F.col("rate") / F.col("consensus")
    return rates.select(*SERIES, "date", "datasets", "rate", "consensus", ratio.alias("ratio"), (F.abs(ratio - 1) > tolerance).alias("strays"))


def _correlated(rows: pa.Table, least_days: int, within: bool) -> pa.Table:
    """pair_a, pair_b, days and correlation of the currency pairs in ``rows`` (currency_pair, date, log_return, block), from matrix products.

    Unless all are of one block (``within``), only combinations of different blocks count.
    """
    own = rows["currency_pair"].combine_chunks().dictionary_encode("encode")
    days = rows["date"].combine_chunks().dictionary_encode("encode")
    names = own.dictionary.to_pylist()
    order = sorted(range(len(names)), key=lambda i: (names[i] is not None, names[i] or ""))
    place = np.argsort(order)[own.indices.to_numpy()]
    x, has = np.zeros((len(days.dictionary), len(names))), np.zeros((len(days.dictionary), len(names)))
    at = days.indices.to_numpy(), place
    x[at], has[at] = rows["log_return"].to_numpy(), 1
    block = np.zeros(len(names), np.int64)
    block[place] = rows["block"].to_numpy()
    steady = np.where(has > 0, x, np.inf).min(axis=0) == np.where(has > 0, x, -np.inf).max(axis=0)
    near = (x - x.sum(axis=0) / has.sum(axis=0)) * has
    shared = has.T @ has
    first, second = np.nonzero(np.triu(shared >= least_days, 1) & ((block[:, None] != block) | within))
    n = shared[first, second]
    sums, squares = near.T @ has, (near * near).T @ has
    mean_a, mean_b = sums[first, second] / n, sums[second, first] / n
    square_a, square_b = squares[first, second] / n, squares[second, first] / n
    spread_a, spread_b = square_a - mean_a**2, square_b - mean_b**2
    fixed = steady[first] | steady[second]
    # where nearly everything cancels out, the returns are compared one by one
    unsure = ~fixed & ((spread_a <= 1e-6 * square_a) | (spread_b <= 1e-6 * square_b))
    with np.errstate(divide="ignore", invalid="ignore"):
        found = ((near.T @ near)[first, second] / n - mean_a * mean_b) / np.sqrt(spread_a * spread_b)
    for i in np.flatnonzero(unsure):
        both = (has[:, first[i]] * has[:, second[i]]) > 0
        a, b = x[both, first[i]], x[both, second[i]]
        fixed[i] = a.min() == a.max() or b.min() == b.max()
        if not fixed[i]:
            a, b = a - a.mean(), b - b.mean()
            found[i] = (a @ b) / (np.sqrt(a @ a) * np.sqrt(b @ b))
    texts = pa.array([names[i] for i in order], pa.string())
    columns = texts.take(pa.array(first)), texts.take(pa.array(second)), pa.array(n.astype(np.int64)), pa.array(found, mask=fixed)
    return pa.table(dict(zip(["pair_a", "pair_b", "days", "correlation"], columns)))


def rate_correlations(returns: DataFrame, least_days: int = 20) -> DataFrame:
    """Pearson correlation of the log returns of every two pairs of a dataset: dataset, pair_a, pair_b, days, correlation.

    ``returns`` is as rate_volatility returns it. Two pairs count on the days
    on which both have a return, and need ``least_days`` of them. Without
    variation on either side the correlation is null. Currency pairs are dealt
    into blocks, and one task correlates two blocks of a dataset. So only
    returns are shuffled, never combinations of them.
    """
    ship_package(returns.sparkSession)
    checkpoint_root(returns.sparkSession)
    rows = returns.where("log_return IS NOT NULL").select("dataset", "currency_pair", "date", "log_return").checkpoint()
    most = rows.groupBy("dataset").agg(F.count_distinct("currency_pair").alias("pairs")).agg(F.max("pairs")).first()[0] or 1
    blocks = -(-most // PAIRS_IN_BLOCK)
    own, other = F.pmod(F.xxhash64("currency_pair"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = rows.select("*", own, other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def correlate(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        found = _correlated(group, least_days, key[1].as_py() == key[2].as_py())
        return found.add_column(0, "dataset", pa.repeat(pa.scalar(key[0].as_py(), pa.string()), len(found)))

    columns = "dataset string, pair_a string, pair_b string, days long, correlation double"
    return dealt.groupBy("dataset", "low", "high").applyInArrow(correlate, columns)
