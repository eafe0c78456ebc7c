"""Converting payments at the exchange rates that were known when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import ntz_to_utc, parse_utc_iso


def published_rates(series_rows: DataFrame, series_members: DataFrame) -> DataFrame:
    """currency_pair, published, and the quote that became known then: a struct of date, published and rate.

    A quote is published when the first catalog lists its series member. Of
    quotes published at once, those of the greatest date count, and their
    mean is the rate. Repeated rows count once; quotes whose member has no
    readable date are never published.
    """
    member = ["dataset", "series_member"]
    listed = series_members.select("dataset", F.col("identifier").alias("series_member"), parse_utc_iso("created_date").alias("published"))
    listed = listed.groupBy(*member).agg(F.min("published").alias("published")).where("published IS NOT NULL")
    quotes = series_rows.where("fx_rate > 0 AND fx_rate < double('Infinity')").distinct()
    quotes = quotes.groupBy(*member, "currency_pair", "date").agg(F.sum("fx_rate").alias("total"), F.count("*").alias("n"))
    rates = quotes.join(listed, member).groupBy("currency_pair", "published", "date").agg((F.sum("total") / F.sum("n")).alias("rate"))
    return rates.groupBy("currency_pair", "published").agg(F.max(F.struct("date", "published", "rate")).alias("quote"))


def convert_payments(payments: DataFrame, series_rows: DataFrame, series_members: DataFrame) -> DataFrame:
    """Each payment (event_id, ts, value, currency_pair) with the rate known at ``ts``: rate_date, rate and converted.

    Of the quotes published by then, those of the greatest date count, and of
    these the latest published. Payments made before any quote, or without a
    time or pair, get nulls. Repeated payments are kept.

    Payments meet one row for their pair and hour, which holds what was known
    when the hour began and what was published within it. So neither a
    payment's pair nor its quotes are ever held by one task as a whole.
    """
    hour = lambda c: F.floor(F.unix_seconds(c) / 3600)
    key = ["currency_pair", "hour"]
    made = payments.select("event_id", "currency_pair", "value", ntz_to_utc(F.col("ts").cast("timestamp_ntz")).alias("made")).withColumn("hour", hour("made"))
    known = published_rates(series_rows, series_members).withColumn("hour", hour("published"))
    known = known.groupBy(*key).agg(F.collect_list("quote").alias("quotes"), F.max("quote").alias("best"))
    asked = made.select(*key).dropna().distinct().withColumns({c: F.lit(None).cast(known.schema[c].dataType) for c in ("quotes", "best")})
    hours = known.unionByName(asked).groupBy(*key).agg(F.max("best").alias("best"), F.first("quotes", ignorenulls=True).alias("quotes"))
    earlier = Window.partitionBy("currency_pair").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*key, "quotes", F.max("best").over(earlier).alias("before"))
    within = F.array_max(F.filter("quotes", lambda q: q["published"] <= F.col("made")))
    rated = made.join(hours, key, "left").withColumn("q", F.greatest("before", within))
    return rated.select("event_id", "currency_pair", F.col("q.date").alias("rate_date"), F.col("q.rate").alias("rate"), (F.col("value") * F.col("q.rate")).alias("converted"))
