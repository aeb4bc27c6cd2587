"""Resolving not-modified revisits in web-archive captures.

A crawler that hears "not modified" stores a revisit record without a payload.  Its page is
the latest earlier full response of the same canonical URL, provided that the validators of
both agree.  That is an as-of join.  It runs on narrow rows in two levels, so that a URL
with very many captures spreads over its days: the last response of each day is carried into
the following days, and a window then works inside one URL and day.  Payloads move once, to
the revisits that use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .url_filter import canonical_url

#: Header fields that a not-modified answer may renew; all others stay as first received.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def _lower_names(headers: Column) -> Column:
    """A header map with lower-case names; of names that then clash, the first one stays."""
    entries = F.map_entries(F.coalesce(headers, F.expr("map()").cast("map<string,string>")))
    names = F.transform(entries, lambda e: F.lower(e.key))
    first = F.filter(F.transform(entries, lambda e: F.struct(F.lower(e.key).alias("key"), e.value.alias("value"))),
                     lambda e, i: F.array_position(names, e.key) == i + 1)
    return F.map_from_entries(first)


def _etag(headers: Column) -> Column:
    return F.regexp_replace(headers["etag"], "^W/", "")


def resolve_revisits(records: DataFrame, day_seconds: int = 86_400) -> DataFrame:
    """Every revisit record with the response that it stands for.

    records: record_id, url, captured_at (timestamp), kind (``response`` or ``revisit``),
    status (int), headers (map of strings) and payload.  A full response has status 200 and a
    payload that is not null.  Returns one row per revisit row: record_id, url, captured_at,
    ``response_id``, ``outcome``, ``headers`` and ``payload``.  Outcomes:

    - ``resolved``: entity tags agree (weakly) or, if one side has none, the modification
      dates do; headers are the response's, renewed by the permitted ones of the revisit
    - ``changed``: the latest earlier response has other validators
    - ``no_validator``: no validator that both sides have
    - ``no_response``: no earlier response, or the url or capture time is missing

    Only ``resolved`` rows have headers and payload.  "Earlier" is strict; of responses of one
    instant the highest record_id counts.  Repeated revisit rows all return.
    """
    named = records.select(
        "record_id", "url", "captured_at", "payload", _lower_names(F.col("headers")).alias("headers"),
        canonical_url(F.col("url")).alias("_page"), F.unix_micros("captured_at").alias("_at"),
        (F.col("kind") == "revisit").alias("_revisit"),
        ((F.col("kind") == "response") & (F.col("status") == 200) & F.col("payload").isNotNull()).alias("_full"))
    key = F.xxhash64("record_id", "url", "_at", _etag(F.col("headers")), F.col("headers")["last-modified"])
    named = named.withColumn("_key", key)
    day = F.floor(F.col("_at") / (day_seconds * 1_000_000))
    narrow = named.where("_page IS NOT NULL AND _at IS NOT NULL").withColumn("_day", day)
    source = F.struct("_at", "record_id", "_key")
    responses = narrow.where("_full").select("_page", "_day", source.alias("_source"))
    revisits = narrow.where("_revisit").select("_page", "_day", "_at", "_key").distinct()

    # The last response of each day, carried to every day on which the page has a revisit.
    daily = responses.groupBy("_page", "_day").agg(F.max("_source").alias("_last"))
    days = daily.unionByName(revisits.select("_page", "_day").distinct(), allowMissingColumns=True)
    days = days.groupBy("_page", "_day").agg(F.max("_last").alias("_last"))
    before = Window.partitionBy("_page").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.withColumn("_source", F.last("_last", ignorenulls=True).over(before))
               .where("_source IS NOT NULL").select("_page", "_day", "_source"))

    events = (responses.unionByName(carried).withColumn("_at", F.col("_source._at"))
              .unionByName(revisits.withColumnRenamed("_key", "_revisit_key"), allowMissingColumns=True))
    earlier = Window.partitionBy("_page", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    matched = (events.withColumn("_found", F.max("_source").over(earlier)).where("_revisit_key IS NOT NULL")
               .select(F.col("_revisit_key").alias("_key"), F.col("_found._key").alias("_response_key")))

    bodies = (named.where("_full").dropDuplicates(["_key"])
              .select(F.col("_key").alias("_response_key"), F.col("record_id").alias("response_id"),
                      F.col("headers").alias("_old"), F.col("payload").alias("_body")))
    found = (named.where("_revisit").drop("payload").join(matched, "_key", "left").join(bodies, "_response_key", "left"))
    new, old = F.col("headers"), F.col("_old")
    tags, dates = _etag(new) == _etag(old), new["last-modified"] == old["last-modified"]
    agree = F.coalesce(tags, dates)
    outcome = (F.when(F.col("response_id").isNull() & old.isNull(), "no_response").when(agree, "resolved")
               .when(~agree, "changed").otherwise("no_validator"))
    renewed = F.map_filter(new, lambda k, v: k.isin(*RENEWED))
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.array_contains(F.map_keys(renewed), k)), renewed)
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "response_id", "outcome",
        F.when(F.col("outcome") == "resolved", merged).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("_body")).alias("payload"))
