"""URL filtering by path rules and a list of canonical URLs.

A list of URLs may be too large to send everywhere, and nearly no page is on it.  So the
list is first folded into a blocked Bloom filter of fixed size, which is broadcast.  Only
pages that pass it go on to an exact join with the list, which removes the filter's false
positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bloom import bloom_filter, probe

ADDED = ("host", "path", "rule", "listed", "verdict")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without ``://`` or for null."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, port, fragment, tracking parameter or end slash.

    The remaining query parameters are sorted.  A url without ``://`` gives null.
    """
    host, path = url_parts(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|fbclid|gclid|ref)="))), "&")
    plain = F.concat(F.regexp_replace(host, r"^www\.|:\d+$", ""),
                     F.regexp_replace(path, r"(/index\.html?|/+)$", ""))
    return F.when(host != "", F.when(kept == "", plain).otherwise(F.concat(plain, F.lit("?"), kept)))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null if none fits.

    A rule is (``host/path``, verdict).  It fits its host and all subdomains if the path
    starts with the rule's.  Of equally long rules the first one given wins.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, said in sorted(reversed(rules), key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(said)).otherwise(verdict)
    return name, verdict


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]] = (),
                url: str = "url") -> DataFrame:
    """Judge every page's URL: ``host``, ``path``, ``rule``, ``listed`` and ``verdict``.

    listed: a DataFrame whose column ``url`` holds URLs to block, in any spelling; nulls
    and repeated ones do no harm.  The longest fitting rule decides; without one, a page
    is blocked if the canonical form of its URL is listed.  A null or malformed URL is
    never listed and fits no rule, so it is allowed.  Every row of pages returns once,
    repeated rows as often as they occur; columns with the names of the added ones are replaced.
    """
    host, path = url_parts(F.col(f"`{url}`"))
    rule, said = longest_rule(F.col("host"), F.col("path"), list(rules))
    keep = [F.col(f"`{c}`") for c in pages.columns if c not in ADDED]
    judged = pages.select(*keep, host.alias("host"), path.alias("path"),
                          canonical_url(F.col(f"`{url}`")).alias("_canonical"))
    judged = judged.select("*", rule.alias("rule"), said.alias("_said"))
    wanted = listed.select(canonical_url(F.col("url")).alias("_listed")).where("_listed IS NOT NULL").distinct()

    probed = probe(judged, "_canonical", bloom_filter(wanted, "_listed"))
    columns = [*keep, "host", "path", "rule", "_said"]
    clear = probed.where(~F.col("_maybe")).select(*columns, F.lit(False).alias("listed"))
    checked = (probed.where("_maybe").join(wanted, F.col("_canonical") == F.col("_listed"), "left")
               .select(*columns, F.col("_listed").isNotNull().alias("listed")))
    verdict = F.coalesce(F.col("_said"), F.when(F.col("listed"), "block").otherwise("allow"))
    return clear.unionByName(checked).withColumn("verdict", verdict).drop("_said")
