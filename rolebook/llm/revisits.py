"""Giving web captures that answered "not modified" the page they stand for.

A crawler that asks again for a known page often gets status 304 and no content.
Each such revisit is matched, by canonical URL, with the latest earlier capture
that has content.  If the revisit names a validator (an entity tag, else a
modification time) that the earlier capture contradicts, the page had changed in
between and the revisit stays unresolved.  Otherwise it takes over the earlier
content and headers, updated with its own headers except those that describe
the message rather than the page.

The as-of match works in time slices: within a slice of a URL a window finds the
latest capture, and a second window over one row for each slice carries it on.  So
a URL that holds a large part of all captures is spread over its slices.

Captures need ``record_id, url, captured_at, status, headers, content``.  A row
without URL or time matches nothing.  Of captures at the same time the one with the
larger id is later.  A revisit may lack an id, and every row of a repeated one is answered.
A capture without an id is nobody's source.  Of full captures with the same id and time the
one with the greatest content counts.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 answer that say nothing about the stored page.
NOT_MERGED = (
    "connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer",
    "transfer-encoding", "upgrade", "content-encoding", "content-length", "content-range", "content-type",
)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Scheme, ``www.``, default port, fragment and final slashes go; the host is
    lower case; query parameters are sorted.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?]*)", 1)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that differ by case only, the last value counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    return F.map_from_entries(F.filter(F.transform(entries, lambda e, i: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))), lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"])))


def _opaque(tag: Column) -> Column:
    """An entity tag without the mark of a weak one."""
    return F.regexp_replace(F.trim(tag), "^W/", "")


def latest_earlier(captures: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """``revisit_id, own, source_id, source_at``: each revisit with its headers, and the latest earlier full capture of its URL, or null."""
    at = captures.select(
        canonical_url(F.col("url")).alias("page"),
        "captured_at",
        "record_id",
        (F.col("status") == 304).alias("revisit"),
        F.floor(F.unix_micros(F.col("captured_at").cast("timestamp")) / (slice_seconds * 1_000_000)).alias("slice"),
        F.when(F.col("status") == 304, _lower_keys(F.col("headers"))).alias("own"),
        F.when((F.col("status") == 200) & F.col("content").isNotNull() & F.col("record_id").isNotNull(), F.struct("captured_at", "record_id")).alias("full"),
    ).where(F.col("revisit") | F.col("full").isNotNull())
    placed = at.where(F.col("page").isNotNull() & F.col("captured_at").isNotNull())

    inside = Window.partitionBy("page", "slice").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("near", F.last("full", ignorenulls=True).over(inside)).where("revisit")
    slices = placed.groupBy("page", "slice").agg(F.max("full").alias("newest"))
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "slice", F.last("newest", ignorenulls=True).over(before).alias("far"))
    source = F.coalesce("near", "far")
    matched = found.join(carried, ["page", "slice"]).select(
        F.col("record_id").alias("revisit_id"), "own", source["record_id"].alias("source_id"), source["captured_at"].alias("source_at")
    )
    lost = at.where("revisit AND (page IS NULL OR captured_at IS NULL)")
    return matched.unionByName(lost.select(F.col("record_id").alias("revisit_id"), "own"), allowMissingColumns=True)


def resolve_revisits(captures: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """One row per revisit: ``record_id, source_id, outcome, headers, content``.

    ``outcome`` is ``resolved``, ``changed`` when the validators disagree, or
    ``no_source``; the last two have no content.
    """
    matches = latest_earlier(captures, slice_seconds)
    full = captures.where("status = 200 AND content IS NOT NULL AND record_id IS NOT NULL")
    sources = (
        full.groupBy(F.col("record_id").alias("source_id"), F.col("captured_at").alias("source_at"))
        .agg(F.max_by(F.struct("headers", "content"), "content").alias("page"))
        .select("source_id", "source_at", _lower_keys(F.col("page.headers")).alias("stored"), "page.content")
    )
    both = matches.join(sources, ["source_id", "source_at"], "left")
    tag, time = F.col("own")["etag"], F.col("own")["last-modified"]
    agrees = (
        F.when(tag.isNotNull() & F.col("stored")["etag"].isNotNull(), _opaque(tag) == _opaque(F.col("stored")["etag"]))
        .when(time.isNotNull() & F.col("stored")["last-modified"].isNotNull(), time == F.col("stored")["last-modified"])
        .otherwise(True)
    )
    outcome = F.when(F.col("content").isNull(), "no_source").when(agrees, "resolved").otherwise("changed")
    permitted = F.map_filter("own", lambda k, _: ~k.isin(*NOT_MERGED))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.map_contains_key(permitted, k)), permitted)
    done = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        F.col("revisit_id").alias("record_id"),
        "source_id",
        "outcome",
        F.when(done, merged).otherwise(F.col("own")).alias("headers"),
        F.when(done, F.col("content")).alias("content"),
    )
