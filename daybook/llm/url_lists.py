"""URL filters whose verdict holds for the time at which a page was fetched.

Lists change: an entry is added on one date and removed on a later one. The
dated entries become validity intervals, and each capture is joined with the
entries for its host, its parent domains and its path that were active on the
day of the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.work import RunFolder

# Captures of one host are spread over so many parts; the entries, far fewer, go to each of them.
PARTS = 16


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``pattern``, ``valid_from``, ``valid_to`` (first day on which it no longer holds, or null).

    ``entries`` has ``list``, ``pattern`` (a domain, which covers its
    subdomains, or host/path, which covers what lies below the path),
    ``action`` (add or remove) and ``dated``. Of entries for the same day a
    removal counts. Entries without a pattern, a list or a date are ignored,
    and so are repeated ones.
    """
    clean = entries.select("list", F.lower(F.btrim("pattern", F.lit(" ./"))).alias("pattern"), "dated", (F.col("action") == "remove").alias("removed"))
    clean = clean.where("list is not null and dated is not null and pattern <> ''")
    daily = clean.groupBy("list", "pattern", "dated").agg(F.coalesce(F.max("removed"), F.lit(False)).alias("removed"))
    own = Window.partitionBy("list", "pattern").orderBy("dated")
    changes = daily.withColumn("before", F.lag("removed").over(own)).where("before is null or before <> removed")
    spans = changes.select("list", "pattern", "removed", F.col("dated").alias("valid_from"), F.lead("dated").over(own).alias("valid_to"))
    return spans.where("not removed").drop("removed")


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without login, port and final dot; empty if there is none."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(F.rtrim(host, F.lit(".")))


def patterns_for(url: Column) -> Column:
    """All patterns that would cover a URL: its host, each parent domain, and the host with each part of the path."""
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    path = F.split(F.btrim(F.regexp_extract(url, r"//[^/?#]*([^?#]*)", 1), F.lit("/")), "/+")
    below = F.transform(path, lambda _, i: F.concat(host_of(url), F.lit("/"), F.lower(F.array_join(F.slice(path, 1, i + 1), "/"))))
    return F.filter(F.array_distinct(F.concat(domains, below)), lambda p: ~p.rlike("^/?$|/$"))


def filter_captures(captures: DataFrame, entries: DataFrame, run: RunFolder) -> DataFrame:
    """Judge every capture by the entries active when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; other columns
    are ignored. Returns a row for each: these three, ``host``, ``blocked``
    and ``matches``, the active entries that cover the URL. A capture without
    a usable URL or time matches nothing. Repeated rows stay repeated.
    """
    rows = run.save(captures.select(F.monotonically_increasing_id().alias("row_id"), "page_id", "url", "fetched_at"), "captures")
    asked = rows.select("row_id", F.to_date("fetched_at").alias("day"), F.explode(patterns_for(F.col("url"))).alias("pattern"))
    asked = asked.withColumn("part", F.pmod("row_id", F.lit(PARTS)).cast("int"))
    spans = validity_intervals(entries).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    active = asked.join(spans, ["pattern", "part"]).where("day >= valid_from and (valid_to is null or day < valid_to)")
    found = active.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("list", "pattern", "valid_from"))).alias("matches"))
    none = F.array().cast("array<struct<list: string, pattern: string, valid_from: date>>")
    return rows.join(found, "row_id", "left").select(
        "page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"), F.col("matches").isNotNull().alias("blocked"), F.coalesce("matches", none).alias("matches")
    )
