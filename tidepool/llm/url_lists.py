"""Filtering web captures by dated URL lists, in Spark SQL expressions only.

A list is a log of changes: a host was listed or delisted at some time. The
changes become intervals of validity, and every capture is judged by the
intervals that held when it was fetched: a page fetched before its host was listed stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST_HOST = 253


def host_of(url: Column | str) -> Column:
    """The lower-case host of a URL, without user, port or closing dot; null if there is none.

    What is longer than a host can be in the domain name system is none.
    """
    host = F.regexp_extract(url, r"^\s*(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+?)\.?(?:[:/?#\s]|$)", 1)
    return F.when(F.length(host).between(1, LONGEST_HOST), F.lower(host))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Per ``host``, ``intervals`` of (since, until, list) from rows of (host, list, listed, changed_at).

    A listing holds from its time until the next change of the same host and list; the last one stays open. Of changes
    at one time, a listing wins. Rows lacking a host, time or ``listed`` are ignored; repeated rows change nothing.
    """
    known = changes.where("host IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL") \
        .groupBy(F.lower(F.rtrim(F.col("host"), F.lit("."))).alias("host"), "list", "changed_at").agg(F.bool_or("listed").alias("listed"))
    following = F.lead("changed_at").over(Window.partitionBy("host", "list").orderBy("changed_at"))
    return known.withColumn("until", following).where("listed").groupBy("host") \
        .agg(F.collect_list(F.struct(F.col("changed_at").alias("since"), "until", "list")).alias("intervals"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``listing``: the entry (host, since, until, list) active when the page was fetched, or null.

    ``captures`` has ``url`` and ``fetched_at``. An entry also covers subdomains; of several active entries the one
    for the longest host counts, then the earliest, then the first list by name. Captures without a host or time
    match nothing. Every row comes back, repeated ones included; a column named ``listing`` is replaced.

    Entries are first gathered for each distinct host. A capture then meets one row only, so neither a host with very many
    pages nor one with many changes multiplies rows.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in captures.columns if c != "listing")).alias("row")
    pages = captures.select(row, host_of(F.col("url")).alias("host"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    entries = validity_intervals(changes).withColumnRenamed("host", "entry")
    by_host = pages.where("host IS NOT NULL").select("host").distinct().withColumn("entry", F.explode(above)) \
        .join(entries, "entry").select("host", "entry", F.explode("intervals").alias("i")) \
        .groupBy("host").agg(F.collect_list(F.struct((-F.length("entry")).alias("rank"), "i.since", "i.list", "i.until", "entry")).alias("entries"))
    fetched = F.col("row.fetched_at")
    active = F.filter("entries", lambda e: (e["since"] <= fetched) & (e["until"].isNull() | (fetched < e["until"])))
    first = F.array_min(active)
    return pages.join(by_host, "host", "left").select(
        "row.*", F.when(first.isNotNull(), F.struct(first["entry"].alias("host"), first["since"].alias("since"),
                                                    first["until"].alias("until"), first["list"].alias("list"))).alias("listing"))
