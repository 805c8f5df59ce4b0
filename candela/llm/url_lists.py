"""URL filters by dated lists, in native Spark expressions.

List entries come with the date they were added or removed. They become intervals in which a domain is listed,
and an as-of join holds each capture against the list as it was when the page was fetched, so a later change
of the list does not change what an earlier crawl should have kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.text import stored

#: The end of an entry that nothing has ended yet.
ALWAYS = "9999-12-31"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without user, port or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\\]*)", 1)
    host = F.regexp_replace(host, r"\.+$", "")
    return F.when(host != "", host)


def domains_above(host: Column) -> Column:
    """The host and every domain above it: ``a.b.org`` gives ``a.b.org``, ``b.org`` and ``org``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """(domain, list, since, until): when each domain stood on each list.

    ``entries`` has domain, list, action (``add`` or ``remove``) and changed_at. An entry holds until the next one
    of its domain and list; of several at one time, a removal wins. Entries without a domain or time are void.
    """
    usable = entries.where("domain IS NOT NULL AND changed_at IS NOT NULL")
    usable = usable.groupBy(F.lower("domain").alias("domain"), "list", "changed_at").agg(F.max("action").alias("action"))
    following = F.lead("changed_at").over(Window.partitionBy("domain", "list").orderBy("changed_at"))
    held = usable.withColumn("until", F.coalesce(following, F.lit(ALWAYS).cast("timestamp")))
    return held.where("action = 'add'").select("domain", "list", F.col("changed_at").alias("since"), "until")


def host_states(hosts: DataFrame, intervals: DataFrame) -> DataFrame:
    """(host, since, until, lists): disjoint intervals, each with the lists that cover the host in it."""
    above = hosts.select("host", F.explode(domains_above(F.col("host"))).alias("domain"))
    covered = above.join(intervals, "domain").select("host", "list", "since", "until").distinct()
    edges = covered.select("host", F.explode(F.array("since", "until")).alias("since")).distinct()
    until = F.lead("since").over(Window.partitionBy("host").orderBy("since"))
    spans = edges.withColumn("until", until).where("until IS NOT NULL")
    within = covered.select("host", "list", F.col("since").alias("begin"), F.col("until").alias("end"))
    joined = spans.join(within, "host").where("begin <= since AND until <= end")
    return joined.groupBy("host", "since", "until").agg(F.array_sort(F.collect_set("list")).alias("lists"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at) with ``host``, ``blocked_by`` (lists, empty if none) and ``kept``.

    Every row comes back once. A capture without a host or fetch time matches no entry and is kept.
    """
    captures = captures.withColumn("host", host_of(F.col("url")))
    hosts = captures.where("host IS NOT NULL").select("host").distinct()
    states = stored(host_states(hosts, listed_intervals(entries)), "host-states").withColumnRenamed("host", "listed_host")
    active = (
        (F.col("host") == F.col("listed_host")) & (F.col("fetched_at") >= F.col("since")) & (F.col("fetched_at") < F.col("until"))
    )
    found = captures.join(states, active, "left").withColumn("blocked_by", F.coalesce("lists", F.array().cast("array<string>")))
    return found.drop("listed_host", "since", "until", "lists").withColumn("kept", F.size("blocked_by") == 0)
