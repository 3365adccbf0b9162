"""Filter captured addresses by lists that change over time.

List maintainers add and remove entries on known dates.  Each entry's history
becomes validity intervals, and every capture is judged by the entries that were
active when it was fetched, not by today's list.  An entry names a host (which
covers its subdomains) or a host with a path prefix.

A capture is looked up by the few keys that can match it (its host and parent
domains, each with the leading parts of its path), so the join is on equal keys.
Intervals are cut at fixed spans of time and the span is part of the key: a
capture meets only the intervals of its own span, however long an entry's
history is, and adaptive execution can split a host that holds many captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAR = "9999-12-31"
SPAN_DAYS = 90


def host_of(url: Column) -> Column:
    """Lower-case host of an http(s) address without user, port and trailing dot; null if there is none."""
    found = F.lower(F.regexp_extract(url, r"^\s*(?i:https?)://(?:[^/?#@]*@)?([^/?#:@\s]+)", 1))
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of an address without query and fragment, from its first slash on."""
    return F.regexp_extract(url, r"^\s*(?i:https?)://[^/?#]*(/[^?#\s]*)", 1)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name, entry, active_from, active_to`` from dated changes.

    ``entries`` has ``list_name, entry, changed_at timestamp, listed boolean``.
    An interval starts when an entry is added and ends, exclusively, when it is
    next removed; repeated additions continue it, and an entry never removed is
    open-ended.  Of changes at the same moment, an addition wins.  Rows without
    entry, time or state are no changes.
    """
    history = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    changes = (entries.dropna(subset=["entry", "changed_at", "listed"])
               .withColumn("entry", F.lower(F.trim("entry"))).filter("entry <> ''")
               .groupBy("list_name", "entry", "changed_at").agg(F.max("listed").alias("listed")))
    turns = changes.withColumn("was", F.lag("listed", 1, False).over(history)).filter("listed <> was")
    return (turns.withColumn("active_to", F.lead("changed_at").over(history)).filter("listed")
            .select("list_name", "entry", F.col("changed_at").alias("active_from"),
                    F.coalesce("active_to", F.lit(FAR).cast("timestamp")).alias("active_to")))


def _keys(host: Column, path: Column, depth: int) -> Column:
    """Every entry that could cover a host and path: the host and all its parent domains, with up to ``depth`` leading path parts."""
    labels = F.split(host, r"\.")
    size = F.size(labels)
    hosts = F.transform(F.sequence(F.lit(1), size),
                        lambda i: F.array_join(F.slice(labels, i, size), "."))
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    paths = F.transform(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(depth))),
                        lambda n: F.when(n > 0, F.concat(F.lit("/"), F.array_join(F.slice(parts, 1, n), "/"))).otherwise(""))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, F.lower(p)))))


def _span(moment: Column) -> Column:
    return F.floor(F.unix_date(F.to_date(moment)) / SPAN_DAYS)


def filter_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at",
                    capture_id: str = "page_id") -> DataFrame:
    """Judge every capture: ``page_id, url, host, fetched_at, blocked, list_name, entry, active_from``.

    Of several active entries the longest, then the first by list and name, is
    reported.  A capture without host or fetch time is never blocked.  Rows that
    repeat an id, address and time give one row.
    """
    rows = captures.select(F.col(capture_id), F.col(url), host_of(F.col(url)).alias("host"), F.col(fetched_at)).distinct()
    intervals = validity_intervals(entries).withColumn("entry", F.regexp_replace("entry", "/+$", ""))
    depth = entries.agg(F.max(F.size(F.split(F.regexp_replace(F.trim("entry"), "/+$", ""), "/")) - 1)).first()[0] or 0
    last = captures.agg(F.max(_span(F.col(fetched_at))).alias("last_span"), F.min(_span(F.col(fetched_at))).alias("first_span"))
    spans = F.sequence(F.greatest(_span(F.col("active_from")), "first_span"), F.least(_span(F.col("active_to")), "last_span"))
    active = (intervals.join(last, F.lit(True))
              .filter((_span(F.col("active_from")) <= F.col("last_span")) & (_span(F.col("active_to")) >= F.col("first_span")))
              .select("list_name", "entry", "active_from", "active_to", F.explode(spans).alias("span")))
    asked = rows.filter(F.col("host").isNotNull() & F.col(fetched_at).isNotNull()).select(
        "*", F.explode(F.array_distinct(_keys(F.col("host"), path_of(F.col(url)), depth))).alias("key"), _span(F.col(fetched_at)).alias("at"))
    hits = (asked.join(active, (F.col("key") == F.col("entry")) & (F.col("at") == F.col("span"))
                       & (F.col(fetched_at) >= F.col("active_from")) & (F.col(fetched_at) < F.col("active_to")))
            .groupBy(F.col(capture_id).alias("_id"), F.col(url).alias("_url"), F.col(fetched_at).alias("_at"))
            .agg(F.min(F.struct((-F.length("entry")).alias("size"), "list_name", "entry", "active_from")).alias("hit")))
    same = F.col(capture_id).eqNullSafe(F.col("_id")) & (F.col(url) == F.col("_url")) & (F.col(fetched_at) == F.col("_at"))
    return rows.join(hits, same, "left").select(
        capture_id, url, "host", fetched_at, F.col("hit").isNotNull().alias("blocked"),
        "hit.list_name", "hit.entry", "hit.active_from")
