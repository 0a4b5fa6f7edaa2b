"""Filter captured pages by dated URL lists, as the lists stood at fetch time.

Lists change: a host is listed one day and taken off later.  The dated entries
of a host become validity intervals, and each capture is judged by the entries
that were active when it was fetched, for its host and every parent domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Length of the time slices that intervals and captures meet in.
SLICE_DAYS = 28


def host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; null when it has none."""
    found = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)", 1))
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def domains(name: Column) -> Column:
    """A host and its parent domains, the host first."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _slice(moment: Column) -> Column:
    return F.floor(F.unix_seconds(moment.cast("timestamp")) / (SLICE_DAYS * 86_400))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``domain``, ``action``, ``since``, ``until`` from dated entries.

    ``entries`` has ``domain``, ``action`` (block, allow or remove) and ``at``.
    An entry holds until the next one of its domain; the last one holds on.
    Of entries with one time, remove gives way to allow and allow to block.
    Entries without a domain, time or known action are left out.
    """
    known = entries.select(F.lower(F.trim("domain")).alias("domain"), "action", F.col("at").cast("timestamp").alias("at")).where(
        F.col("domain").isNotNull() & F.col("at").isNotNull() & F.col("action").isin("block", "allow", "remove"))
    strict = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).otherwise(0)
    single = known.groupBy("domain", "at").agg(F.max_by("action", strict).alias("action"))
    following = F.lead("at").over(Window.partitionBy("domain").orderBy("at"))
    return single.select("domain", "action", F.col("at").alias("since"), following.alias("until")).where("action != 'remove'")


def judged(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """One row per capture: ``id_col``, ``host``, ``matched``, ``listed_since`` and ``kept``.

    The entry of the longest matching domain decides.  Captures whose URL has
    no host, or that have no fetch time, match nothing and are kept.  Repeated
    rows are judged each; an empty list keeps everything.
    """
    rows = captures.select(captures[id_col].alias("id"), host(captures[url_col]).alias("host"),
                           captures[time_col].cast("timestamp").alias("fetched")).withColumn("slice", _slice(F.col("fetched")))
    # Captures of one host in one slice of time are looked up together, whatever their number.
    asked = rows.where(F.col("host").isNotNull() & F.col("slice").isNotNull()).select("host", "slice").distinct()
    asked = asked.select("*", F.explode(domains(F.col("host"))).alias("domain"))
    last = rows.agg(F.max("slice").alias("last"))
    spans = validity(entries).crossJoin(F.broadcast(last)).withColumn("first", _slice(F.col("since"))).withColumn(
        "end", F.least(F.coalesce(_slice(F.col("until")), F.col("last")), F.col("last"))).where("first <= end")
    sliced = spans.select("domain", "action", "since", "until", F.explode(F.sequence("first", "end")).alias("slice"))
    active = asked.join(sliced, ["domain", "slice"]).groupBy("host", "slice").agg(
        F.collect_list(F.struct(F.length("domain").alias("n"), "domain", "action", "since", "until")).alias("entries"))
    at = F.filter("entries", lambda e: (e["since"] <= F.col("fetched")) & (e["until"].isNull() | (F.col("fetched") < e["until"])))
    found = rows.join(active, ["host", "slice"], "left").select("id", "host", F.array_max(at).alias("e"))
    return found.select(F.col("id").alias(id_col), "host", F.col("e.domain").alias("matched"), F.col("e.since").alias("listed_since"),
                        F.coalesce(F.col("e.action") != "block", F.lit(True)).alias("kept"))
