"""Judging web captures by dated host lists.

A list is a log of dated entries: from some time on, a domain is listed under a label or no longer
listed. ``list_intervals`` turns the entries of each domain into validity intervals that do not
overlap, and ``judge_captures`` joins every capture, as of its fetch time, with the intervals of its
host and of each parent domain. The most specific domain with an active interval decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import materialize

#: Seconds of a domain's history that are put in order together.
HOUR_S = 3600

#: Scheme, user part and port around the host of a URL.
_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


def host_of(url: Column | str) -> Column:
    """The lower-case host of a URL without port and trailing dot; null when there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(F.trim(url), _HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def list_intervals(entries: DataFrame) -> DataFrame:
    """(domain, label, valid_from, valid_to) from entries (domain, label, listed_at).

    An entry holds until the next one of its domain, the last one for ever (null); label null takes
    the domain off the list. Of entries of one domain and time the greatest label wins, and any
    label wins over null. Entries without domain or time are ignored.
    """
    domain = F.rtrim(F.lower(F.trim("domain")), F.lit("."))
    known = entries.where(F.col("listed_at").isNotNull() & (domain != ""))
    changes = known.groupBy(domain.alias("domain"), F.col("listed_at").alias("valid_from")).agg(F.max("label").alias("label"))
    following = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    return changes.withColumn("valid_to", following).where(F.col("label").isNotNull()).select("domain", "label", "valid_from", "valid_to")


def _latest_intervals(asked: DataFrame, intervals: DataFrame, slot_s: int) -> DataFrame:
    """``asked`` (host, domain, at) with ``entry``: the domain's interval that began last up to ``at``, or null."""
    slot = lambda at: F.floor(F.unix_seconds(at) / slot_s).alias("slot")
    questions = asked.select("domain", slot("at"), "at", "host")
    entry = F.struct("valid_from", "valid_to", "label").alias("entry")
    starts = intervals.select("domain", slot("valid_from"), F.col("valid_from").alias("at"), entry)
    slots = questions.select("domain", "slot").unionByName(starts.select("domain", "slot", "entry"), allowMissingColumns=True)
    slots = slots.groupBy("domain", "slot").agg(F.max("entry").alias("entry"))
    earlier = Window.partitionBy("domain").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("domain", "slot", F.timestamp_seconds(F.col("slot") * slot_s).alias("at"), F.max("entry").over(earlier).alias("entry"))
    events = questions.unionByName(starts.unionByName(carried), allowMissingColumns=True)
    # Rows of the same time see each other, so an interval holds from its first moment on.
    latest = F.max("entry").over(Window.partitionBy("domain", "slot").orderBy("at"))
    return events.select("host", "domain", "at", latest.alias("entry")).where(F.col("host").isNotNull())


def judge_captures(
    captures: DataFrame,
    entries: DataFrame,
    capture_id: str = "capture_id",
    url: str = "url",
    fetched_at: str = "fetched_at",
    slot_s: int = HOUR_S,
) -> DataFrame:
    """One row per capture: its id, ``host``, ``listed`` and the ``domain``, ``label`` and
    ``valid_from`` of the entry that decided (null when none was active).

    Captures without a host or fetch time match nothing. Each distinct (host, fetch time) is judged
    once, so a host with a third of all captures costs no more than its distinct times.
    """
    seen = captures.select(F.col(capture_id).alias("capture"), host_of(F.col(url)).alias("host"), F.col(fetched_at).alias("at"))
    asked = seen.where(F.col("host").isNotNull() & F.col("at").isNotNull()).select("host", "at").distinct()
    labels = F.split("host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    intervals = materialize(list_intervals(entries), "list-intervals")
    asked = asked.select("host", "at", F.explode(tails).alias("domain")).join(intervals, "domain", "left_semi")
    active = F.col("entry.valid_to").isNull() | (F.col("at") < F.col("entry.valid_to"))
    judged = _latest_intervals(asked, intervals, slot_s).where(F.col("entry").isNotNull() & active).groupBy("host", "at").agg(
        F.max(F.struct(F.length("domain").alias("specific"), "domain", "entry.label", "entry.valid_from")).alias("entry")
    )
    return seen.join(judged, ["host", "at"], "left").select(
        F.col("capture").alias(capture_id),
        "host",
        F.col("entry").isNotNull().alias("listed"),
        F.col("entry.domain").alias("domain"),
        F.col("entry.label").alias("label"),
        F.col("entry.valid_from").alias("valid_from"),
    )
