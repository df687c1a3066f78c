"""Block lists applied to web captures as they stood when each page was fetched.

A list changes over time: each entry is a key (a domain, or a domain with the
first part of a path), a date and an action.  Successive changes of a key become
validity intervals, and an as-of join gives every capture the entries
that were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import materialize


def validity_intervals(changes: DataFrame, key_col: str = "entry", time_col: str = "changed_at", action_col: str = "action", category_col: str = "category") -> DataFrame:
    """``(entry, category, valid_from, valid_to)`` from dated changes.

    ``action`` is ``add`` or ``remove``.  An entry holds from an ``add`` (inclusive) to
    the key's next change (exclusive); ``valid_to`` is NULL while it is active.  Of
    changes at the same time a ``remove`` wins, then the greatest category.
    Keys are compared in lower case, without a leading ``*.`` or a trailing ``/``.  Rows with a
    NULL key, time or action are ignored."""
    key = F.regexp_replace(F.lower(F.trim(F.col(key_col))), r"^\*\.|/+$", "")
    rows = changes.select(key.alias("entry"), F.col(time_col).alias("valid_from"), F.col(action_col).alias("action"), F.col(category_col).cast("string").alias("category"))
    rows = rows.where("entry <> '' and valid_from is not null and action in ('add', 'remove')")
    last = rows.groupBy("entry", "valid_from").agg(F.max(F.struct("action", "category")).alias("last")).select("entry", "valid_from", "last.*")
    held = last.selectExpr("*", "lead(valid_from) over (partition by entry order by valid_from) as valid_to")
    return held.where("action = 'add'").select("entry", "category", "valid_from", "valid_to")


def url_keys(url: Column) -> Column:
    """Keys under which a URL may be listed, the most specific first: its host with
    each beginning of its path, then the host's parent domains; empty for text that is no URL."""
    clean = F.lower(F.trim(url))
    pattern = r"^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)"
    host = F.regexp_replace(F.regexp_extract(clean, pattern, 1), r"\.+$", "")
    steps = F.filter(F.split(F.regexp_extract(clean, pattern, 2), "/"), lambda s: s != "")
    labels = F.split(host, r"\.")
    paths = F.transform(F.sequence(F.size(steps), F.lit(0), F.lit(-1)), lambda n: F.concat_ws("/", F.array(host), F.slice(steps, 1, n)))
    parents = F.transform(F.sequence(F.lit(2), F.greatest(F.size(labels), F.lit(2))), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    return F.when(F.coalesce(host, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.filter(F.concat(paths, parents), lambda k: k != ""))


def filter_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Evaluate every capture against the list entries active when it was fetched.

    Returns ``(id, url, fetched_at, blocked, entry, category, valid_from)``, one row
    per capture.  Of several active entries the most specific is named.  A
    capture with a NULL or malformed URL or a NULL time matches nothing.  An
    empty list blocks nothing.

    Captures are reduced to distinct URLs and times before the join, and the
    join is on the key: a host with very many captures is split by
    adaptive execution, as the intervals are read from a stored table."""
    intervals = materialize(validity_intervals(changes), "list-intervals")
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at"))
    visits = rows.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    visits = materialize(visits, "distinct-captures")
    keys = visits.select("*", F.posexplode(url_keys(F.col("url"))).alias("place", "entry"))
    active = keys.join(intervals, "entry").where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    best = active.groupBy("url", "fetched_at").agg(F.min(F.struct("place", "entry", "category", "valid_from")).alias("hit"))
    best = materialize(best, "blocked-captures")
    out = rows.join(best, ["url", "fetched_at"], "left")
    return out.select("id", "url", "fetched_at", F.col("hit").isNotNull().alias("blocked"), "hit.entry", "hit.category", "hit.valid_from")
