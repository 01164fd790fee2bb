"""Resolution of "not modified" captures in web archives.

When a server answers a crawler's conditional request with "304 Not Modified", the archive holds a revisit
record without a body. It stands for the latest earlier full response of the same canonical URL, if their
validators agree: the entity tags (weakly compared), or else the modification dates. The resolved capture
has the full response's body and headers, updated by the headers that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.frames import same

#: Headers that describe the stored body or a single connection, which a 304 answer does not change.
FIXED_HEADERS = (
    "connection content-encoding content-length content-location content-md5 content-range content-type keep-alive "
    "proxy-authenticate proxy-authorization proxy-connection te trailer transfer-encoding upgrade"
).split()


def canonical_url(url: Column) -> Column:
    """The URL without scheme, user, "www.", default port and fragment; host in lower case, query fields in order."""
    pattern = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
    host, path, query = (F.regexp_extract(F.trim(url), pattern, k) for k in (1, 2, 3))
    host = F.regexp_replace(F.regexp_replace(F.lower(host), r"^www\d*\.", ""), r":(80|443)?$", "")
    fields = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), fields)))


def lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ in case only, the last one counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(F.trim(e["key"])).alias("key"), e["value"].alias("value")))

    def last_of_name(found: Column) -> Column:
        return F.filter(found, lambda e, k: ~F.exists(F.slice(found, k + 2, F.size(found)), lambda later: later["key"] == e["key"]))

    return F.coalesce(F.map_from_entries(F.transform(F.array(entries), last_of_name)[0]), F.create_map().cast("map<string,string>"))


def validators_agree(stored: Column, answer: Column) -> Column:
    """Whether the answer can be about the stored response. Without a validator on both sides there is no objection."""

    def tag(headers: Column) -> Column:
        return F.regexp_replace(F.trim(F.element_at(headers, "etag")), "^W/", "")

    tags = tag(stored) == tag(answer)
    return F.coalesce(tags, F.element_at(stored, "last-modified") == F.element_at(answer, "last-modified"), F.lit(True))


def merged_headers(stored: Column, answer: Column) -> Column:
    """The stored headers, with those of the answer that it may change."""
    changes = F.map_filter(answer, lambda name, _: ~name.isin(FIXED_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(changes, name)), changes)


def latest_responses(records: DataFrame) -> DataFrame:
    """revisit_id, headers, response: the latest full response before each revisit (record_id, headers), or null.

    Captures of one URL are searched hour by hour, and the last response of each hour is carried on to later
    hours, so even a URL with a large part of all captures is never gathered in one task.
    """
    keyed = records.select(
        "record_id",
        "captured_at",
        F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("page"),
        F.date_trunc("hour", F.col("captured_at")).alias("hour"),
        lower_names(F.col("headers")).alias("headers"),
        (F.col("status") == 304).alias("revisit"),
        F.when(F.col("status") == 200, F.struct("captured_at", "record_id")).alias("place"),
    )
    order = Window.partitionBy("page", "hour").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    revisits = keyed.select("*", F.last("place", ignorenulls=True).over(order).alias("near")).where("revisit")
    hours = keyed.groupBy(F.col("page").alias("_page"), F.col("hour").alias("_hour")).agg(F.max("place").alias("place"))
    before = Window.partitionBy("_page").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_page", "_hour", F.last("place", ignorenulls=True).over(before).alias("far"))
    found = revisits.join(hours, (F.col("page") == F.col("_page")) & same(F.col("hour"), F.col("_hour")), "left")
    return found.select(F.col("record_id").alias("revisit_id"), "page", "captured_at", "headers", F.coalesce("near", "far")["record_id"].alias("response_id"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, page, captured_at, state, response_id, headers, body.

    records: record_id, url, captured_at, status (200: full response, 304: revisit; others are left out),
    headers (map of name to value) and body. state is `resolved`, `no response` if no earlier full response
    exists, or `changed` if the validators disagree; only resolved rows have a body and merged headers, others
    keep their own. Captures at the same time count in the order of record_id. A null url is a page of its own;
    a revisit without a time has no earlier response.
    """
    found = latest_responses(records)
    stored = records.where("status = 200").select(F.col("record_id").alias("_id"), lower_names(F.col("headers")).alias("stored"), "body")
    joined = found.join(stored, F.col("response_id") == F.col("_id"), "left")
    agreed = validators_agree(F.col("stored"), F.col("headers"))
    state = F.when(F.col("_id").isNull(), "no response").when(agreed, "resolved").otherwise("changed")
    resolved = F.col("state") == "resolved"
    return joined.withColumn("state", state).select(
        F.col("revisit_id").alias("record_id"),
        "page",
        "captured_at",
        "state",
        "response_id",
        F.when(resolved, merged_headers(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"),
    )
