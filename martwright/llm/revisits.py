"""Resolve not-modified WARC revisit records to the content of their original responses.

When a server responds with "304 Not Modified", a crawler stores a revisit record without a body. It is
resolved the way an HTTP cache freshens a stored response (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from martwright.llm.columns import evaluate_once, alias_columns, pack, unpack
from martwright.operators.ordering import with_partitioned_running_totals
from martwright.operators.skew import join_lookup
from martwright.sources.scratch import materialize, working_tables

RESOLVED = "resolved"
MISSING_URL_OR_DATE = "no address or date"
NO_EARLIER_RESPONSE = "no earlier response"
VALIDATORS_DIFFER = "validators differ"

# Query parameters that track the traffic source and do not affect the page content.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Hop-by-hop headers and headers that describe the stored body. A 304 must not update either kind.
_CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
_BODY_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return the not-modified revisits among the ``warc`` records, resolved to their original content.

    The original is the latest strictly earlier full response (status 200, not truncated) with the same
    ``canonical_url``; ties are broken by the greatest ``record_id``. If the validators match, the revisit
    gets status 200, the original's payload, and the original's headers updated with the revisit's
    allowed headers. Otherwise it is left unchanged. Adds the columns ``canonical_url`` and
    ``resolution``, plus ``original_id`` and ``original_date``, which are set whenever an original exists.

    Records without a parsable URL or date never match. Duplicate revisits each produce a row, while
    responses are deduplicated. ``records_df`` is scanned several times, so pass a materialized table.
    """
    asof_keys = {
        "url": canonical_url(col("target_uri")),
        "time": _parse_warc_date(col("warc_date")),
    }
    record_type = lower("warc_type")
    is_full_response = (
        (record_type == "response") & (col("status") == 200) & col("truncated").isNull()
    )
    is_not_modified = col("profile").endswith("/server-not-modified") | (
        col("status") == 304
    )
    revisits_df = pack(
        records_df.filter((record_type == "revisit") & is_not_modified), **asof_keys
    )
    responses_df = records_df.filter(
        is_full_response & col("payload").isNotNull()
    ).select(
        *alias_columns(
            **asof_keys, key=xxhash64("record_id", "target_uri", "warc_date", "headers")
        ),
        struct("record_id", "warc_date", "headers", "payload").alias("original"),
    )

    # Exclude payloads from the as-of join so that they are shuffled only once, in the join that follows.
    linked_df = _join_latest_prior_response(
        revisits_df, responses_df.select("url", "time", "key", "original.record_id")
    )
    originals_df = responses_df.groupBy("url", "key").agg(
        F.max("original").alias("original")
    )
    joined_df = join_lookup(linked_df, originals_df, ["url", "key"]).withColumn(
        "resolution", _resolution_status()
    )

    def replace_if_resolved(name: str, value: Column) -> Column:
        return when(col("resolution") == RESOLVED, value).otherwise(col("row")[name])

    return unpack(
        joined_df,
        status=replace_if_resolved("status", lit(200)),
        headers=replace_if_resolved(
            "headers", merge_headers(col("original.headers"), col("row.headers"))
        ),
        payload=replace_if_resolved("payload", col("original.payload")),
        canonical_url=col("url"),
        resolution=col("resolution"),
        original_id=col("original.record_id"),
        original_date=col("original.warc_date"),
    )


def canonical_url(uri: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it is not an absolute URL.

    The scheme and host are lowercased, and an empty path becomes ``/``. Angle brackets, the default
    port, the fragment and tracking parameters are dropped, and the remaining parameters are sorted.
    """

    def extract_group(index: int) -> Column:
        return regexp_extract(
            uri, r"^\s*<?([A-Za-z][\w+.-]*://[^/?#>\s]+)([^?#>]*)\??([^#>]*)", index
        )

    origin = regexp_replace(
        lower(extract_group(1)), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    path = coalesce(nullif(rtrim(extract_group(2)), lit("")), lit("/"))
    params = F.filter(
        split(rtrim(extract_group(3)), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = regexp_replace(array_join(sort_array(params), "&"), "^(?=.)", "?")
    return concat(nullif(origin, lit("")), path, query)


def header(headers: Column, name: str) -> Column:
    """Return the first value of a header, or null if it is absent. ``name`` must be lowercase."""
    return get(F.filter(headers, lambda entry: lower(entry["name"]) == name), 0)[
        "value"
    ]


def validators_agree(stored_headers: Column, revisit_headers: Column) -> Column:
    """Check whether the validators of a 304 response match those of a stored response.

    ETags take precedence if both have one: a strong ETag in the 304 must equal the stored one, and a weak
    one only has to match apart from the ``W/`` prefix. Otherwise the Last-Modified dates are compared. If
    neither can be compared, the responses match only if the 304 has no validator.
    """

    def compare(values: Column) -> Column:
        stored_etag, revisit_etag, stored_date, revisit_date = (
            values[i] for i in range(4)
        )
        etags_match = (revisit_etag == stored_etag) | (
            revisit_etag == concat(lit("W/"), stored_etag)
        )
        return coalesce(
            etags_match,
            revisit_date == stored_date,
            revisit_etag.isNull() & revisit_date.isNull(),
        )

    validators = (
        header(headers, name)
        for name in ("etag", "last-modified")
        for headers in (stored_headers, revisit_headers)
    )
    return evaluate_once(array(*validators), compare)


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert all allowed headers of a 304 response into the stored headers, matching names case-insensitively."""
    stored_headers, revisit_headers = coalesce(stored_headers, array()), coalesce(
        revisit_headers, array()
    )
    connection_values = F.filter(
        revisit_headers, lambda entry: lower(entry["name"]) == "connection"
    )["value"]
    connection_options = split(lower(array_join(connection_values, ",")), r"\s*,\s*")
    excluded_names = concat(
        lit([*_CONNECTION_HEADERS, *_BODY_HEADERS]), connection_options
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        return F.filter(
            headers, lambda entry: ~array_contains(names, lower(entry["name"]))
        )

    def upsert_headers(updates: Column) -> Column:
        return concat(
            drop_headers(
                stored_headers, transform(updates, lambda entry: lower(entry["name"]))
            ),
            updates,
        )

    return evaluate_once(
        evaluate_once(
            excluded_names, lambda names: drop_headers(revisit_headers, names)
        ),
        upsert_headers,
    )


def _parse_warc_date(warc_date: Column) -> Column:
    """Parse an ISO 8601 timestamp, which must include a time zone, into microseconds since the Unix epoch."""
    return when(
        warc_date.rlike(r"T.*(Z|[+-]\d\d:\d\d)$"),
        unix_micros(warc_date.try_cast("timestamp")),
    )


def _join_latest_prior_response(
    revisits_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """As-of join each revisit to the ``key`` of the latest response for its ``url`` before its ``time``.

    Both inputs are unioned and given a running count of responses in time order, so a revisit has the same
    count as its response. The count is computed over sorted slices, so a skewed URL can span many tasks.
    """
    events_df = revisits_df.unionByName(
        responses_df.dropna(subset=["url", "time"]), allowMissingColumns=True
    )
    is_response = col("key").isNotNull()
    order_by = ["time", is_response, "record_id", "key"]
    with working_tables(revisits_df.sparkSession) as store:
        counted_df = store(
            with_partitioned_running_totals(
                store(events_df),
                ["url"],
                order_by,
                {"nth": is_response.cast("int")},
                store,
            )
        )
        numbered_responses_df = counted_df.filter(is_response).select(
            "url", "nth", "key"
        )
        numbered_revisits_df = counted_df.filter(~is_response).select(
            "row", "url", "time", "nth"
        )
        return materialize(
            join_lookup(numbered_revisits_df, numbered_responses_df, ["url", "nth"])
        )


def _resolution_status() -> Column:
    return (
        when(col("url").isNull() | col("time").isNull(), MISSING_URL_OR_DATE)
        .when(col("key").isNull(), NO_EARLIER_RESPONSE)
        .when(validators_agree(col("original.headers"), col("row.headers")), RESOLVED)
        .otherwise(VALIDATORS_DIFFER)
    )
