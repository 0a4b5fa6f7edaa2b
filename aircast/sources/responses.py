"""Validate landed JSON responses and explode valid ones into hourly rows.

A response body is parsed once with ``from_json`` against the feed's schema.
Partial results keep well-typed fields when another field is malformed, and
a corrupt-record column flags any parse problem; only then is the body parsed
again to tell "not a JSON object" from "no usable ``hourly``".  The first failing check names the reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.functions.timefmt import feed_time_ok, try_ntz
from aircast.schema import Feed

# Reject reasons, in the order they are checked.
REASONS = ["http_status", "malformed_json", "no_hourly", "missing_array",
           "length_mismatch", "bad_time"]

_CORRUPT = "_corrupt_record"

# Live responses whose hours one task sorts at a time, on average.
RESPONSES_PER_TASK = 500


def payload_schema(feed: Feed) -> T.StructType:
    """Schema of a response body: location echo fields plus the hourly arrays."""
    hourly = T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in feed.variables]
    )
    return T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.LongType()),
        T.StructField("hourly", hourly),
        T.StructField(_CORRUPT, T.StringType()),
    ])


def _reject_reason(feed: Feed, j: Column, body: Column) -> Column:
    arrays = [j["hourly"]["time"]] + [j["hourly"][v] for v in feed.variables]
    n = F.size(j["hourly"]["time"])
    # As the only element of an array, a body with text behind its object is no longer JSON.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    strict = F.json_object_keys(body).isNotNull() & F.try_parse_json(body).isNotNull()
    malformed = j.isNull() | ~alone | (j[_CORRUPT].isNotNull() & ~strict)
    checks = []
    if feed.has_status:
        checks.append((F.col("http_status").isNull() | (F.col("http_status") != 200), "http_status"))
    checks += [
        (malformed, "malformed_json"),
        (j["hourly"].isNull(), "no_hourly"),
        (F.greatest(*[a.isNull() for a in arrays]), "missing_array"),
        (F.greatest(*[F.size(a) != n for a in arrays[1:]]), "length_mismatch"),
        (F.exists(j["hourly"]["time"], lambda t: ~feed_time_ok(t)), "bad_time"),
    ]
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def parse_responses(raw: DataFrame, feed: Feed) -> DataFrame:
    """Every landed row with its reject reason (NULL when valid) and parsed payload.

    Output: the raw columns except ``body``, then ``reason``, ``latitude``,
    ``longitude``, ``utc_offset_seconds``, the ``time`` text array and one
    double array per canonical measure.
    """
    keep = [c for c in raw.columns if c != "body"]
    j = F.from_json("body", payload_schema(feed), {
        "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The parsed payload is the output of a one-row generator, so a filter on
    # the reason cannot be pushed below it by inlining ``from_json`` into each
    # of the checks: every body is parsed exactly once.
    parsed = raw.select(*keep, F.col("body"), F.inline(F.array(F.struct(j.alias("_j")))))
    h = F.col("_j.hourly")
    return parsed.select(
        *keep,
        _reject_reason(feed, F.col("_j"), F.col("body")).alias("reason"),
        F.col("_j.latitude").alias("latitude"),
        F.col("_j.longitude").alias("longitude"),
        F.col("_j.utc_offset_seconds").alias("utc_offset_seconds"),
        h["time"].alias("time"),
        *[h[v].alias(m) for v, m in feed.variables.items()],
    )


def valid_responses(raw: DataFrame, feed: Feed, dedupe: bool = True) -> DataFrame:
    """Parsed valid responses; copies landed under one response_id count once."""
    good = parse_responses(raw, feed).where(F.col("reason").isNull())
    return good.dropDuplicates(["response_id"]) if dedupe else good


def explode_hours(valid: DataFrame, feed: Feed) -> DataFrame:
    """One row per response and array position, with a zone-less local time."""
    stamp = feed.stamp
    extra = ["past_days", "forecast_days"] if not feed.has_status else []
    zipped = F.arrays_zip(F.col("time"), *[F.col(m) for m in feed.measures])
    rows = valid.select("response_id", "location_id", stamp, *extra,
                        F.posexplode(zipped).alias("pos", "_h"))
    return rows.select(
        "response_id", "location_id", stamp, *extra,
        F.col("pos").cast("int").alias("pos"),
        try_ntz(F.col("_h.time")).alias("time"),
        *[F.col(f"_h.{m}").alias(m) for m in feed.measures],
    )


def hourly_rows(raw: DataFrame, feed: Feed, dedupe: bool = True) -> DataFrame:
    """Hourly rows of the valid responses of a history feed."""
    return explode_hours(valid_responses(raw, feed, dedupe), feed)


def live_rows(raw: DataFrame, feed: Feed, dedupe: bool = True) -> DataFrame:
    """Hourly rows of valid live responses inside each request's window.

    The window runs from local midnight ``past_days`` before the request date
    up to, but excluding, midnight ``forecast_days`` after it.

    The rows come partitioned by response, in as many parts as there are
    responses for: an hour takes far more room as a row than in the arrays that
    are shuffled, so parts chosen by their shuffled size would be too large.
    """
    valid = valid_responses(raw, feed, dedupe=False).repartition(1 + raw.count() // RESPONSES_PER_TASK, "response_id")
    rows = explode_hours(valid.dropDuplicates(["response_id"]) if dedupe else valid, feed)
    day = F.to_date(F.col(feed.stamp))
    start = F.date_sub(day, F.col("past_days")).cast("timestamp_ntz")
    end = F.date_add(day, F.col("forecast_days")).cast("timestamp_ntz")
    return (rows.where((F.col("time") >= start) & (F.col("time") < end))
            .drop("past_days", "forecast_days"))


def rejected_responses(raw: DataFrame, feed: Feed) -> DataFrame:
    """One row per rejected response id: feed, response_id, location_id, reason, landed.

    Also carries the request or landing time and, for history feeds, the
    window start, for reporting.  Reasons are computed where the rows were
    read, so only small columns cross the shuffle.
    """
    return rejects(parse_responses(raw, feed), feed)


def rejects(parsed: DataFrame, feed: Feed) -> DataFrame:
    """The rejected responses among those that ``parse_responses`` gave."""
    reasons = F.array(*[F.lit(r) for r in REASONS])
    rank = F.array_position(reasons, F.col("reason"))
    carried = [feed.stamp] + (["start_date"] if feed.has_status else [])
    bad = (parsed
           .where(F.col("reason").isNotNull())
           .groupBy("response_id")
           .agg(F.count(F.lit(1)).alias("landed"),
                F.min("location_id").alias("location_id"),
                F.min(rank).alias("_rank"),
                *[F.min(c).alias(c) for c in carried]))
    return bad.select(
        F.lit(feed.name).alias("feed"), "response_id", "location_id",
        F.element_at(reasons, F.col("_rank").cast("int")).alias("reason"),
        "landed", *carried,
    )
