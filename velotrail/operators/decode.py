"""Decode topic records into validated trips, or into rejects with a reason.

A record yields a trip when its value is valid JSON whose top level is an
object holding an object ``payload``; the trip's start time, origin and
destination must not be blank, and the start time must be a real calendar
time from 1970 on.  Other envelope fields are ignored.

The value is parsed once into a VARIANT (``try_parse_json``), which is strict
JSON: single quotes, truncation, NaN and leading zeros are rejected, and it
tells an invalid text from valid JSON that is not an object.  Text behind the
value's end is ignored, and of a repeated field the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrail.functions import (
    START_TIME_PATTERN, decimal_literal_value, is_blank, is_decimal_literal, start_day,
    start_time_value, text_or_empty,
)
from velotrail.sources.topics import RECORD_KEY

# Outcomes of a record that yields no trip, in the order they are tested.
REJECT_REASONS = ("invalid_json", "missing_payload", "blank_field", "bad_start_time")

TRIP_COLUMNS = [
    "kafka_partition", "kafka_offset", "arrival_ts", "start_time", "tripduration",
    "from_station_name", "to_station_name", "event_time", "day",
]

_PAYLOAD_TYPE = ("struct<start_time:string,tripduration:string,"
                 "from_station_name:string,to_station_name:string>")


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append ``expr`` as column ``name``, evaluated exactly once per row.

    The value goes through a one-element generator.  Catalyst never pushes a
    predicate on a generator's output below the generator, so a later filter
    on a derived column cannot copy the expensive expression (a JSON parse, a
    regex) into the scan's filter and evaluate it again.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _parsed(records: DataFrame) -> DataFrame:
    # Otherwise a repeated field makes the whole value invalid.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return computed_once(records, "_v", F.expr("try_parse_json(value)"))


def payload_fields(v: Column, more: tuple[str, ...] = ()) -> Column:
    """The four trip fields of an object payload, and ``more``, or null when there is none.

    A string field keeps its text, a number becomes its JSON text and a
    missing or JSON-null field is null.
    """
    return F.try_variant_get(v, "$.payload", _PAYLOAD_TYPE[:-1] + "".join(f",{name}:string" for name in more) + ">")


# A number outside quotes, and all that stands before it.
_BARE_NUMBER = r'(?s)\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def as_written(text: Column, path: str) -> Column:
    """``text``, or the field's own characters if it is a JSON number.

    A VARIANT keeps a number's value but not how it was written: 12.50 reads back as
    12.5, and a very long id loses digits.  So the few values that have a number
    in this field are parsed again with all numbers in quotes.
    """
    may_be_number = F.substring(text, 1, 1).between("-", "9") | (text == "Infinity")
    type_name = F.schema_of_variant(F.try_variant_get(F.col("_v"), path, "variant"))
    is_number = type_name.isin("BIGINT", "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")
    quoted = F.regexp_replace("value", _BARE_NUMBER, '$1"$2"')
    return F.when(may_be_number & is_number, F.try_variant_get(F.try_parse_json(quoted), path, "string")).otherwise(text)


def with_trip_fields(df: DataFrame, start_time: Column, tripduration: Column, origin: Column,
                     destination: Column) -> DataFrame:
    """Add the trip columns from raw payload text, with ``blank_fields`` and duration flags.

    Each regex test and cast runs once per row: the steps are separated by
    one-element generators, so neither common sub-expressions nor pushed-down
    filters evaluate them twice.
    """
    texts = computed_once(df, "_t", F.struct(
        text_or_empty(start_time).alias("st"), text_or_empty(origin).alias("fr"),
        text_or_empty(destination).alias("to"), tripduration.alias("dur")))
    checks = computed_once(texts, "_c", F.struct(
        is_blank(F.col("_t.st")).alias("st_blank"), is_blank(F.col("_t.fr")).alias("fr_blank"),
        is_blank(F.col("_t.to")).alias("to_blank"),
        F.col("_t.st").rlike(START_TIME_PATTERN).alias("st_shape"),
        F.coalesce(is_decimal_literal(F.col("_t.dur")), F.lit(False)).alias("dur_literal"),
        F.coalesce(is_decimal_literal(F.regexp_replace(F.col("_t.dur"), ",", "")), F.lit(False))
        .alias("dur_literal_without_commas")))
    typed = computed_once(checks, "_v2", F.struct(
        F.when(F.col("_c.st_shape"), start_time_value(F.col("_t.st"))).alias("ts"),
        F.when(F.col("_c.dur_literal"), decimal_literal_value(F.col("_t.dur"))).alias("dur")))
    blanks = F.array_compact(F.array(
        F.when(F.col("_c.st_blank"), F.lit("start_time")),
        F.when(F.col("_c.fr_blank"), F.lit("from_station_name")),
        F.when(F.col("_c.to_blank"), F.lit("to_station_name"))))
    return typed.select(
        *[c for c in df.columns],
        F.col("_t.st").alias("start_time"),
        F.coalesce(F.col("_v2.dur"), F.lit(0.0)).alias("tripduration"),
        F.col("_t.fr").alias("from_station_name"),
        F.col("_t.to").alias("to_station_name"),
        F.when(F.unix_micros(F.col("_v2.ts")) >= 0, F.col("_v2.ts")).alias("event_time"),
        start_day(F.col("_t.st")).alias("day"),
        blanks.alias("blank_fields"),
        (~F.col("_c.dur_literal")).alias("duration_unparsed"),
        (~F.col("_c.dur_literal") & F.col("_c.dur_literal_without_commas")).alias("duration_grouped"),
    )


def classify_records(records: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Decode every record; ``reason`` is null for a trip.

    Input needs ``kafka_partition, kafka_offset, arrival_ts, value``.  Output
    has those keys, ``reason``, the trip columns (meaningful when reason is
    null), ``blank_fields``, the duration flags, and ``value`` kept only for
    rejected records so that shuffles downstream stay compact.  ``more`` names
    further payload fields to keep as text.
    """
    p = computed_once(_parsed(records), "_p", payload_fields(F.col("_v"), more))
    flagged = p.select(*RECORD_KEY, "arrival_ts", "value", "_p",
                       *(as_written(F.col("_p").getField(name), f"$.payload.{name}").alias(column)
                         for name, column in (*zip(more, more), ("from_station_name", "_from"), ("to_station_name", "_to"))),
                       F.col("_v").isNull().alias("_bad_json"), F.col("_p").isNull().alias("_no_payload"))
    fields = with_trip_fields(flagged, F.col("_p.start_time"), F.col("_p.tripduration"), F.col("_from"), F.col("_to")).drop("_p", "_from", "_to")
    reason = (F.when(F.col("_bad_json"), F.lit("invalid_json"))
              .when(F.col("_no_payload"), F.lit("missing_payload"))
              .when(F.size("blank_fields") > 0, F.lit("blank_field"))
              .when(F.col("event_time").isNull(), F.lit("bad_start_time")))
    out = fields.withColumn("reason", reason)
    return out.select(
        *RECORD_KEY, "arrival_ts", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "start_time", "tripduration", "from_station_name", "to_station_name",
        "event_time", "day", "blank_fields", "duration_unparsed", "duration_grouped", *more,
    )


def decoded_topic(messages: DataFrame, topic: str = "Topic1") -> DataFrame:
    """Classified distinct records of one topic of an exported or live log.

    Decoding runs before the de-duplication on the log position: copies are
    equal in every column, so their outcomes are too, and the shuffle then
    moves the compact trip columns instead of the raw JSON text.  A whole-row
    ``distinct`` is a hash aggregate with map-side combining (a keyed
    ``dropDuplicates`` would need a sort-based ``first`` over strings), and
    it gives every consumer the same exchange to reuse.
    """
    own = messages.filter(F.col("topic") == F.lit(topic))
    return classify_records(own).distinct()


DURATION_FLAGS = ("duration_unparsed", "duration_grouped")


def trips_of(decoded: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Validated trips: one row per distinct record that decodes to a trip.

    ``extra`` names further decoded columns to keep (e.g. the duration flags).
    """
    return decoded.filter(F.col("reason").isNull()).select(*TRIP_COLUMNS, *extra)


def rejects_of(decoded: DataFrame) -> DataFrame:
    """Records that yield no trip, each with the first reason that applies."""
    return (decoded.filter(F.col("reason").isNotNull())
            .select(*RECORD_KEY, "arrival_ts", "value", "reason"))


def malformed_of(decoded: DataFrame) -> DataFrame:
    """Records that are not a JSON object with an object payload."""
    return (decoded.filter(F.col("reason").isin("invalid_json", "missing_payload"))
            .select(*RECORD_KEY, "value"))


def blank_fields_of(decoded: DataFrame) -> DataFrame:
    """Well-formed events dropped for blank start time, origin or destination."""
    return (decoded.filter(F.col("reason") == F.lit("blank_field"))
            .select(*RECORD_KEY, "blank_fields"))


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Typed envelopes of the records whose value is a JSON object.

    ``event_id`` is kept only when it is a JSON integer; a string id, a
    missing id or unknown fields never drop the row.  Payload fields are the
    raw text (numbers as JSON text), null when missing, JSON null, or when the
    payload is not an object.  Nothing is trimmed or validated.
    """
    p = _parsed(records)
    is_object = F.try_variant_get(F.col("_v"), "$", "map<string,variant>").isNotNull()
    ev = F.try_variant_get(F.col("_v"), "$.event_id", "variant")
    ev_is_int = F.schema_of_variant(ev) == F.lit("BIGINT")
    names = ("start_time", "from_station_name", "to_station_name", "tripduration")
    return (computed_once(p.filter(is_object), "_p", payload_fields(F.col("_v")))
            .select(
                *RECORD_KEY,
                F.when(ev_is_int, F.try_variant_get(ev, "$", "bigint")).alias("event_id"),
                as_written(F.try_variant_get(F.col("_v"), "$.timestamp", "string"), "$.timestamp").alias("timestamp"),
                F.col("_p").isNotNull().alias("payload_present"),
                *(as_written(F.col("_p").getField(name), f"$.payload.{name}").alias(name) for name in names),
            ))
