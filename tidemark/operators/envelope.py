"""Decoding, routing and flattening of change envelopes.

All of it is row-local (no shuffle): `from_json` parses each message once on
the executors, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import event_instant, in_event_range
from tidemark.schemas import ENVELOPE_FIELDS, ENVELOPE_TYPE, IMAGE_FIELDS, VALID_OPS

_CORRUPT = "_corrupt_text"
_IMAGE_PARSE = T.StructType([T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
                             for f in ENVELOPE_TYPE["after"].dataType.fields])
_MESSAGE_PARSE = T.StructType([T.StructField("op", T.VariantType()), T.StructField("before", _IMAGE_PARSE),
                               T.StructField("after", _IMAGE_PARSE), T.StructField("timestamp_ms", T.LongType())])
_PARSE_TYPE = T.StructType([T.StructField("m", _MESSAGE_PARSE), T.StructField("e", T.IntegerType()),
                            T.StructField(_CORRUPT, T.StringType())])
#: The JSON standard has no single quotes and no NaN.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def enclosed(text: Column) -> Column:
    """JSON text as field `m` of an object that ends with a field `e`.

    The parser stops at the end of the first value, so it would accept text
    that goes on; inside an object such text is a syntax error or hides `e`,
    unless it goes on with further members (see `is_single_value`).
    """
    return F.concat(F.lit('{"m":'), text, F.lit(',"e":1}'))


def is_single_value(text: Column) -> Column:
    """True when `text`, known to parse inside an object (see `enclosed`), holds one JSON value and no more.

    Text such as `{...},"x":1` goes on inside an object but is a syntax error
    inside an array, and text that closes the array early is a syntax error
    inside the object.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def parse_envelope(text: Column) -> Column:
    """Parse JSON text into the envelope inside its enclosing object, keeping the corrupt-text marker.

    Fields that are absent or of the wrong JSON type (a quoted number, say)
    read as NULL; extra fields are ignored.  String fields are read as variants,
    which still know whether the text held a string.
    """
    return F.from_json(enclosed(text), _PARSE_TYPE, STRICT_JSON | {"columnNameOfCorruptRecord": _CORRUPT})


def is_malformed_text(text: Column, parsed: Column) -> Column:
    """True when text is NULL, not valid JSON, or not a JSON object.

    Covers empty text, `null`, numbers, arrays, a leading byte-order mark,
    truncated or otherwise invalid syntax, and anything after the object's
    closing brace.  Surrounding white space is allowed.  The parser also marks
    objects with a mistyped field as corrupt, so the few marked messages are
    looked at a second time (`json_object_keys`).
    """
    return (
        text.isNull()
        | parsed["m"].isNull()
        | parsed["e"].isNull()
        | (parsed[_CORRUPT].isNotNull() & F.json_object_keys(text).isNull())
        | ~is_single_value(text)
    )


def _only_string(value: Column) -> Column:
    """The text of a variant that holds a string; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def typed_envelope(parsed: Column) -> Column:
    """The envelope of a parse as one struct; a value of another JSON type in a string field is NULL."""
    message = parsed["m"]

    def image(name: str) -> Column:
        source = message[name]
        fields = [(_only_string(source[f.name]) if isinstance(f.dataType, T.VariantType) else source[f.name]).alias(f.name)
                  for f in _IMAGE_PARSE.fields]
        return F.when(source.isNotNull(), F.struct(*fields)).alias(name)

    return F.struct(_only_string(message["op"]).alias("op"), image("before"), image("after"),
                    message["timestamp_ms"].alias("timestamp_ms"))


def envelope_fields(typed: Column) -> list[Column]:
    """The four envelope columns of a `typed_envelope` struct."""
    return [typed[f].alias(f) for f in ENVELOPE_FIELDS]


def decode(df: DataFrame, value: str = "value", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add the typed envelope columns `op, before, after, timestamp_ms` and `is_malformed`.

    Malformed messages get NULL envelope fields.  `keep` lists the input
    columns to carry along (all of them when None).
    """
    parsed = "_parsed_envelope"
    carried = [c for c in df.columns if c != parsed] if keep is None else list(keep)
    text = [] if value in carried else [value]
    # The parse is produced by a generator (one row in, one row out) rather
    # than a projection: filters on the decoded fields are then evaluated on
    # its output instead of being pushed below it with the parse copied into
    # every predicate, so each message is parsed once.
    # The checks on the parse go through a second generator for the same
    # reason: routing predicates refer to every field several times.
    single = F.array(F.struct(parse_envelope(F.col(value)).alias(parsed)))
    with_parsed = df.select(*carried, *text, F.inline(single))
    checks = F.array(F.struct(is_malformed_text(F.col(value), F.col(parsed)).alias("is_malformed"),
                              typed_envelope(F.col(parsed)).alias("_typed")))
    checked = with_parsed.select(*carried, F.inline(checks))
    fields = [F.when(~F.col("is_malformed"), c).alias(f)
              for c, f in zip(envelope_fields(F.col("_typed")), ENVELOPE_FIELDS)]
    return checked.select(*carried, *fields, "is_malformed")


def skip_malformed(decoded: DataFrame) -> DataFrame:
    """Drop messages whose text is not a JSON object, without failing the job."""
    return decoded.filter(~F.col("is_malformed")).drop("is_malformed")


def chosen_image(op: Column | None = None) -> Column:
    """The image an op selects: `before` for exactly `d`, otherwise `after`.

    An unknown or NULL op also selects `after`; a NULL image is never replaced
    by the other one.
    """
    op = F.col("op") if op is None else op
    return F.when(op == "d", F.col("before")).otherwise(F.col("after"))


def rejection_reason(malformed: Column | None = None) -> Column:
    """The first reason that rejects a decoded message, or NULL when it is valid.

    Checked in order: malformed, missing_op, unknown_op (case and spaces
    count), missing_ts, ts_out_of_range, missing_key (the chosen image is NULL
    or has a NULL user_id).
    """
    malformed = F.col("is_malformed") if malformed is None else malformed
    op, ts, image = F.col("op"), F.col("timestamp_ms"), chosen_image()
    return (
        F.when(malformed, F.lit("malformed"))
        .when(op.isNull(), F.lit("missing_op"))
        .when(~op.isin(*VALID_OPS), F.lit("unknown_op"))
        .when(ts.isNull(), F.lit("missing_ts"))
        .when(~in_event_range(ts), F.lit("ts_out_of_range"))
        .when(image.isNull() | image["user_id"].isNull(), F.lit("missing_key"))
    )


def route(decoded: DataFrame) -> DataFrame:
    """Add `reason`: the first rejection reason, NULL for a valid event."""
    return decoded.withColumn("reason", rejection_reason())


def valid_only(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("reason").isNull())


def rejected_only(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("reason").isNotNull())


def literal_invalid_filter(decoded: DataFrame) -> DataFrame:
    """Messages with an op other than c, u, d or a missing timestamp.

    SQL three-valued logic applies: a NULL op with a timestamp is not selected.
    Images are not checked.
    """
    cond = ~F.col("op").isin(*VALID_OPS) | F.col("timestamp_ms").isNull()
    return decoded.filter(cond)


def flatten(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One change row per envelope from the image its op selects.

    Adds `user_id, name, email, country_code`, the soft-delete flag
    `is_deleted` (op = 'd'; NULL for a NULL op) and the event time `ts`.
    """
    image = chosen_image()
    return decoded.select(
        *keep,
        *[image[f].alias(f) for f in IMAGE_FIELDS],
        (F.col("op") == "d").alias("is_deleted"),
        event_instant("timestamp_ms").alias("ts"),
    )


def valid_changes(topic: DataFrame, order: str = "msg_offset", extra: tuple[str, ...] = (),
                  dedupe: bool = False) -> DataFrame:
    """Valid events of a change topic as flat rows.

    Columns: `order` (the arrival position), `extra`, `op`, `timestamp_ms`,
    the chosen image's fields and `is_deleted`.  With `dedupe`, redelivered
    copies (same `order` value) count once; the shuffle that removes them then
    carries only the valid, flattened rows.  Keep-latest is idempotent and
    needs no such shuffle.
    """
    decoded = decode(topic, keep=(order, *extra, "value"))
    valid = valid_only(route(decoded))
    image = chosen_image()
    flat = valid.select(
        order,
        *extra,
        "op",
        "timestamp_ms",
        *[image[f].alias(f) for f in IMAGE_FIELDS],
        (F.col("op") == "d").alias("is_deleted"),
    )
    return flat.dropDuplicates([order]) if dedupe else flat


def encode_envelope(explicit_nulls: bool = False) -> Column:
    """The envelope columns as JSON text.

    With `explicit_nulls` every field is written, NULLs as `null`, so parsing
    the text gives the same envelope back.  Otherwise NULL fields are left out.
    """
    options = {"ignoreNullFields": "false"} if explicit_nulls else {}
    return F.to_json(F.struct(*[F.col(f) for f in ENVELOPE_FIELDS]), options)
