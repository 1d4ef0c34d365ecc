"""Lenient reading of JSON transaction messages, as Column expressions.

A transaction is a JSON object with fields ``name``, ``amount`` and ``time``,
often pretty-printed over several lines. Values are parsed once into Spark's
VARIANT type, which keeps each field's JSON type, so the coercion rules below
run inside the JVM without a Python round trip:

* amount -- an integer as is; a fraction or numeric text truncated toward
  zero (``-3.5`` gives -3); ``true`` is 1; ``false``, null, other text, arrays
  and objects are 0;
* time -- a string's content; ``'null'`` for JSON null; a number or boolean as
  its text; ``''`` for an array or object.

A field present with JSON null is not missing. Values that are not a JSON
object, or lack ``amount`` or ``time``, are rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rejection reasons, in the order they are checked.
REJECT_REASONS = ("null_key", "null_value", "not_json_object", "missing_amount", "missing_time")

# Session setting that lets objects with a repeated field parse (the last
# value wins), as a lenient JSON tree reader does.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def number_text(value: Column, field: str, parsed: Column) -> Column:
    """The text that a number has in a JSON message, given the text of its parsed value.

    Fields of that name elsewhere in the message are told apart by their number.
    The parsed text is returned if the field's name is written with escapes.
    """
    written = F.regexp_extract_all(value, F.lit(rf'"{field}"\s*:\s*([-+.0-9eE]+)'), F.lit(1))
    same = F.filter(written, lambda text: text.try_cast("double") == parsed.try_cast("double"))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), parsed)


def with_parsed_transaction(df: DataFrame, value: str = "msg_value", key: str = "msg_key") -> DataFrame:
    """Add ``tx_reason``, ``amount``, ``time``, ``time_is_null`` and ``payload_name``.

    ``tx_reason`` is null for an accepted record and otherwise the first
    rejection reason that applies. The other columns are only meaningful for
    accepted records.

    The value is parsed once per row, and each field that several rules read is
    found once, as a column of its own. ``tx_reason`` is produced by a one-row
    ``inline`` generator so that a later filter on it stays above the generator:
    pushed below, the optimizer would repeat the parse inside the filter for every
    condition that reads it. The other columns are derived above it, so rejected
    records and jobs that do not read them do not pay for them.
    """
    # A repeated field keeps its last value, as a lenient JSON tree reader does;
    # without this setting such objects would not parse at all.
    df.sparkSession.conf.set(DUPLICATE_KEYS_CONF, "true")
    # Read as the only element of an array, so text after the object is an error.
    parsed = df.withColumn("_v", F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit("]"))))
    parsed = parsed.select("*", *[F.expr(f"try_variant_get(_v, '$[0].{field}', 'variant')").alias(f"_{field}")
                                  for field in ("amount", "time", "name")])
    v, amount_v, time_v, name_v = (F.col(name) for name in ("_v", "_amount", "_time", "_name"))
    # One valid element whose first non-blank character is '{' is an object.
    is_object = v.isNotNull() & F.expr("try_variant_get(_v, '$[1]', 'variant')").isNull() & F.col(value).rlike(r"\A[ \t\n\r]*\{")
    reason = (F.when(F.col(key).isNull(), F.lit("null_key"))
               .when(F.col(value).isNull(), F.lit("null_value"))
               .when(~is_object, F.lit("not_json_object"))
               .when(amount_v.isNull(), F.lit("missing_amount"))
               .when(time_v.isNull(), F.lit("missing_time")))
    judged = parsed.select(*df.columns, "_amount", "_time", "_name", F.inline(F.array(F.struct(reason.alias("tx_reason")))))

    fields = judged.select("*", *[column for field in ("amount", "time") for column in (
        F.schema_of_variant(f"_{field}").alias(f"_{field}_kind"),
        F.expr(f"try_variant_get(_{field}, '$', 'string')").alias(f"_{field}_string"))])
    amount_kind, amount_text, time_kind, time_text = (
        F.col(name) for name in ("_amount_kind", "_amount_string", "_time_kind", "_time_string"))
    # Numbers with more digits than a decimal holds were rounded to doubles.
    fields = fields.withColumn("_amount_string", F.trim(
        F.when(amount_kind.isin("DOUBLE", "FLOAT"), number_text(F.col(value), "amount", amount_text)).otherwise(amount_text)))
    # Numbers and numeric text are cut at the decimal point, so nothing is
    # rounded; those with an exponent go through a double. Anything else (other
    # text, arrays, objects, null) becomes 0.
    plain = amount_text.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)\z")
    whole = F.when(plain, F.substring_index(amount_text, ".", 1)).when(
        amount_text.rlike(r"\A[+-]?[\d.]+[eE][+-]?\d+\z"), amount_text.try_cast("double").try_cast("bigint").cast("string"))
    amount = F.when(amount_kind == "BOOLEAN", (amount_text == "true").cast("bigint")).otherwise(
        F.coalesce(whole.try_cast("bigint"), F.lit(0).cast("bigint")))
    time = (F.when(F.is_variant_null(time_v), F.lit("null"))
             .when(time_kind.startswith("ARRAY") | time_kind.startswith("OBJECT"), F.lit(""))
             .when(time_kind.isin("STRING", "BOOLEAN"), time_text)
             .otherwise(number_text(F.col(value), "time", time_text)))
    name = F.when(~F.is_variant_null(name_v), F.expr("try_variant_get(_name, '$', 'string')"))
    return fields.select(*df.columns, "tx_reason", amount.alias("amount"), time.alias("time"),
                         F.is_variant_null(time_v).alias("time_is_null"), name.alias("payload_name"))


# ISO-8601 UTC instants with a 'Z' suffix and 0 to 9 fraction digits.
ISO_INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"


def instant_of(text: Column) -> Column:
    """Timestamp of an ISO-8601 ``...Z`` instant; null for any other text.

    Spark timestamps hold microseconds; digits beyond the sixth are dropped
    here and kept by :func:`instant_key`.
    """
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def instant_key(text: Column) -> Column:
    """Exactly ordered instant: ``struct(ts, nanos)`` with the sub-microsecond digits.

    Null when the text is not a readable instant.
    """
    fraction = F.rpad(F.regexp_extract(text, r"\.(\d{1,9})Z\z", 1), 9, "0")
    nanos = F.substring(fraction, 7, 3).cast("int")
    ts = instant_of(text)
    return F.when(ts.isNotNull(), F.struct(ts.alias("ts"), nanos.alias("nanos")))
