"""Typed fields of the JSON payload a device attaches to each reading.

The payload is parsed into a VARIANT, which keeps the JSON type of every
value, so a field is only taken when its JSON type is the expected one: a
quoted "-67" is a string, not an integer, and "NaN" is not a number. Invalid
or truncated text, or text after the value, parses to null, which nulls every
field; a top-level value that is not an object has no fields. Everything runs
in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field name -> (Spark type, JSON types accepted for it).
PAYLOAD_FIELDS = {
    "seq": ("bigint", "integer"),
    "fw": ("string", "string"),
    "bat": ("double", "number"),
    "rssi": ("int", "integer"),
}


def strict_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add `out`, the JSON text in column `text` as a VARIANT, null if invalid.

    `try_parse_json` ignores whatever follows the first value, so a message
    run into another one would pass as valid. The text is parsed as the first
    element of an array that must still have its end mark in second place.
    """
    marked = df.withColumn(out, F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"~end"]'))))
    whole = F.try_variant_get(out, "$[1]", "string") == "~end"
    return marked.withColumn(out, F.when(whole, F.try_variant_get(out, "$[0]", "variant")))


def payload_fields(parsed: Column) -> list[Column]:
    """Columns seq, fw, bat, rssi of a payload already parsed to a VARIANT."""
    v = parsed
    out = []
    for key, (spark_type, kind) in PAYLOAD_FIELDS.items():
        field = F.try_variant_get(v, f"$.{key}", "variant")
        json_type = F.schema_of_variant(field)
        if kind == "integer":
            ok = json_type == F.lit("BIGINT")
        elif kind == "number":
            ok = (json_type == F.lit("BIGINT")) | (json_type == F.lit("DOUBLE")) \
                | json_type.startswith("DECIMAL")
        else:
            ok = json_type == F.lit("STRING")
        typed = F.try_variant_get(field, "$", spark_type)
        out.append(F.when(ok, typed).alias(key))
    return out


def with_payload_fields(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add seq, fw, bat and rssi parsed from the JSON text in `payload`.

    The text is parsed once per row into a helper VARIANT column that is
    dropped again, so the four fields share one parse.
    """
    parsed = strict_json(df, payload, "_payload_v")
    return parsed.select("*", *payload_fields(F.col("_payload_v"))).drop("_payload_v")
