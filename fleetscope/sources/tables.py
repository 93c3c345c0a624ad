"""Readers that apply a declared schema and refuse files that do not match it.

`read_table` is the fast path used by every job: Spark's Parquet reader with
the declared schema (column pruning and filter pushdown reach the scan).

`read_landed` is the ingest path for files as they land, in Parquet, JSON
lines or CSV. Before returning rows it checks every file against the schema
in a distributed pass and raises `SchemaMismatchError` naming the first file
that does not match, so a bad file is refused as a whole instead of being
cast or padded with nulls.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text conventions of landed JSON-lines and CSV files: ISO-8601 instants with
# six fraction digits and an offset, NaN and infinities spelled out, an empty
# unquoted CSV field for null, a quoted "" for the empty string, and spaces
# around CSV values kept as they are.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TEXT_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT}
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CORRUPT = "_corrupt_record"
# What a quoted empty CSV text is read as, since Spark takes "" for null.
EMPTY_TEXT = "\x00"
CSV_READ_OPTIONS = CSV_OPTIONS | {"emptyValue": EMPTY_TEXT}


class SchemaMismatchError(ValueError):
    """A landed file's columns differ from the declared names and types."""


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def read_landed(spark: SparkSession, path: str, schema: T.StructType,
                fmt: str = "parquet") -> DataFrame:
    """Read landed files of one declared schema, refusing any that differ.

    Every value is returned as stored: no trimming, case change or casting.
    """
    if fmt == "parquet":
        _check_parquet(spark, path, schema)
        return spark.read.schema(schema).parquet(path)
    if fmt == "json":
        _check_text(spark, path, schema, fmt)
        return (spark.read.schema(schema).options(**TEXT_OPTIONS)
                .option("mode", "FAILFAST").json(path))
    if fmt == "csv":
        _check_text(spark, path, schema, fmt)
        landed = (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
                  .option("enforceSchema", "false").option("mode", "FAILFAST").csv(path))
        texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
        return landed.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c))
                                   for c in texts})
    raise ValueError(f"unsupported landed format: {fmt}")


def _arrow_kind(spark_type: T.DataType) -> str:
    """Name of the Parquet/Arrow physical kind a declared type must have."""
    kinds = {T.LongType: "int64", T.IntegerType: "int32", T.DoubleType: "double",
             T.StringType: "string", T.BooleanType: "bool", T.DateType: "date32[day]",
             T.TimestampType: "instant"}
    return kinds.get(type(spark_type), spark_type.simpleString())


def arrow_uri(uri: str) -> str:
    """A Hadoop path as PyArrow names it: s3a:// and s3n:// are its s3://."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def _check_parquet(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Compare every file footer with the schema; footers are read by tasks."""
    files = spark.read.parquet(path).inputFiles()
    if not files:
        return
    expected = [(f.name, _arrow_kind(f.dataType)) for f in schema.fields]

    def mismatches(batches):
        import pandas as pd
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        def kind(t, physical):
            if pa.types.is_timestamp(t):
                # INT96 timestamps and UTC-adjusted INT64 ones are instants.
                return "instant" if t.tz is not None or physical == "INT96" \
                    else "local_timestamp"
            if pa.types.is_large_string(t):
                return "string"
            return str(t)

        for pdf in batches:
            bad = []
            for uri in pdf["path"]:
                fs, rel = pafs.FileSystem.from_uri(arrow_uri(uri))
                meta = pq.read_metadata(rel, filesystem=fs)
                got = meta.schema.to_arrow_schema()
                physical = {meta.schema.column(i).path: meta.schema.column(i).physical_type
                            for i in range(meta.num_columns)}
                found = [(f.name, kind(f.type, physical.get(f.name))) for f in got]
                if found != expected:
                    bad.append((uri, ", ".join(f"{n} {k}" for n, k in found)))
            yield pd.DataFrame(bad, columns=["path", "found"])

    listing = spark.createDataFrame([(f,) for f in files], "path string")
    bad = (listing.repartition(min(len(files), 512))
           .mapInPandas(mismatches, "path string, found string").take(1))
    if bad:
        raise SchemaMismatchError(
            f"file {bad[0]['path']} does not match the declared schema "
            f"{schema.simpleString()}; found {bad[0]['found']}")


def _check_text(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> None:
    """Find a JSON-lines or CSV file with unknown columns or unparsable values."""
    names = [f.name for f in schema.fields]
    probe_schema = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    if fmt == "json":
        keys = (spark.read.text(path)
                .select(F.col("_metadata.file_path").alias("path"),
                        F.explode(F.json_object_keys("value")).alias("key"))
                .filter(~F.col("key").isin(names)))
        bad = keys.select("path", F.concat(F.lit("unknown column "), "key").alias("why")).take(1)
        bad = bad or _mistyped_json(spark.read.text(path), schema)
        if not bad:
            probe = (spark.read.schema(probe_schema).options(**TEXT_OPTIONS)
                     .option("mode", "PERMISSIVE")
                     .option("columnNameOfCorruptRecord", _CORRUPT).json(path))
            bad = _corrupt_files(probe)
    else:
        landed = spark.read.options(**CSV_OPTIONS).csv(path)
        if landed.columns != names:
            raise SchemaMismatchError(
                f"file {landed.inputFiles()[0]} has columns {landed.columns}, declared {names}")
        probe = (spark.read.schema(probe_schema).options(**CSV_READ_OPTIONS)
                 .option("enforceSchema", "false").option("mode", "PERMISSIVE")
                 .option("columnNameOfCorruptRecord", _CORRUPT).csv(path))
        bad = _corrupt_files(probe)
    if bad:
        raise SchemaMismatchError(
            f"file {bad[0]['path']} does not match the declared schema "
            f"{schema.simpleString()}: {bad[0]['why']}")


def _mistyped_json(lines: DataFrame, schema: T.StructType):
    """A file with a value of another JSON type than its column's, or without
    one of the columns in any line. Doubles may be the strings NaN and
    Infinity, as JSON has no number for them."""
    parsed = lines.select(F.col("_metadata.file_path").alias("path"),
                          F.try_parse_json("value").alias("v"))
    wrong, missing = [], []
    for f in schema.fields:
        value = F.try_variant_get("v", f"$.{f.name}", "variant")
        kind = F.schema_of_variant(value)
        if isinstance(f.dataType, T.LongType):
            ok = kind == "BIGINT"
        elif isinstance(f.dataType, T.DoubleType):
            ok = (kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
                  | F.try_variant_get(value, "$", "string").isin("NaN", "Infinity", "-Infinity"))
        else:
            ok = kind == "STRING"
        wrong.append(F.when((kind != "VOID") & ~ok,
                            F.concat(F.lit(f"column {f.name} holds "), kind)))
        missing.append(F.when(F.count(kind) == 0, F.lit(f"no column {f.name}")))
    bad = parsed.select("path", F.coalesce(*wrong).alias("why")).filter("why is not null").take(1)
    return bad or (parsed.groupBy("path").agg(F.coalesce(*missing).alias("why"))
                   .filter("why is not null").take(1))


def _corrupt_files(probe: DataFrame):
    # Every declared column is kept in the output: the parser then converts
    # all of them (pruned columns are not checked), and Spark does not allow
    # the corrupt-record column to be queried alone.
    data = [c for c in probe.columns if c != _CORRUPT]
    return (probe.select(F.col("_metadata.file_path").alias("path"), F.col(_CORRUPT),
                         F.xxhash64(*data).alias("_row_hash"))
            .filter(F.col(_CORRUPT).isNotNull())
            .select("path", F.concat(F.lit("unparsable record "),
                                     F.substring(_CORRUPT, 1, 200)).alias("why"),
                    "_row_hash")
            .take(1))
