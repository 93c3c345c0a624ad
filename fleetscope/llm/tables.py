"""Reading text tables and running vectorised text functions over them."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.session import shared_folder
from fleetscope.sources.tables import table_path

# Texts are handed to Python functions in slices of about this many
# characters, so memory follows the slice and not the number of rows.
SLICE_CHARS = 4_000_000


def load_text_table(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    """Table `name` of the folder `tables`, all columns."""
    return spark.read.parquet(table_path(tables, name))


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, folder: str) -> DataFrame:
    """`df` stored as Parquet in `folder` and read back: later steps neither
    recompute it nor lose it with an executor."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bucket_of(doc_id: Column, n: int) -> Column:
    """crc32 of the id's decimal text modulo `n`; splits rows for training."""
    return F.crc32(doc_id.cast("string")) % n


def block_of(text: Column, key: Column, n: int) -> Column:
    """`n` characters from a place of the text that a hash of `key` picks; a
    shorter text as a whole. For samples that no text's beginning decides."""
    last = F.greatest(F.length(text) - n, F.lit(0)) + 1
    return F.substring(text, (F.pmod(F.xxhash64(key), last) + 1).cast("int"), F.lit(n))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start, size = 0, 0
    for i, n in enumerate(lengths):
        if size and size + n > SLICE_CHARS:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if len(lengths) > start:
        yield batch.slice(start)


def with_text_columns(df: DataFrame, text: str, fields: list[T.StructField],
                      compute: Callable[[list], list[pa.Array]]) -> DataFrame:
    """`df` with one column per field of `fields`, computed from column `text`.

    `compute` takes a list of texts (None for null) and returns one Arrow
    array per field. A column of `df` that has a new column's name is
    replaced; all others pass through unchanged.
    """
    names = [f.name for f in fields]
    kept = [f for f in df.schema.fields if f.name not in names or f.name == text]
    passed = [f.name for f in kept if f.name not in names]
    source = df.select(*[F.col(f"`{f.name}`") for f in kept])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, text):
                new = compute(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in passed] + new, names=passed + names)

    schema = T.StructType([f for f in kept if f.name in passed] + fields)
    return source.mapInArrow(run, schema)
