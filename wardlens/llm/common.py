"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.session import work_dir

SLICE_ROWS = 256
SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no recomputation of what came before.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 128-bit fingerprint of a text as two longs; equal for equal texts only, in practice."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(7), text).alias("b"))


def in_slices(convert: Callable[[pa.RecordBatch], pa.RecordBatch],
              by: str | int = 0) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that applies ``convert`` to a few rows at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(convert, slices(batches, by))

    return run


def slices(batches: Iterator[pa.RecordBatch], by: str | int = 0) -> Iterator[pa.RecordBatch]:
    """The rows in order, a few at a time: at most SLICE_ROWS, and few bytes in the column ``by`` (or one long text).

    Long texts then never pile up as Python objects for a whole Arrow batch.
    """
    for batch in batches:
        column = batch.column(by)
        sized = pa.types.is_string(column.type) or pa.types.is_binary(column.type)
        size = pc.fill_null(pc.binary_length(column), 0).to_pylist() if sized else [0] * batch.num_rows
        start = held = 0
        for i, n in enumerate(size):
            if i > start and (i - start == SLICE_ROWS or held + n > SLICE_BYTES):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)
