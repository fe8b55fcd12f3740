"""Reading quoted CSV files with many tasks each, although their values may hold line breaks.

A line break ends a record only outside quotes, which a task in the middle of a
file can't tell by itself. So quotes are counted per block of a file first; the
counts before a block say whether it begins inside a quoted value. Then every task
cuts its blocks at true record ends, and the few records that cross from one
block to the next are put together by file and place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.session import stored_once

RECORD_COLUMNS = "file string, block long, opens boolean, closes boolean, record string"


def _rows(file: str, block: int, records: list[str], opens: bool = True, closes: bool = True) -> pa.RecordBatch:
    n = len(records)
    return pa.RecordBatch.from_arrays(
        [pa.array([file] * n, pa.string()), pa.array([block] * n, pa.int64()), pa.array([opens] * n, pa.bool_()),
         pa.array([closes] * n, pa.bool_()), pa.array(records, pa.string())], names=["file", "block", "opens", "closes", "record"])


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Array]]:
    """(file, block, lines) in the order of the file."""
    for batch in batches:
        files, blocks = batch.column("file").to_pylist(), batch.column("block").to_pylist()
        start = 0
        for i in range(1, batch.num_rows + 1):
            if i == batch.num_rows or (files[i], blocks[i]) != (files[start], blocks[start]):
                yield files[start], blocks[start], batch.column("value").slice(start, i - start)
                start = i


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """One column, ``record``: every record of the CSV files at ``path`` as text, without headers and empty lines.

    Quotes inside a quoted value are doubled. An unfinished last record comes as it is.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.char_length(F.regexp_replace("value", '[^"]+', ""))
    odd = lines.groupBy("file", "block").agg((F.sum(quotes) % 2).alias("odd"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Few blocks begin inside a quoted value; only those are named to the tasks.
    quoted = {(r.file, r.block) for r in odd.withColumn("inside", F.sum("odd").over(before) % 2).filter("inside = 1").collect()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, opens, header = None, [], True, False
        for file, block, values in _in_blocks(batches):
            if (file, block) != place:
                if held:
                    yield _rows(*place, ["\n".join(held)], opens, False)
                place, held = (file, block), []
                inside, header = (file, block) in quoted, block == 0
                opens = not inside
            odd = pc.count_substring(values, '"').to_numpy() % 2
            ends = np.flatnonzero((np.cumsum(odd) + inside) % 2 == 0)  # lines that end a record
            inside = bool((odd.sum() + inside) % 2)
            texts, start, whole = values.to_pylist(), 0, []
            for end in ends.tolist():
                record = "\n".join([*held, *texts[start:end + 1]]) if held or end > start else texts[end]
                if not opens:
                    yield _rows(file, block, [record], False, True)
                elif header:
                    header = False
                else:
                    whole.append(record.removesuffix("\r"))
                held, start, opens = [], end + 1, True
            held += texts[start:]
            if whole:
                yield _rows(file, block, whole)
        if held:
            yield _rows(*place, ["\n".join(held)], opens, False)

    # Written once, since whole records and pieces part ways here.
    found = stored_once(lines.mapInArrow(cut, RECORD_COLUMNS))
    pieces = found.filter("NOT (opens AND closes)").withColumn(
        "number", F.sum(F.col("opens").cast("int")).over(Window.partitionBy("file").orderBy("block", "opens")))
    joined = pieces.groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("block", "opens", "record"))).alias("parts"))
    crossing = joined.select(F.array_join("parts.record", "\n").alias("record"))
    return found.filter("opens AND closes").select("record").unionByName(crossing).filter("record != ''")
