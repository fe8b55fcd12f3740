"""Token ids as ORC files.

Documents are written in ascending id order as integer arrays, which ORC
run-length encodes. Row indexes and Bloom filters on the document id let a read
of a few documents skip stripes and row groups, and large reads split at
stripes, so many tasks share one file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.llm.byte_tokens import byte_encoder, ship_tokenizer
from wardlens.llm.common import in_slices, read_table, slices, tokenizer_file
from wardlens.session import work_dir

FILE_SCHEMA = "doc_id long, part int, offset long, n_tokens int, ids array<int>"
END_ID = 2


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                 doc_id: str = "doc_id", text: str = "text", stripe_bytes: int = 64 << 20,
                 row_index_stride: int = 1000) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending document order.

    A null or empty text is written as the end id alone. Rows with equal ids are
    all written, ordered by their text; null ids come first. An empty table
    writes no rows. Range partitioning by (id, text fingerprint) spreads even a
    heavily repeated id over several files.
    """
    shipped = ship_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = byte_encoder(shipped.value).ids
        written = 0
        for part in slices(batches, "text"):
            rows = [np.append(ids(t), np.uint32(end_id)) for t in part.column("text").to_pylist()]
            ends = np.cumsum([0] + [len(r) for r in rows])
            values = np.concatenate(rows).view(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("part"), pa.array(ends[:-1] + written, pa.int64()),
                 pa.array(np.diff(ends), pa.int32()), lists],
                names=["doc_id", "part", "offset", "n_tokens", "ids"])
            written += int(ends[-1])

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .withColumn("_tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
               .select("doc_id", F.spark_partition_id().alias("part"), "text"))
    (ordered.mapInArrow(encode, FILE_SCHEMA).write
     .option("orc.compress", "ZSTD").option("orc.stripe.size", stripe_bytes)
     .option("orc.create.index", "true").option("orc.row.index.stride", row_index_stride)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The written rows; with ``doc_ids``, only stripes and row groups that may hold them are read."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    return rows if doc_ids is None else rows.filter(F.col("doc_id").isin([int(i) for i in doc_ids]))


def token_positions(rows: DataFrame) -> DataFrame:
    """Where each document lies in the token stream, from the rows read back.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32
    (of the ids as little-endian unsigned 32-bit integers). The files hold each
    row's offset within its part, so only the parts' totals are summed.
    """
    def checks(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("ids")
        values = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
        ends = lists.offsets.to_numpy().tolist()
        crc = pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
        n = pa.array([b - a for a, b in zip(ends, ends[1:])], pa.int64())
        return pa.RecordBatch.from_arrays([*batch.columns[:3], n, crc],
                                          names=["doc_id", "part", "offset", "n_tokens", "ids_crc32"])

    read = rows.select("doc_id", "part", "offset", "ids").mapInArrow(
        in_slices(checks), "doc_id long, part int, offset long, n_tokens long, ids_crc32 long")
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return read.join(bases, "part").select("doc_id", (F.col("_base") + F.col("offset")).alias("start"),
                                           "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and return each document's place in them."""
    path = out or work_dir(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return token_positions(read_tokens(spark, path))
