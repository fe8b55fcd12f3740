"""Connected groups of items, and streaming over sorted groups."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.common import stored


def connected(members: DataFrame) -> DataFrame:
    """Label every item with the smallest item it is connected to.

    ``members`` has columns item and grp; items of one grp are connected. Each
    round takes the smallest label within every grp, then within every item,
    then follows the label's own label, so chains shrink by half a round. Counts
    are combined before each shuffle, and each round starts from written files.
    """
    members = members.select("item", "grp").distinct()
    labels = members.groupBy("item").agg(F.min("item").alias("label"))
    members = stored(members, "members")
    labels = stored(labels, "labels")
    while True:
        least = members.join(labels, "item").groupBy("grp").agg(F.min("label").alias("label"))
        near = members.join(least, "grp").groupBy("item").agg(F.min("label").alias("near"))
        ahead = near.select(F.col("item").alias("near"), F.col("near").alias("far"))
        new = stored(near.join(ahead, "near").join(labels, "item").select("item", F.col("far").alias("label"),
                                                                          (F.col("far") != F.col("label")).alias("moved")),
                     "labels")
        labels = new.select("item", "label")
        if new.filter("moved").isEmpty():
            return labels


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of each key in turn from batches sorted by it; a key's rows may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_pylist()
        start = 0
        for i in range(1, len(keys) + 1):
            if i < len(keys) and keys[i] == keys[start]:
                continue
            if held and held[0].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            if i < len(keys):
                yield pa.Table.from_batches([*held, batch.slice(start, i - start)])
                held = []
            else:
                held.append(batch.slice(start, i - start))
            start = i
    if held:
        yield pa.Table.from_batches(held)
