"""Near-duplicate join: 5-word shingles, Jaccard similarity of 0.8 or more.

Texts with equal shingle sets form one unit. MinHash bands propose units that
may be similar. Connected proposals are compared in one block while they fit; a
larger set is cut into blocks around its largest bands, and only blocks that share
a band meet, so a long chain of half-similar texts costs no more than its length.
MinHash values are compared a few at a time, and a pair is dropped as soon as the
posterior probability that it reaches the threshold falls below a tolerance. What
remains is verified on the exact shingle sets. Pairs are counted where they are found
and never leave the task, so a group of thousands of near copies yields one row
per text, not one per pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.common import in_slices, read_table, stored
from wardlens.llm.groups import connected, sorted_groups
from wardlens.llm.shingles import minhashes, mix, multipliers, shingle_sets

THRESHOLD = 0.8
TOLERANCE = 1e-7
BANDS, BAND_ROWS = 32, 5  # a pair at 0.8 shares no band in 3 of a million cases
STEP = 16
BLOCK = 1024
COLUMNS = 4096


def _unit(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
    by = multipliers(BANDS * BAND_ROWS)
    sets = shingle_sets([(t or "").encode() for t in batch.column("text").to_pylist()])
    units = [_unit(s) if len(s) else None for s in sets]
    order = np.arange(1, BANDS + 1, dtype=np.uint64)
    bands = []
    for s in sets:
        if not len(s):
            bands.append(None)
            continue
        key = order
        for column in minhashes(s, by).reshape(BANDS, BAND_ROWS).T:
            key = mix(key + column.astype(np.uint64))
        bands.append(key.view(np.int64))
    return pa.RecordBatch.from_arrays(
        [*batch.columns[:3], pa.array(units, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
        names=["doc_id", "a", "b", "unit", "bands"])


def needed_matches(n_hashes: int, step: int, threshold: float, tolerance: float) -> list[int]:
    """After each ``step`` compared MinHash values, the fewest matches that keep a pair.

    With a uniform prior, the similarity after m matches of n follows a
    Beta(m + 1, n - m + 1) distribution; its mass above the threshold equals the
    chance of at most m successes in n + 1 trials at the threshold.
    """
    needed = []
    for n in range(step, n_hashes + 1, step):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def candidate_pairs(left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Row indexes of signature pairs that survive the incremental comparison."""
    needed = needed_matches(left.shape[1], STEP, threshold, tolerance)
    same = np.zeros((len(left), len(right)), np.int16)
    for k in range(STEP):
        same += left[:, k, None] == right[None, :, k]
    i, j = np.nonzero(same >= needed[0])
    matches = same[i, j]
    for step, least in enumerate(needed[1:], 1):
        part = slice(step * STEP, (step + 1) * STEP)
        keep = np.empty(len(i), bool)
        for start in range(0, len(i), 1 << 16):
            at = slice(start, start + (1 << 16))
            matches[at] += (left[i[at], part] == right[j[at], part]).sum(axis=1, dtype=np.int16)
            keep[at] = matches[at] >= least
        i, j, matches = i[keep], j[keep], matches[keep]
    return i, j


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each left set has in common with each right set, exactly."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), np.float32)

    def rows(sets: list[np.ndarray], part: np.ndarray) -> np.ndarray:
        m = np.zeros((len(sets), len(part)), np.float32)
        for r, s in enumerate(sets):
            at = np.searchsorted(part, s[np.searchsorted(s, part[0]):np.searchsorted(s, part[-1], "right")])
            own = s[np.searchsorted(s, part[0]):np.searchsorted(s, part[-1], "right")]
            m[r, at[part[at] == own]] = 1
        return m

    for start in range(0, len(common), COLUMNS):
        part = common[start:start + COLUMNS]
        total += rows(left, part) @ rows(right, part).T
    return total.astype(np.int64)


def similar_rows(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, threshold: float = THRESHOLD,
                 tolerance: float = TOLERANCE) -> np.ndarray:
    """Which sets of ``first`` (rows) reach the threshold with which of ``second`` (columns), as a boolean matrix."""
    by = multipliers(BANDS * BAND_ROWS)
    signatures = np.stack([minhashes(s, by) for s in sets])
    i, j = candidate_pairs(signatures[first], signatures[second], threshold, tolerance)
    similar = np.zeros((len(first), len(second)), bool)
    if len(i):
        rows, columns = np.unique(i), np.unique(j)
        left, right = [sets[k] for k in first[rows]], [sets[k] for k in second[columns]]
        shared = shared_shingles(left, right)
        sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :]
        passed = shared + 1e-9 >= threshold * (sizes - shared)
        at = np.searchsorted(rows, i), np.searchsorted(columns, j)
        similar[i, j] = passed[at]
    return similar


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each block pair: rows (unit, grp, n_links); linked units share a grp."""
    for table in sorted_groups(batches, "task"):
        units, copies = table["unit"].to_pylist(), np.array(table["copies"].to_pylist(), np.int64)
        blocks = np.array(table["block"].to_pylist())
        sets = shingle_sets([t.encode() for t in table["text"].to_pylist()])
        first, second = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
        within = blocks.min() == blocks.max()
        similar = similar_rows(sets, first, second)
        links = np.zeros(len(units), np.int64)
        if within:
            np.fill_diagonal(similar, False)
            links[first] = similar @ copies[second]
        else:
            links[first] = similar @ copies[second]
            links[second] = copies[first] @ similar
        label = np.arange(len(units))
        while True:  # the smallest linked row, until nothing changes
            new = label.copy()
            new[first] = np.minimum(new[first], np.where(similar, label[second][None, :], len(units)).min(axis=1))
            new[second] = np.minimum(new[second], np.where(similar, new[first][:, None], len(units)).min(axis=0))
            new = new[new]
            if (new == label).all():
                break
            label = new
        task = table["task"][0].as_py()
        linked = np.flatnonzero(links)
        groups = [hashlib.blake2b(f"{task}/{units[label[k]].hex()}".encode(), digest_size=16).digest() for k in linked]
        yield pa.RecordBatch.from_arrays([pa.array([units[k] for k in linked], pa.binary()), pa.array(groups, pa.binary()),
                                          pa.array(links[linked])], names=["item", "grp", "n_links"])


def comparison_blocks(proposed: DataFrame, labels: DataFrame, size: int = BLOCK) -> DataFrame:
    """item and block: which items are compared together; ``proposed`` has item, grp and n, the size of the grp.

    Items with one label share a block while there are at most ``size``. Otherwise
    an item belongs to its largest grp or one that overlaps it, and a grp with over ``size`` such items is
    cut into parts by a hash.
    """
    few = labels.groupBy("label").agg((F.count(F.lit(1)) <= size).alias("few"))
    largest = proposed.groupBy("item").agg(F.max(F.struct("n", "grp")).alias("home"))
    # Near copies miss some of their common grps here and there. Each grp therefore follows the largest home among its items.
    leads = proposed.join(largest, "item").groupBy("grp").agg(F.max("home").getField("grp").alias("lead"))
    home = largest.select("item", F.col("home.grp").alias("grp")).join(leads, "grp").select("item", F.col("lead").alias("home"))
    placed = (labels.join(few, "label").join(home, "item")
              .select("item", F.when(F.col("few"), F.xxhash64("label")).otherwise(F.xxhash64("home", F.lit("home"))).alias("home")))
    parts = placed.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"))
    return placed.join(parts, "home").select("item", F.xxhash64("home", F.pmod(F.xxhash64("item"), "parts")).alias("block"))


def block_pairs(proposed: DataFrame, blocks: DataFrame) -> DataFrame:
    """block and other, each unordered pair once: the blocks that share a grp, and every block with itself."""
    present = proposed.join(blocks, "item").select("grp", "block").distinct()
    several = present.groupBy("grp").agg(F.count(F.lit(1)).alias("blocks")).filter("blocks > 1").select("grp")
    met = present.join(several, "grp")
    across = (met.join(met.withColumnRenamed("block", "other"), "grp").filter("block < other").select("block", "other").distinct())
    return blocks.select("block", F.col("block").alias("other")).distinct().unionByName(across)


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id, n_links, and ``kept``, which stands for its class.

    class_id is the smallest doc_id among the documents connected by links;
    n_links counts the other documents with a similarity of 0.8 or more, copies
    included. ``kept`` is the class's smallest (doc_id, text fingerprint a, b).
    Texts without words have no links and form classes of their own. Repeated
    rows count as copies. An empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("a"),
                       F.xxhash64(F.lit(7), text).alias("b"), F.col(text).alias("text"))
    sketches = stored(rows.mapInArrow(in_slices(_sketch, "text"), "doc_id long, a long, b long, unit binary, bands array<long>"),
                      "sketches")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "a", "b")
    units = sketches.filter("unit IS NOT NULL").groupBy("unit").agg(
        F.count(F.lit(1)).alias("copies"), F.min(own).alias("seen"), F.min("bands").alias("bands"))
    keys = units.select(F.col("unit").alias("item"), F.explode("bands").alias("grp"))
    shared = keys.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    proposed = stored(keys.join(shared, "grp"), "proposed")
    blocks = stored(comparison_blocks(proposed, connected(proposed)), "blocks")
    met = stored(block_pairs(proposed, blocks), "block-pairs")
    tasks = met.select("block", "other", F.col("block").alias("into")).unionByName(
        met.filter("block < other").select("block", "other", F.col("other").alias("into")))
    tasks = tasks.select(F.col("into").alias("block"), F.concat_ws("/", "block", "other").alias("task"))

    chosen = blocks.join(units.drop("bands"), blocks["item"] == units["unit"]).select(
        "block", "unit", "copies", F.col("seen.doc_id").alias("_id"), F.col("seen.a").alias("a"), F.col("seen.b").alias("b"))
    texts = rows.join(chosen, ["a", "b"]).filter(F.col("doc_id").eqNullSafe(F.col("_id"))).dropDuplicates(["unit"])
    pairs = texts.join(tasks, "block").select("task", "block", "unit", "copies", "text")
    links = stored(pairs.repartition("task").sortWithinPartitions("task")
                   .mapInArrow(_compare, "item binary, grp binary, n_links long"), "links")

    labels = connected(links)
    counts = links.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    classes = (units.select("unit", "copies", "seen")
               .join(labels.join(counts, "item"), F.col("unit") == F.col("item"), "left")
               .select("unit", F.coalesce("label", "unit").alias("class"), "seen",
                       (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")))
    least = classes.groupBy("class").agg(F.min("seen").alias("kept"))
    return (sketches.drop("bands").join(classes.join(least, "class").select("unit", "kept", "n_links"), "unit", "left")
            .withColumn("kept", F.coalesce("kept", own))
            .select("doc_id", F.col("kept.doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "kept"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; columns as they were."""
    kept = near_duplicate_classes(docs, doc_id, text).select("kept.*").distinct()
    kept = kept.select(F.col("doc_id").alias("_id"), F.col("a").alias("_a"), F.col("b").alias("_b"))
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("_doc"),
                       F.xxhash64(text).alias("_x"), F.xxhash64(F.lit(7), text).alias("_y"))
    same = (F.col("_x") == F.col("_a")) & (F.col("_y") == F.col("_b")) & F.col("_doc").eqNullSafe(F.col("_id"))
    return rows.join(kept, same).groupBy("_x", "_y", "_doc").agg(F.first("row").alias("row")).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document of ``documents``."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")
