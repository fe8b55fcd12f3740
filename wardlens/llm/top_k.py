"""Exact top-k search by inner product with two cover trees.

Vectors are dealt to the nearest of a few pivots and cut into blocks there, each
with a cover tree: a node's points lie within its covering radius of its centre,
and radii shrink from level to level. A pair of nodes is skipped when even the best
inner product that the two radii allow is below the worst k-th score of the node's
queries. Queries first search a block of their own pivot. The k-th scores found
there decide which other pivots are worth a visit, and go along to them. Each
query's best results over all blocks are merged at the end.

Vectors spread evenly in many dimensions allow no exact search to skip much; time
is saved where they form clusters.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.llm.common import in_slices, read_table, stored
from wardlens.llm.groups import sorted_groups

K = 5
SCALE = 256
QUERY_EVERY = 50
DATA_BLOCK = 4096
QUERY_BLOCK = 1024
PIVOTS = 256
LEAF = 48
CLUSTER = 3  # points that make a node of their own
MISSES = 64  # centres tried in a row without a cluster before the rest counts as scattered
SHRINK = 1.3
EXACT_DOUBLE = 2 ** 53
LEAST = -(1 << 62)  # below all scores, and can be negated
NOBODY = np.iinfo(np.int64).max


@dataclass
class Node:
    """Points rows[start:end] of a tree lie within ``radius`` of ``centre``; a leaf has no children."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None) -> Node:
    """A cover tree over ``points`` (one per row).

    Each level picks centres further apart than the next radius and gives every
    point to a centre within it. Points whose centre covers few others stay
    together in one leaf of their parent, so scattered data make no chains.
    """
    rows = np.arange(len(points)) if rows is None else rows
    centre = rows[0] if centre is None else centre
    away = np.sqrt(((points[rows] - points[centre]) ** 2).sum(axis=1))
    node = Node(points[centre], float(away.max()), rows)
    if len(rows) <= LEAF or not node.radius:
        return node
    reach, left, scattered = node.radius / SHRINK, rows, []
    pick, misses = centre, 0
    while len(left):
        near = np.sqrt(((points[left] - points[pick]) ** 2).sum(axis=1)) <= reach
        if near.sum() >= CLUSTER:
            node.children.append(cover_tree(points, left[near], pick))
            misses = 0
        elif misses == MISSES:
            scattered.append(left)
            break
        else:
            scattered.append(left[near])
            misses += 1
        left = left[~near]
        pick = left[0] if len(left) else pick
    if scattered:
        rest = np.sort(np.concatenate(scattered))
        if len(rest) == len(rows):
            return node
        far = np.sqrt(((points[rest] - points[centre]) ** 2).sum(axis=1)).max()
        node.children.append(Node(points[centre], float(far), rest))
    return node


def most_possible(a: np.ndarray, a_radius: float, b: np.ndarray, b_radius: float) -> float:
    """The highest inner product of a point within ``a_radius`` of ``a`` and one within ``b_radius`` of ``b``."""
    most = a @ b + a_radius * np.sqrt(b @ b) + b_radius * np.sqrt(a @ a) + a_radius * b_radius
    return float(most + 1e-6 * (1 + abs(most)))


def best_scores(queries: Node, query_points: np.ndarray, query_ids: np.ndarray, data: Node, points: np.ndarray,
                ids: np.ndarray, k: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Each query's k best (scores, ids) among ``points``, ties to the smaller id, and the number of products computed.

    Unused places have the score LEAST. A point with the query's own id is left
    out. ``known`` holds k-th scores that the queries have already; lower results may be missing.
    Coordinates are integers, so scores are exact; vectors too long for 64-bit scores raise an error.
    """
    scores = np.full((len(query_ids), k), LEAST)
    found = np.full((len(query_ids), k), NOBODY)
    known = np.full(len(query_ids), LEAST) if known is None else known
    lengths, others = (np.sqrt((x.astype(np.float64) ** 2).sum(axis=1)) for x in (query_points, points))
    if lengths.max() * others.max() >= -LEAST:
        raise ValueError("the inner products of these vectors exceed 64 bits")
    exact = float(np.abs(query_points).max()) * float(np.abs(points).max()) * points.shape[1] < EXACT_DOUBLE
    as_product = np.float64 if exact else np.int64
    q, p = query_points.astype(as_product), points.astype(as_product)
    products = 0

    def allowed(a: Node, b: Node) -> float:
        return most_possible(a.centre, a.radius, b.centre, b.radius)

    open_pairs = [(allowed(queries, data), queries, data)]
    while open_pairs:
        most, a, b = open_pairs.pop()
        if most < np.maximum(scores[a.rows, -1], known[a.rows]).min():
            continue
        if a.children and (a.radius >= b.radius or not b.children):
            open_pairs += sorted(((allowed(c, b), c, b) for c in a.children), key=lambda x: x[0])
        elif b.children:
            open_pairs += sorted(((allowed(a, c), a, c) for c in b.children), key=lambda x: x[0])
        else:
            # Queries that share a leaf may lie far apart, so each is held against the data's ball on its own.
            reach = query_points[a.rows] @ b.centre + b.radius * lengths[a.rows]
            rows = a.rows[reach + 1e-6 * (1 + np.abs(reach)) >= np.maximum(scores[a.rows, -1], known[a.rows])]
            new = (q[rows] @ p[b.rows].T).astype(np.int64)
            products += new.size
            new[query_ids[rows][:, None] == ids[b.rows][None, :]] = LEAST
            order = np.lexsort((np.broadcast_to(ids[b.rows], new.shape), -new), axis=1)[:, :k] if new.shape[1] > k else \
                np.broadcast_to(np.arange(new.shape[1]), new.shape)
            both = np.concatenate([scores[rows], np.take_along_axis(new, order, 1)], axis=1)
            names = np.concatenate([found[rows], ids[b.rows][order]], axis=1)
            names[both == LEAST] = NOBODY
            top = np.lexsort((names, -both), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(both, top, 1), np.take_along_axis(names, top, 1)
    return scores, found, products


def as_matrix(vectors: list[list[int]], width: int = 0) -> np.ndarray:
    """Vectors as rows, padded with zeros to the longest."""
    points = np.zeros((len(vectors), max([width, *map(len, vectors)])), np.int64)
    for row, v in zip(points, vectors):
        row[:len(v)] = v
    return points


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in sorted_groups(batches, "block"):
        points = as_matrix(table["vector"].to_pylist())
        tree = cover_tree(points.astype(np.float64))
        packed = pickle.dumps((tree, points, np.array(table["vec_id"].to_pylist(), np.int64)))
        yield pa.RecordBatch.from_arrays(
            [table["pivot"].combine_chunks()[:1], table["block"].combine_chunks()[:1], pa.array([packed], pa.binary()),
             pa.array([tree.centre.tolist()]), pa.array([tree.radius]), pa.array([len(points)])],
            names=["pivot", "block", "tree", "centre", "radius", "n_vectors"])


def chosen_pivots(data: DataFrame, most: int = PIVOTS, block_rows: int = DATA_BLOCK) -> np.ndarray:
    """One vector for every ``block_rows`` rows, ``most`` at most, chosen by a hash of the id."""
    n = min(most, max(1, -(-data.count() // block_rows)))
    return as_matrix([r.vector for r in data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).collect()], 1)


def planted(vectors: DataFrame, pivots: np.ndarray, block_rows: int, name: str) -> DataFrame:
    """Cover trees over blocks of about ``block_rows`` vectors that have the same nearest pivot.

    A pivot with many vectors, such as copies of one, is spread over many blocks by a hash of their ids.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(pivots.astype(np.float64))

    def nearest(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = as_matrix(batch.column("vector").to_pylist(), shared.value.shape[1]).astype(np.float64)
        centres = np.pad(shared.value, ((0, 0), (0, points.shape[1] - shared.value.shape[1])))
        pivot = ((centres ** 2).sum(axis=1)[None, :] - 2 * points @ centres.T).argmin(axis=1)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot.astype(np.int32))], names=["vec_id", "vector", "pivot"])

    dealt = stored(vectors.select("vec_id", "vector").mapInArrow(in_slices(nearest), "vec_id long, vector array<long>, pivot int"),
                   f"{name}-dealt")
    parts = dealt.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("parts"))
    rows = dealt.join(F.broadcast(parts), "pivot").withColumn(
        "block", F.concat_ws("/", "pivot", F.pmod(F.xxhash64("vec_id"), F.col("parts"))))
    trees = rows.repartition("block").sortWithinPartitions("block").select("pivot", "block", "vec_id", "vector")
    return stored(trees.mapInArrow(_plant, "pivot int, block string, tree binary, centre array<double>, radius double,"
                                            " n_vectors long"), name)


def searched(pairs: DataFrame, k: int) -> DataFrame:
    """query_block, query_id, vec_id and score of the ``k`` best of each pair of trees (query_tree, tree, known)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, query_tree, known, tree in zip(*batch.columns):
                a, q, query_ids = pickle.loads(query_tree.as_py())
                b, p, ids = pickle.loads(tree.as_py())
                if q.shape[1] != p.shape[1]:  # coordinates beyond the shorter side add nothing to a product
                    width = min(q.shape[1], p.shape[1])
                    q, p = q[:, :width], p[:, :width]
                    a, b = cover_tree(q.astype(np.float64)), cover_tree(p.astype(np.float64))
                held = {x["query_id"]: x["score"] for x in known.as_py() or ()}
                least = np.array([held.get(i, LEAST) for i in query_ids.tolist()])
                scores, found, _ = best_scores(a, q, query_ids, b, p, ids, k, least)
                used = found != NOBODY
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()] * int(used.sum()), pa.string()), pa.array(np.broadcast_to(query_ids[:, None], used.shape)[used]),
                     pa.array(found[used]), pa.array(scores[used])], names=["query_block", "query_id", "vec_id", "score"])

    return pairs.select("query_block", "query_tree", "known", "tree").mapInArrow(
        search, "query_block string, query_id long, vec_id long, score long")


def worth_a_visit(query_trees: DataFrame, data_trees: DataFrame) -> DataFrame:
    """query_block and pivot wherever a vector of the pivot may reach the lowest k-th score (``floor``) of the block's queries."""
    balls = data_trees.withColumn("size", F.sqrt(F.aggregate("centre", F.lit(0.0), lambda s, x: s + x * x)))
    # One ball around each pivot's blocks: the centre of one of them, and a radius that holds them all.
    one = balls.groupBy("pivot").agg(F.min_by("centre", "block").alias("hub"))
    away = F.sqrt(F.aggregate(F.zip_with("centre", "hub", lambda x, y: F.coalesce(x, F.lit(0.0)) - F.coalesce(y, F.lit(0.0))),
                              F.lit(0.0), lambda s, x: s + x * x))
    wide = [(r.pivot, np.array(r.hub), r.radius) for r in balls.join(one, "pivot").groupBy("pivot").agg(
        F.first("hub").alias("hub"), F.max(F.col("radius") + away).alias("radius")).collect()]

    def visits(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for block, centre, radius, floor in zip(*(c.to_pylist() for c in batch.columns)):
            for pivot, hub, reach in wide:
                width = max(len(centre), len(hub))
                a, b = np.pad(centre, (0, width - len(centre))), np.pad(hub, (0, width - len(hub)))
                if floor is None or most_possible(a, radius, b, reach) >= floor:
                    found.append((block, pivot))
        blocks, pivots = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.string()), pa.array(pivots, pa.int32())], names=["query_block", "pivot"])

    return query_trees.select("query_block", "centre", "radius", "floor").mapInArrow(in_slices(visits), "query_block string, pivot int")


def top_k(queries: DataFrame, data: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank (from 1), vec_id, score.

    Both inputs hold vec_id and vector (array of longs; shorter ones count as
    padded with zeros). A query never finds its own id. With fewer than ``k``
    other vectors, all are returned; an empty side gives no rows.
    """
    pivots = chosen_pivots(data)
    if not len(pivots):
        return data.select(*[F.col("vec_id").alias(c) for c in ("query_id", "rank", "vec_id", "score")])
    data_trees = planted(data, pivots, DATA_BLOCK, "data-trees")
    query_trees = planted(queries, pivots, QUERY_BLOCK, "query-trees").withColumnsRenamed({"block": "query_block", "tree": "query_tree"})
    nothing = F.lit(None).cast("array<struct<query_id:bigint,score:bigint>>")

    first = data_trees.groupBy("pivot").agg(F.min("block").alias("block"))
    home = query_trees.join(first, "pivot").select("query_block", "query_tree", "block")
    near = stored(searched(home.join(data_trees, "block").withColumn("known", nothing), k), "near-scores")
    kth = near.groupBy("query_block", "query_id").agg(F.min("score").alias("score"), F.count(F.lit(1)).alias("n")).filter(F.col("n") == k)
    known = kth.groupBy("query_block").agg(F.collect_list(F.struct("query_id", "score")).alias("known"), F.min("score").alias("floor"))
    # A block has no floor while one of its queries has fewer than k results.
    whole = F.size("known") == F.col("n_vectors")
    ready = stored(query_trees.join(known, "query_block", "left").withColumn("floor", F.when(whole, F.col("floor"))), "ready-queries")

    visits = (worth_a_visit(ready, data_trees).join(data_trees.select("pivot", "block"), "pivot").select("query_block", "block")
              .join(home.select("query_block", "block"), ["query_block", "block"], "left_anti"))
    far = ready.select("query_block", "query_tree", "known").join(visits, "query_block").join(data_trees.select("block", "tree"), "block")
    found = near.unionByName(searched(far.repartition("query_block", "block"), k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and vector, each component x as floor(scale * x).

    Rows without an id, null or empty vectors and vectors with null or
    non-finite components are left out. A repeated row counts once.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
            .distinct())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest rows of ``embeddings`` for every row whose id is divisible by 50, against all rows."""
    vectors = stored(whole_vectors(read_table(spark, folder, "embeddings")), "vectors")
    return top_k(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors)
