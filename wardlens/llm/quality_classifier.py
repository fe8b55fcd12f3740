"""Document quality from hashed word n-grams, learned online.

A logistic regression over single words and pairs of neighbours, each hashed to
one of 2^20 weights. Weights are learned by following the regularised leader:
every update adds to a per-weight gradient sum, from which the weight is worked
out on demand, so rare n-grams stay exactly 0 and the model stays sparse.
Training reads a bounded sample of the labelled documents, dealt into shards that
learn side by side and are averaged; scoring reads every document once and needs
nothing but a sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.common import SLICE_ROWS, in_slices, read_table
from wardlens.llm.shingles import mix, powers

BITS = 20
MAX_TRAINED = 20_000
SHARD_ROWS = 2_500
PASSES = 8
LEARNING_RATE, SMOOTHING = 3.0, 1.0
L1, L2 = 0.1, 0.0
GOOD = 0.7

_STEP = 0x100000001B3
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_AGAIN = np.uint64(0x2545F4914F6CDD1D)

# What each byte counts as: 0 blank, 1 letter (with all of a multi-byte character), 2 digit; a symbol is its own kind.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2


def token_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens in concatenated UTF-8 texts, and each text's first token as an index into them.

    A token is a run of letters, a run of digits or a run of one symbol.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    kind = _KIND[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[starts[:-1][starts[:-1] < len(data)]] = True
    begin = np.flatnonzero(new)
    n = 1 << (len(data) - 1).bit_length()
    sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers(_STEP, n)[:len(data)], begin)
    hashes = mix(sums * powers(pow(_STEP, -1, 1 << 64), n)[begin])
    token = kind[begin] != 0
    return hashes[token], np.searchsorted(begin[token], starts)


def ngram_features(texts: list[bytes], bits: int = BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of word and word-pair counts: feature numbers, values, and each text's first entry.

    A word that repeats the one before it counts as "again" in its pair, so
    repetition is one feature whatever the word. Rows have length 1; a text
    without tokens has an empty row.
    """
    starts = np.cumsum([0] + [len(t) for t in texts])
    words, first = token_hashes(np.frombuffer(b"".join(texts), np.uint8), starts)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    follower = np.where(words[1:] == words[:-1], _AGAIN, words[1:])
    left = np.where(words[1:] == words[:-1], _AGAIN, words[:-1])
    pairs = mix(left * _PAIR + follower)[text[1:] == text[:-1]]
    owner = np.concatenate([text, text[1:][text[1:] == text[:-1]]])
    number = np.concatenate([words, pairs]) >> np.uint64(64 - bits)
    keys, counts = np.unique(owner << np.uint64(bits) | number, return_counts=True)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(bits))
    values = np.sqrt(counts)
    length = np.sqrt(np.add.reduceat(np.append(counts, 0), np.minimum(bounds[:-1], len(counts)))) if len(texts) else values
    return ((keys & np.uint64((1 << bits) - 1)).astype(np.int64), values / np.repeat(length, np.diff(bounds)), bounds)


class FollowTheLeader:
    """Logistic regression whose weights minimize all past gradients plus an L1 and an L2 penalty."""

    def __init__(self, n_features: int) -> None:
        self.gradients = np.zeros(n_features)
        self.squares = np.zeros(n_features)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The weights of some features; those whose gradients stay within L1 are 0."""
        g = self.gradients[features]
        return np.where(np.abs(g) <= L1, 0.0,
                        (np.sign(g) * L1 - g) / ((SMOOTHING + np.sqrt(self.squares[features])) / LEARNING_RATE + L2))

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """One update from one text."""
        w = self.weights(features)
        slope = (probability(w @ values) - label) * values
        squares = self.squares[features]
        self.gradients[features] += slope - (np.sqrt(squares + slope ** 2) - np.sqrt(squares)) / LEARNING_RATE * w
        self.squares[features] = squares + slope ** 2


def probability(x: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large sums."""
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents by a checksum of their id; a null id is never held out."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def known_quality(labels: DataFrame) -> DataFrame:
    """doc_id and quality (0 or 1) of the labelled documents that aren't held out.

    A document with contradicting labels is left out; null labels don't count.
    """
    return (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out())
            .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
            .filter("quality = _most").drop("_most"))


def _learned(table: pa.Table) -> pa.Table:
    """The nonzero weights that one shard learns; its texts come in the order of a hash, so a retried task learns the same."""
    texts, labels = [(t or "").encode() for t in table["text"].to_pylist()], table["quality"].to_pylist()
    order = np.lexsort((table["doc_id"].to_numpy(), mix(table["doc_id"].to_numpy().astype(np.uint64) + _PAIR)))
    model, rows = FollowTheLeader(1 << BITS), []
    for start in range(0, len(order), SLICE_ROWS):
        part = order[start:start + SLICE_ROWS]
        features, values, first = ngram_features([texts[i] for i in part])
        rows += [(features[a:b], values[a:b], labels[i]) for i, a, b in zip(part, first, first[1:])]
    for _ in range(PASSES):
        for features, values, label in rows:
            model.learn(features, values, label)
    weights = model.weights()
    used = np.flatnonzero(weights)
    return pa.table({"feature": used, "weight": weights[used]})


def fitted_weights(docs: DataFrame, known: DataFrame, most: int = MAX_TRAINED) -> np.ndarray:
    """The weight of every feature, learned from about ``most`` documents of ``known``, chosen by a hash of their id.

    They are dealt into shards of about ``SHARD_ROWS``, whose weights are averaged.
    All weights are 0 without rows. What reaches the driver is at most one number per feature.
    """
    n = known.count()
    share = min(1.0, most / max(1, n))
    shards = max(1, round(share * n / SHARD_ROWS))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("quality").cast("int").alias("quality"),
        F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)).alias("shard"))
    learned = rows.groupBy("shard").applyInArrow(_learned, "feature long, weight double")
    mean = learned.groupBy("feature").agg((F.sum("weight") / shards).cast("float").alias("weight")).toArrow()
    weights = np.zeros(1 << BITS, np.float32)
    weights[mean["feature"].to_numpy()] = mean["weight"].to_numpy()
    return weights


def with_scores(docs: DataFrame, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score of every whole text: the probability that its quality is good.

    Null texts count as empty. A text without tokens scores 0.5. Repeated rows score alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, values, first = ngram_features([(t or "").encode() for t in batch.column("text").to_pylist()])
        sums = np.concatenate([[0.0], np.cumsum(model.value[features] * values)])
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(probability(sums[first[1:]] - sums[first[:-1]]))],
                                          names=["doc_id", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(in_slices(score, "text"), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict for every document of ``documents``, learned from ``labels`` of the others."""
    docs = read_table(spark, folder, "documents")
    weights = fitted_weights(docs, known_quality(read_table(spark, folder, "labels")))
    return with_scores(docs, weights).select("doc_id", held_out().alias("held_out"), "score",
                                             (F.col("score") >= GOOD).cast("int").alias("predicted"))
