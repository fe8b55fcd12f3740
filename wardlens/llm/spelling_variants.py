"""Groups of spelling variants in the vocabulary of a corpus.

Two words are near when one inserted, deleted or replaced letter makes them
equal. To find near words without comparing all, letters are hashed to eight
symbols. Near words stay near, or become equal, in this reduced alphabet, whose
one-edit neighbourhoods are small enough to write out in full. Joined with the
reduced vocabulary they give candidates, which are verified on the words
themselves. A word much rarer than a near one counts as a variant of it.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.common import in_slices, stored
from wardlens.llm.shingles import powers

LEAST_LENGTH = 6
LEAST_COUNT = 5
RARER = 5  # a form is at least this many times as frequent as its variant
SYMBOLS = 8

_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


def word_counts(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z are
    lower-cased. Null texts have none. Short and rare words are left out.
    """
    low = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(low, r"[^a-zÀ-ÿ]+"), lambda w: F.char_length(w) >= least_length)
    return (docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= least_count))


def _by_length(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length the numbers of its words and their reduced letters, from 1 to SYMBOLS, one row per word."""
    sizes = np.array([len(w) for w in words])
    return [(at, np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), np.uint32).reshape(len(at), size)
             % SYMBOLS + np.uint64(1)) for size in np.unique(sizes).tolist() for at in [np.flatnonzero(sizes == size)]]


def reduced_codes(words: list[str]) -> np.ndarray:
    """A 64-bit code of each word in the reduced alphabet: the sum of its letters times powers of a constant."""
    codes = np.zeros(len(words), np.uint64)
    for at, letters in _by_length(words):
        codes[at] = (letters * powers(_STEP, 1 << letters.shape[1].bit_length())[:letters.shape[1]]).sum(axis=1)
    return codes


def neighbourhoods(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The codes within one edit of each reduced word, itself included: the word's number and the code, each pair once."""
    owners, codes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for at, letters in _by_length(words):
        n, size = letters.shape
        power = powers(_STEP, 1 << (size + 1).bit_length())[:size + 1]
        before = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(letters * power[:size], axis=1, dtype=np.uint64)], axis=1)
        whole = before[:, -1:]
        symbols = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
        deleted = before[:, :-1] + (whole - before[:, 1:]) * _BACK
        replaced = whole[:, :, None] + (symbols - letters[:, :, None]) * power[None, :size, None]
        inserted = (before + (whole - before) * np.uint64(_STEP))[:, :, None] + symbols * power[None, :, None]
        found = np.sort(np.concatenate([deleted, replaced.reshape(n, -1), inserted.reshape(n, -1)], axis=1), axis=1)
        new = np.ones(found.shape, bool)
        new[:, 1:] = found[:, 1:] != found[:, :-1]
        owners.append(np.repeat(at, new.sum(axis=1)))
        codes.append(found[new])
    return np.concatenate(owners), np.concatenate(codes)


def _encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
    codes = reduced_codes(batch.column("word").to_pylist())
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], names=["word", "n", "code"])


def _surrounded(batch: pa.RecordBatch) -> pa.RecordBatch:
    owner, codes = neighbourhoods(batch.column("word").to_pylist())
    return pa.RecordBatch.from_arrays([pa.array(batch.column("code").to_numpy()[owner]), pa.array(codes.view(np.int64))],
                                      names=["code", "near_code"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, near and near_n: every ordered pair of near words in ``vocabulary`` (word, n, code)."""
    reduced = vocabulary.groupBy("code").agg(F.min("word").alias("word"))
    around = reduced.mapInArrow(in_slices(_surrounded), "code long, near_code long")
    met = around.join(reduced.select(F.col("code").alias("near_code")), "near_code")
    others = vocabulary.select(F.col("code").alias("near_code"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (met.join(vocabulary.select("word", "code"), "code").join(others, "near_code")
            .filter(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n"))


def followed(links: DataFrame) -> DataFrame:
    """word and root from ``links`` (word, form): the last word reached by going from form to form.

    Each round doubles the steps taken. Forms never lead back, since each is more frequent than the last.
    """
    roots = stored(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        new = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        roots = new.select("word", "root")
        if new.filter("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, rarer: int = RARER) -> DataFrame:
    """Each word of ``counts`` (word, n) with its form and the root of its group.

    The form is the most frequent near word, ties to the first in code-point
    order, if it occurs at least ``rarer`` times as often; else null. The root is
    the last form in a row of forms, or the word itself. n_near counts near words
    and form_n is the form's n. An empty vocabulary gives no rows.
    """
    vocabulary = stored(counts.select("word", F.col("n").cast("long").alias("n")).mapInArrow(
        in_slices(_encoded), "word string, n long, code long"), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    often = -F.col("best.rank") >= rarer * F.col("n")
    forms = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.rank")).alias("form_n")), "forms")
    roots = followed(forms.filter("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
