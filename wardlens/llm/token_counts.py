"""Token counts for every context limit from one exact length histogram.

Documents are aggregated by encoded length. Suffix sums over the histogram then
answer, for any context limit, how many documents and tokens fit, how many are
cut and how many tokens remain, and any quantile of the length, without going
back to the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.llm.byte_tokens import byte_encoder, ship_tokenizer
from wardlens.llm.common import in_slices, read_table, stored, tokenizer_file

BLOCK = 4096


def encoded_lengths(docs: DataFrame, tokenizer: str, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Length in tokens of each row's whole text, with the ``by`` columns. A null or empty text has 0 tokens."""
    shipped = ship_tokenizer(docs.sparkSession, tokenizer)

    def lengths(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = byte_encoder(shipped.value).ids
        n = pa.array([len(ids(t)) for t in batch.column(0).to_pylist()], pa.int64())
        return pa.RecordBatch.from_arrays([*batch.columns[1:], n], names=[*batch.schema.names[1:], "n_tokens"])

    rows = docs.select(F.col(text).alias("_text"), *by)
    kept = rows.drop("_text").withColumn("n_tokens", F.lit(0).cast("long"))
    return rows.mapInArrow(in_slices(lengths), kept.schema)


def length_histogram(lengths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Documents per exact length: one row per (``by``, n_tokens), combined before the shuffle."""
    return lengths.groupBy(*by, "n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Suffix sums of a length histogram, one row per occurring length L taken as the context limit.

    Columns: n_tokens (L), n_docs (of exactly this length), docs_from and
    tokens_from (documents of length L or more, and their tokens),
    tokens_within (tokens left when every document is cut at L), docs_total,
    tokens_total and share_within (documents no longer than L, 0 to 1). An empty
    histogram gives no rows. Sums run within blocks of lengths and over the block
    totals, so no task holds more than the lengths of one block.
    """
    h = histogram.withColumn("_block", F.floor(F.col("n_tokens") / BLOCK)) \
                 .withColumn("_tokens", F.col("n_tokens") * F.col("n_docs"))
    blocks = h.groupBy(*by, "_block").agg(F.sum("n_docs").alias("_d"), F.sum("_tokens").alias("_t"))
    longer = Window.partitionBy(*by).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    blocks = blocks.select(
        *by, "_block",
        F.coalesce(F.sum("_d").over(longer), F.lit(0)).alias("_d_after"),
        F.coalesce(F.sum("_t").over(longer), F.lit(0)).alias("_t_after"),
        F.sum("_d").over(whole).alias("docs_total"), F.sum("_t").over(whole).alias("tokens_total"))
    b = blocks.select(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], F.col("_block").alias("_b"),
                      "_d_after", "_t_after", "docs_total", "tokens_total")
    same = F.col("_block") == F.col("_b")
    for i, c in enumerate(by):
        same &= F.col(c).eqNullSafe(F.col(f"_by{i}"))
    inside = Window.partitionBy(*by, "_block").orderBy(F.desc("n_tokens"))
    sums = h.join(b, same).select(
        *by, "n_tokens", "n_docs",
        (F.sum("n_docs").over(inside) + F.col("_d_after")).alias("docs_from"),
        (F.sum("_tokens").over(inside) + F.col("_t_after")).alias("tokens_from"), "docs_total", "tokens_total")
    return sums.select(
        *by, "n_tokens", "n_docs", "docs_from", "tokens_from",
        (F.col("tokens_total") - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")).alias("tokens_within"),
        "docs_total", "tokens_total",
        ((F.col("docs_total") - F.col("docs_from") + F.col("n_docs")) / F.col("docs_total")).alias("share_within"))


def tokens_at_limits(limits: DataFrame, wanted: Sequence[int]) -> DataFrame:
    """Documents cut and tokens left at any context limits, from the suffix sums of a whole corpus.

    Columns: context_limit, docs_cut, tokens_within. A limit that no document
    exceeds cuts nothing and leaves every token.
    """
    longer = F.col("n_tokens") > F.col("context_limit")
    nearest = F.min(F.when(longer, F.struct("n_tokens", "docs_from", "tokens_from")))
    return (limits.withColumn("context_limit", F.explode(F.array(*[F.lit(int(w)).cast("long") for w in wanted])))
            .groupBy("context_limit").agg(nearest.alias("_n"), F.max("tokens_total").alias("_all"))
            .select("context_limit", F.coalesce("_n.docs_from", F.lit(0)).alias("docs_cut"),
                    (F.col("_all") - F.coalesce("_n.tokens_from", F.lit(0))
                     + F.col("context_limit") * F.coalesce("_n.docs_from", F.lit(0))).alias("tokens_within")))


def length_quantiles(limits: DataFrame, shares: Sequence[float]) -> DataFrame:
    """The smallest length that covers each share of the documents, from the suffix sums of a whole corpus."""
    return (limits.withColumn("share", F.explode(F.array(*[F.lit(float(s)) for s in shares])))
            .filter(F.col("share_within") >= F.col("share")).groupBy("share").agg(F.min("n_tokens").alias("n_tokens")))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Answers for every context limit over the whole texts of ``documents``."""
    docs = read_table(spark, folder, "documents")
    lengths = encoded_lengths(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return context_limits(stored(length_histogram(lengths), "length-histogram"))
