"""Quality rules applied as a short-circuit cascade.

Every document gets its base measures. Documents that pass the base check go
through further rules one after another and leave at the first that rejects
them. On a sample, each rule's cost is timed and its rejections are counted;
rules then run in descending order of rejections per second, so cheap and
effective rules spare the expensive ones most of the work. The order changes
the cost only, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.common import read_table, stored

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_DOCUMENTS = 500
SAMPLE_PASSES = 16

# Each rule names what it rejects. Thresholds follow published web-text filters.
RULES = {
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "10 * length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > 4 * word_chars",
    "few_letters": "10 * size(filter(words, w -> w RLIKE '\\\\p{L}')) < 7 * n_words",
}


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``row`` (all its columns), its text and words, and the base measures.

    Words are runs of characters other than blanks, tabs and line ends. A null
    text counts as empty: no words, all measures 0.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    words = F.split(F.btrim("text", F.lit(SPACE)), r"[\x20\x09-\x0D]+")
    rows = rows.select("row", "text", F.filter(words, lambda w: w != "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "").alias("lines"))
    # A 3-word window is compared by its 64-bit fingerprint.
    windows = F.expr("transform(slice(words, 1, greatest(size(words) - 2, 0)),"
                     " (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))")
    rows = rows.select(
        "row", "text", "words", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    # Equal windows lie side by side once sorted; documents without any need no sort.
    rows = rows.withColumn("sorted", F.expr(
        "CASE WHEN size(array_distinct(windows)) < size(windows)"
        " THEN sort_array(transform(windows, (h, i) -> struct(h, i))) END")).drop("windows")
    rows = rows.withColumn("found", F.expr(
        "sort_array(transform(filter(sorted, (x, j) -> coalesce(x.h = get(sorted, j - 1).h, false)"
        " OR coalesce(x.h = get(sorted, j + 1).h, false)), x -> x.i))")).drop("sorted")
    # The partition id is never negative. It keeps later filters above this projection, where
    # they read the finished count instead of evaluating everything behind it a second time.
    return rows.withColumn("n_repeat_words", F.expr(
        "CASE WHEN spark_partition_id() >= 0 THEN coalesce(aggregate(zip_with(found, slice(found, 2, greatest(size(found), 0)),"
        " (a, b) -> least(3, coalesce(b - a, 3))), 0L, (n, x) -> n + x), 0L) END")).drop("found")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated 3-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rule_order(docs: DataFrame, rules: dict[str, str], text: str = "text") -> list[str]:
    """Rule names by rejections per second on a random sample of about ``SAMPLE_DOCUMENTS`` rows, best first.

    The sample is drawn from all rows, measured once and written to the shared
    folder; no text reaches the driver.
    """
    texts = docs.select(F.col(text).alias("text"))
    drawn = texts.sample(min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count())), seed=7)
    sample = stored(measured(drawn).drop("row").filter(~base_failed()), "rule-sample")
    passes = sample.withColumn("_pass", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_PASSES))))

    def timed(condition: str) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = passes.agg(F.count_if(F.expr(condition))).first()[0]
        return time.perf_counter() - began, rejected

    timed("n_words < 0")
    idle = timed("n_words < 0")[0]
    worth = {}
    for name, condition in rules.items():
        seconds, rejected = timed(condition)
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: (-worth[name], name))


def judged(docs: DataFrame, rules: dict[str, str] | None = None, text: str = "text",
           order: list[str] | None = None) -> DataFrame:
    """``measured`` documents with base_failed, rejected_by (the first rule to reject, or null) and kept."""
    rules = RULES if rules is None else rules
    order = order or rule_order(docs, rules, text)
    verdict = F.when(F.col("base_failed"), "base")
    for name in order:
        verdict = verdict.when(F.expr(rules[name]), name)
    return (measured(docs, text).withColumn("base_failed", base_failed())
            .withColumn("rejected_by", verdict.otherwise(None))
            .withColumn("kept", F.col("rejected_by").isNull()))


def keep_good(docs: DataFrame, rules: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns as they were.

    Null, empty and very short texts are rejected; repeated rows fare alike.
    """
    return judged(docs, rules, text).filter("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every whole text of ``documents``; repeated rows are judged alike."""
    return judged(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
