"""Removal of lines that a site repeats on many of its pages.

Pages are grouped by host. A line's share is the number of the host's pages that
contain it divided by all pages of the host. Lines above the allowed share are
boilerplate and are dropped from every page of that host; the other lines stay
in order.

A much copied article would push its own lines over the share, so a group of
copies counts as one page. Equal texts are told by their fingerprints. Near
copies are found through a first count: pages made up almost wholly of frequent
lines are copies, and those that agree in the smallest hash of these lines form a
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.common import read_table, stored

MAX_SHARE = 0.08
MIN_PAGES = 3  # a line on fewer pages may be a quotation
COPIED = 0.8  # share of a page's characters in lines of other pages that makes it a near copy


def page_lines(pages: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """host, page and lines: per different text of a host its different lines, as 64-bit fingerprints with their lengths.

    Blank lines don't count, and neither do null texts. Equal texts meet by their
    fingerprints, so a host with a third of all pages is spread over many tasks.
    """
    lines = F.array_distinct(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""))
    keyed = pages.filter(F.col(text).isNotNull()).select(
        F.col(host).alias("host"), F.xxhash64(text, F.lit("page")).alias("page"),
        F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), F.char_length(x).alias("size"))).alias("lines"))
    return keyed.groupBy("host", "page").agg(F.first("lines").alias("lines"))


def frequent_lines(counted: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host the lines on more than ``max_share`` of its rows in ``counted`` (host, lines): columns host and frequent.

    A host has at most (lines per page / ``max_share``) such lines, however many pages it has.
    """
    counts = (counted.select("host", F.explode("lines.line").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= min_pages))
    totals = counted.groupBy(F.col("host").alias("_host")).agg(F.count(F.lit(1)).alias("n_pages"))
    return (counts.join(totals, F.col("host").eqNullSafe(F.col("_host"))).filter(F.col("n") > max_share * F.col("n_pages"))
            .groupBy("host").agg(F.collect_list("line").alias("frequent")))


def beside_lines(rows: DataFrame, frequent: DataFrame) -> DataFrame:
    """``rows`` (with a column host) and the frequent lines of their host.

    The lines are written first: Spark then knows their size and sends them to
    the pages if they are few. Otherwise it splits the pages of a large host by itself.
    """
    found = stored(frequent, "frequent-lines").withColumnRenamed("host", "_found")
    return rows.join(found, F.col("host").eqNullSafe(F.col("_found")), "left").drop("_found")


def boilerplate_lines(pages: DataFrame, host: str = "source", text: str = "text", max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host the fingerprints of its boilerplate lines: columns host and frequent.

    The share decides for hosts of every size; only a line on fewer than
    ``min_pages`` pages always stays. Copies of a text count as one page.
    """
    different = stored(page_lines(pages, host, text), "page-lines")
    beside = beside_lines(different, frequent_lines(different, max_share, min_pages))
    # Look-ups go through a hash set, whatever the lengths of the two lists.
    shared = beside.withColumn("shared", F.array_intersect("lines.line", F.coalesce("frequent", F.array().cast("array<bigint>"))))
    covered = _sizes(F.filter("lines", lambda x: F.array_contains("shared", x.line)))
    copied = (F.size("shared") > 0) & (covered >= COPIED * _sizes(F.col("lines")))
    judged = stored(shared.select("host", "page", "lines", F.when(copied, F.array_min("shared")).alias("copy_of")), "judged-pages")
    one_each = judged.filter("copy_of IS NOT NULL").groupBy("host", "copy_of").agg(F.min_by("lines", "page").alias("lines"))
    counted = judged.filter("copy_of IS NULL").select("host", "lines").unionByName(one_each.select("host", "lines"))
    return frequent_lines(counted, max_share, min_pages)


def _sizes(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda n, x: n + x.size)


def marked_pages(pages: DataFrame, host: str = "source", text: str = "text", max_share: float = MAX_SHARE,
                 min_pages: int = MIN_PAGES) -> DataFrame:
    """Each page's columns as ``row``, its remaining ``lines`` in order and ``n_dropped``.

    A null text has null lines and 0 dropped. Pages with a null host form one host.
    """
    rows = pages.select(F.struct("*").alias("row"), F.col(host).alias("host"))
    beside = beside_lines(rows, boilerplate_lines(pages, host, text, max_share, min_pages))
    whole = F.split(F.col(f"row.{text}"), "\n")
    gone = F.array_intersect(F.transform(whole, lambda x: F.xxhash64(x)), F.col("frequent"))
    marked = beside.select("row", whole.alias("whole"), F.when(F.col("frequent").isNotNull(), gone).alias("gone"))
    rest = F.when(F.size("gone") > 0, F.filter("whole", lambda x: ~F.array_contains("gone", F.xxhash64(x)))).otherwise(F.col("whole"))
    return marked.select("row", "whole", rest.alias("lines")).select(
        "row", "lines", F.coalesce(F.size("whole") - F.size("lines"), F.lit(0)).alias("n_dropped"))


def without_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", max_share: float = MAX_SHARE,
                        min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines taken out of their text; every row stays, all other columns as they were.

    Null texts stay null, repeated rows lose the same lines, and a page of boilerplate only becomes empty.
    """
    marked = marked_pages(pages, host, text, max_share, min_pages)
    return marked.select(*[F.array_join("lines", "\n").alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
                           for c in pages.columns])


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` without the lines that its source repeats, and how many were dropped."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return marked_pages(docs).select("row.doc_id", "row.source", "n_dropped", F.array_join("lines", "\n").alias("text"))
