"""Mixing documents to target domain weights with soft membership.

A classifier fitted on a labelled table predicts how likely each document
belongs to each domain. Every document then gets a rate, the number of times it
should be read, so that the expected tokens per domain match the targets. Rates
lie between 0 and a bound. Only documents of scarce domains may be read more than
once, and those of doubtful membership hardly so: a domain that is nearly gone is
not filled up with documents that merely resemble it, and what its target then
lacks is reported. The rates minimize the squared distance to the targets by projected gradient steps; each
step needs one sum per domain over all documents.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.common import read_table, stored

MAX_LABELLED = 20_000
VOCABULARY = 20_000
MIN_DOCUMENTS = 5
STEPS = 60
CLOSE = 3e-4
MOST_READS = 2.0  # how often one document may be read at most
# Shares of the tokens to read, by domain.
TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}
UNWANTED = "toxic"  # never read, whatever its target
DRAWS = 1 << 30

log = logging.getLogger(__name__)


class Mixture(NamedTuple):
    """``rate`` of each document as an expression of its probabilities ``p``, and the share of all tokens read that
    each domain reaches."""

    rate: Column
    shares: list[float]


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """Text and domain (good, poor or toxic) of about ``most`` labelled documents, chosen by a hash of their id.

    With fewer labels all are taken. A document whose labels contradict each other
    is left out; null labels don't count.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    named = (labels.select("doc_id", domain.alias("domain")).filter("doc_id IS NOT NULL AND domain IS NOT NULL")
             .groupBy("doc_id").agg(F.min("domain").alias("domain"), F.max("domain").alias("_other"))
             .filter("domain = _other").drop("_other"))
    share = min(1.0, most / max(1, named.count()))
    chosen = named.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain")


def fit_domains(labelled: DataFrame, domains: list[str]) -> PipelineModel | None:
    """A multinomial classifier of texts by their words and symbols; probabilities follow the order of ``domains``.

    Null when the labelled rows hold fewer than two domains or no words at all.
    """
    number = F.lit(None).cast("double")
    for i, name in enumerate(domains):
        number = F.when(F.col("domain") == name, float(i)).otherwise(number)
    rows = stored(labelled.select(F.coalesce("text", F.lit("")).alias("_text"), number.alias("_domain"))
                  .filter("_domain IS NOT NULL"), "labelled")
    n, n_domains, wordy = rows.agg(F.count(F.lit(1)), F.count_distinct("_domain"), F.max(F.col("_text").rlike(r"\S"))).first()
    if n_domains < 2 or not wordy:
        return None
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"\p{L}+|[^\p{L}\s]+", gaps=False),
        CountVectorizer(inputCol="_tokens", outputCol="_counts", vocabSize=VOCABULARY, binary=True,
                        minDF=MIN_DOCUMENTS if n >= 100 * MIN_DOCUMENTS else 1),
        LogisticRegression(featuresCol="_counts", labelCol="_domain", probabilityCol="_odds", family="multinomial",
                           maxIter=60, regParam=0.002, elasticNetParam=0.5),
    ]).fit(rows)


def memberships(docs: DataFrame, model: PipelineModel | None, domains: list[str], text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), n_tokens and the domain probabilities p of each whole text.

    Without a model every domain is equally likely. A null text counts as empty.
    A domain that no labelled row had gets probability 0.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    if model is None:
        words = F.filter(F.split("_text", r"\s+"), lambda w: w != "")
        return rows.select("row", F.size(words).cast("double").alias("n_tokens"),
                           F.array(*[F.lit(1.0 / len(domains))] * len(domains)).alias("p"))
    p = vector_to_array("_odds")
    return model.transform(rows).select("row", F.size("_tokens").cast("double").alias("n_tokens"), F.array(
        *[F.coalesce(F.get(p, F.lit(i)), F.lit(0.0)) for i in range(len(domains))]).alias("p"))


def fitted_rates(members: DataFrame, weights: list[float], most: float = MOST_READS, steps: int = STEPS) -> Mixture:
    """Rates that bring the expected tokens of each domain closest to its weight.

    The domain of the largest weight (of the most tokens, if equal) sets the scale:
    its documents are read once at most, those of other domains ``most`` times. The
    bound of a document is the mean of these bounds under its probabilities. Each domain's miss
    counts relative to its own tokens. Documents with equal probabilities get equal
    rates, whatever their length. An empty table leaves all rates at 1.
    """
    k = range(len(weights))
    p = [F.col("p")[i] for i in k]
    found = np.array(members.agg(*[F.sum(F.col("n_tokens") * p[i]) for i in k]).first(), float)
    tokens = np.nansum(found)
    if not tokens:
        return Mixture(F.lit(1.0), [0.0 for _ in k])
    main = max(k, key=lambda i: (weights[i], found[i]))
    wanted = np.array(weights) / weights[main] * found[main] / tokens
    bound = most - (most - 1) * p[main]

    moved, before = np.zeros(len(weights)), None
    for _ in range(steps):
        # All steps so far add up before the bounds apply, so the expression never grows.
        free = sum((p[i] * float(moved[i]) for i in k), F.lit(1.0))
        rate = F.least(bound, F.greatest(F.lit(0.0), free))
        weight = F.when((free > 0) & (free < bound), F.col("n_tokens")).otherwise(0.0)
        sums = members.agg(*[F.sum(F.col("n_tokens") * p[i] * rate) for i in k],
                           *[F.sum(weight * p[i] * p[j]) for i in k for j in k]).first()
        reached, shared = np.array(sums[:len(weights)]) / tokens, np.array(sums[len(weights):]).reshape(len(weights), -1) / tokens
        if np.abs(reached - wanted).max() < CLOSE or before is not None and np.abs(reached - before).max() < CLOSE / 10:
            break
        # Documents at a bound don't answer to a step; the diagonal keeps it finite when few others are left.
        moved = moved - np.linalg.solve(shared + np.diag(0.02 * found / tokens + 1e-9), reached - wanted)
        before = reached
    return Mixture(rate, (reached / max(reached.sum(), 1e-12)).tolist())


def missed_targets(shares: dict[str, float], targets: dict[str, float], tolerance: float = 0.005) -> dict[str, tuple[float, float]]:
    """The domains whose share of the tokens read is further from its target than ``tolerance``: (target, share)."""
    total = sum(targets.values())
    return {d: (w / total, shares[d]) for d, w in targets.items() if abs(shares[d] - w / total) > tolerance}


def mixed(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, unwanted: str = UNWANTED,
          doc_id: str = "doc_id", text: str = "text", most: float = MOST_READS) -> DataFrame:
    """The rows of ``docs``, each as often as its fitted rate says, ``most`` times at most; columns as they were.

    Documents that more likely than not belong to the domain ``unwanted`` go,
    however many there are. Rates are fitted to the targets of the other domains
    over the documents left; targets out of reach are logged as a warning. A row comes
    as many times as its rate's whole part says, and once more with the fraction as
    probability, drawn by a hash of id and text. Null and empty texts count as no
    tokens; repeated rows fare alike. Labels that tell nothing apart leave every row as it is.
    """
    targets = targets or TARGETS
    domains = list(targets)
    model = fit_domains(labelled, domains)
    if model is None:
        return docs
    members = stored(memberships(docs, model, domains, text), "memberships")
    if unwanted in targets:
        out = F.col("p")[domains.index(unwanted)]
        rest = [F.col("p")[i] / (1 - out) for i, d in enumerate(domains) if d != unwanted]
        members = members.filter(out <= 0.5).select("row", "n_tokens", F.array(*rest).alias("p"))
    wanted = {d: w for d, w in targets.items() if d != unwanted}
    mixture = fitted_rates(members, list(wanted.values()), most)
    for domain, (target, share) in missed_targets(dict(zip(wanted, mixture.shares)), wanted).items():
        log.warning("domain %s gets %.3f of the tokens instead of %.3f: no document is read more than %g times",
                    domain, share, target, most)
    draw = (F.pmod(F.xxhash64(f"row.{doc_id}", f"row.{text}"), F.lit(DRAWS)) + 0.5) / DRAWS
    times = F.floor(mixture.rate + draw).cast("int")
    return members.select("row", F.explode(F.array_repeat(F.lit(0), times)).alias("_time")).select("row.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Domain probabilities and rate of every document of ``documents``; ``labels`` names the domains."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    domains = list(TARGETS)
    model = fit_domains(labelled_documents(docs, read_table(spark, folder, "labels")), domains)
    members = stored(memberships(docs, model, domains).select("row.doc_id", "n_tokens", "p"), "memberships")
    rate = fitted_rates(members, list(TARGETS.values())).rate
    return members.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"),
                          *[F.col("p")[i].alias(f"p_{d}") for i, d in enumerate(domains)], rate.alias("rate"))
