import zlib

import numpy as np
from texts import frame, prose

from wardlens.llm import quality_classifier as quality


def corpus(n):
    # Made-up documents: prose, and one word typed again and again.
    good = [(2 * i, prose(i, 60), None, None, None, None) for i in range(n)]
    poor = [(2 * i + 1, f"{prose(-i - 1, 3)} " * 20 + f"{prose(9000 + i, 1)} " * 40, None, None, None, None) for i in range(n)]
    return good + poor


def test_held_out_documents_are_told_apart(spark):
    docs = frame(spark, corpus(150))
    labels = spark.createDataFrame([(r[0], 1 - r[0] % 2) for r in corpus(150)] + [(None, 1), (4, None), (8, 0), (8, 1)],
                                   "doc_id long, quality int")
    known = quality.known_quality(labels)
    assert not {r.doc_id for r in known.collect()} & {None, 8, *(i for i in range(300) if zlib.crc32(str(i).encode()) % 4 == 2)}
    weights = quality.fitted_weights(docs, known)
    scores = [r for r in quality.with_scores(docs, weights).withColumn("out", quality.held_out()).collect() if r.out]
    assert len(scores) > 50
    assert sum((r.score >= quality.GOOD) == (r.doc_id % 2 == 0) for r in scores) > 0.95 * len(scores)
    few = quality.fitted_weights(docs, known, most=40)
    assert few.any() and (few != weights).any()


def test_odd_texts_and_missing_labels_have_defined_scores(spark):
    docs = frame(spark)
    none = quality.fitted_weights(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.with_scores(docs, none).collect()} == {0.5}
    weights = none + np.float32(3)
    got = quality.with_scores(docs, weights).join(docs, "doc_id", "left").collect()
    assert all(r.score == 0.5 for r in got if r.doc_id in (0, 1, 2)) and all(0 <= r.score <= 1 for r in got)
    assert quality.with_scores(frame(spark, []), weights).count() == 0


def test_features_do_not_depend_on_neighbouring_texts():
    texts = ["two words", "", "Two  words!! 42", "again again again", "x" * 5000, "é è"]
    features, values, first = quality.ngram_features([t.encode() for t in texts])
    for i, t in enumerate(texts):
        alone, weights, _ = quality.ngram_features([t.encode()])
        assert (features[first[i]:first[i + 1]] == alone).all() and np.allclose(values[first[i]:first[i + 1]], weights)
        assert not len(alone) or np.isclose((weights ** 2).sum(), 1)
