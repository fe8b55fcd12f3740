"""Made-up documents for the tests: nulls, empty and long texts, copies and clashing column names."""

import random

SCHEMA = "doc_id long, text string, source string, n_tokens string, row string, label string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = ["an", "the", "ti", "on", "re", "wh", "st", "É", "ou", "ß", "er", "q"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def documents() -> list[tuple]:
    base, passage = prose(1, 300), prose(2, 60)
    changed = base.split(" ")
    changed[150] = "different"
    texts = [None, "", " \n\t ", "word", "a b c", base, base, " ".join(changed), passage + " " + prose(3, 80),
             prose(4, 90) + "\n" + passage, "same line\n" * 40, prose(5, 9000), "é" * 450, "x" * 199, "y" * 201,
             "don't <|endoftext|> STOP  twice\x1c and ½ 漢字 ΣΑΣ İ"]
    rows = [(i, t, "site" if i % 3 else None, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[5], (3, "another text under a repeated id", None, None, None, None),
            (None, prose(6, 70), "site", None, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
