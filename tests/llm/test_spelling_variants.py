import random
import re
from collections import Counter

from texts import frame

from wardlens.llm import spelling_variants as spelling


def edits_apart(a, b):
    """Whether one insertion, deletion or replacement makes ``a`` and ``b`` equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(counts):
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [x for x in counts if edits_apart(word, x)]
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 5 * n:
            form[word] = best
    found = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(found)


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abÿéi", k=rng.randint(5, 7))) for _ in range(150)] + ["lighthouse", "lighthose", "ligthose"]
    # Made-up texts with capitals, an accent that is not lower-cased, and words joined by other characters.
    texts = [" ".join(w.upper() if i % 7 == 0 and w.isascii() else w for w in words for _ in range(rng.choice((0, 1, 1, 6, 40))))
             for i in range(12)]
    texts += [None, "", "É-lighthouse_lighthouse9lighthouse" + "\n" + "lighthouse " * 3000, "漢字 漢字漢字漢字漢字"]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    docs = frame(spark, [(i, t, None, None, None, None) for i, t in enumerate(texts)])
    got = spelling.spelling_variants(spelling.word_counts(docs)).collect()
    assert sorted(map(tuple, got)) == by_hand(counts)
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


def test_forms_are_followed_to_the_last(spark):
    n = 12
    links = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(n)], "word string, form string")
    assert {r.root for r in spelling.followed(links).collect()} == {f"w{n}"}


def test_near_words_are_near_in_the_reduced_alphabet():
    words = ["kettle", "kettles", "ketle", "kettlé", "nettle", "a"]
    codes = dict(zip(words, spelling.reduced_codes(words).tolist()))
    owner, around = spelling.neighbourhoods(words)
    of = {w: set(around[owner == i].tolist()) for i, w in enumerate(words)}
    assert all(codes[x] in of["kettle"] for x in words[:5]) and codes["a"] not in of["kettle"]
    assert len(around) == sum(map(len, of.values()))
