import re
from collections import Counter

import regex
from texts import documents, frame, prose

from wardlens.llm import line_dedup, mixing, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_measures_match_a_plain_count(spark):
    got = quality_rules.judged(frame(spark), order=list(quality_rules.RULES)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((d[0], *measures(d[1])) for d in documents()), key=str)


def kept_by_hand(text):
    """The further rules, for a text that passes the base check."""
    words = WORD.findall(text)
    n_words, chars, symbols, repeated, _, _ = measures(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    capitals = len(regex.findall(r"\p{Lu}", text))
    lettered = sum(bool(regex.search(r"\p{L}", w)) for w in words)
    return (3 * n_words <= chars <= 10 * n_words and 10 * symbols <= n_words and 2 * repeated <= len(lines)
            and 10 * capitals <= 4 * chars and 10 * lettered >= 7 * n_words)


def test_verdicts_match_rules_applied_by_hand(spark):
    # Made-up junk of each kind beside prose.
    texts = [prose(k, 120) for k in range(6)] + [prose(7, 80).upper(), " | ".join(prose(8, 80).split()), " ".join("12 " + w for w in prose(9, 80).split()),
                                                 prose(10, 70) + "\nx" * 90, "a b " + " ".join(prose(11, 400).replace("the", "")[i::40][:2] for i in range(90))]
    rows = documents() + [(500 + i, t, None, None, None, None) for i, t in enumerate(texts)]
    want = sorted(((r[0], not measures(r[1])[5] and kept_by_hand(r[1])) for r in rows), key=str)
    got = quality_rules.judged(frame(spark, rows)).select("row.doc_id", "kept").collect()
    assert sorted(map(tuple, got), key=str) == want and len({k for _, k in want}) == 2


def test_the_order_of_rules_changes_no_verdict(spark):
    # Made-up junk: capitals, symbols, and a clean text.
    rows = [(1, prose(1, 80).upper(), None, None, None, None), (2, " | ".join(prose(2, 80).split()), None, None, None, None),
            (3, prose(3, 80), None, None, None, None)]
    docs = frame(spark, rows)
    names = list(quality_rules.RULES)
    assert sorted(quality_rules.rule_order(docs, quality_rules.RULES)) == sorted(names)
    for order in (names, names[::-1]):
        kept = quality_rules.judged(docs, order=order).where("kept").select("row.doc_id").collect()
        assert [r.doc_id for r in kept] == [3]
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(frame(spark, [])).count() == 0


def test_lines_of_many_pages_go_and_the_rest_stays(spark):
    rows = [(i, f"{prose(i, 5)}\nall rights reserved\n{prose(i + 100, 5)}", host, None, None, None)
            for host in ("hot", None) for i in range(30)]
    rows += [(900 + i, "all rights reserved\nunique", "small", None, None, None) for i in range(3)]
    rows += [(990, None, "hot", None, None, None), (991, "", "hot", None, None, None)]
    docs = frame(spark, rows)
    cleaned = line_dedup.without_boilerplate(docs)
    assert cleaned.columns == docs.columns
    want = [(i, t if t is None or h == "small" else t.replace("all rights reserved\n", ""), h) for i, t, h, *_ in rows]
    assert sorted(map(tuple, cleaned.select("doc_id", "text", "source").collect()), key=str) == sorted(want, key=str)
    assert line_dedup.without_boilerplate(frame(spark, [])).count() == 0


def test_a_small_host_loses_the_footer_of_all_its_pages(spark):
    rows = [(i, f"{prose(i, 12)}\nall rights reserved", host, None, None, None)
            for host, n in (("three", 3), ("nine", 9), ("two", 2)) for i in range(n)]
    cleaned = line_dedup.without_boilerplate(frame(spark, rows)).select("doc_id", "text", "source").collect()
    want = [(i, t if h == "two" else t.removesuffix("\nall rights reserved"), h) for i, t, h, *_ in rows]
    assert sorted(map(tuple, cleaned)) == sorted(want)


def test_copies_of_an_article_keep_their_text(spark):
    article = "\n".join(prose(k, 12) for k in range(12))
    texts = [article] * 15 + [f"{prose(700, 90 + i)}\n{prose(800 + i, 8)}" for i in range(15)]
    near = [f"{article}\n{prose(900 + i, 6)}" for i in range(15)]
    rows = [(i, t, host, None, None, None) for host, page in (("exact", texts), ("near", near + texts[15:])) for i, t in enumerate(page)]
    cleaned = line_dedup.without_boilerplate(frame(spark, rows)).select("doc_id", "text", "source").collect()
    assert sorted(map(tuple, cleaned)) == sorted((i, t, h) for i, t, h, *_ in rows)


def test_copies_lose_the_footer_of_their_site_and_nothing_else(spark):
    article = "\n".join(prose(k, 12) for k in range(12))
    copies = [f"{article}\n{prose(900 + i, 4)}\nall rights reserved" for i in range(40)]
    pages = [f"{prose(2000 + i, 60)}\nall rights reserved" for i in range(40)]
    rows = [(i, t, "site", None, None, None) for i, t in enumerate(copies + pages)]
    cleaned = line_dedup.without_boilerplate(frame(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, cleaned)) == [(i, t.removesuffix("\nall rights reserved")) for i, t, *_ in rows]


def test_shares_match_a_plain_count(spark):
    lines = [prose(k, 9) for k in range(60)]
    rows = []
    for i in range(300):  # the k-th line is on about one page in k + 2 of its site
        own = [prose(5000 + i, 80), *[x for k, x in enumerate(lines) if (i * 7919 + k * 104729) % (k + 2) == 0 and k % 4 == i % 4]]
        rows.append((i, "\n".join(own), f"site{i % 2}", None, None, None))
    want = []
    for i, t, site, *_ in rows:
        mates = [set(r[1].split("\n")) for r in rows if r[2] == site]
        want.append((i, "\n".join(x for x in t.split("\n") if sum(x in m for m in mates) <= 0.08 * len(mates))))
    cleaned = line_dedup.without_boilerplate(frame(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, cleaned)) == want and want != [r[:2] for r in rows]


def labelled(n):
    # Made-up labelled texts: one word gives the domain away.
    mark = {"good": "lovely", "poor": "blah", "toxic": "insult"}
    return [(f"{prose(i, 40)} {mark[d]} {prose(-i, 20)}", d) for i in range(n) for d in mark]


def test_rates_bring_expected_tokens_to_their_targets(spark):
    train = spark.createDataFrame(labelled(60), "text string, domain string")
    held_out = [(i, t, d, None, None, d) for i, (t, d) in enumerate(labelled(90)[180:])]
    docs = frame(spark, [*held_out, (1000, None, None, None, None, None), (1001, "", None, None, None, None)])
    domains = ["good", "poor", "toxic"]
    members = mixing.memberships(docs, mixing.fit_domains(train, domains), domains).cache()
    weights = [0.7, 0.2, 0.1]
    mixture = mixing.fitted_rates(members, weights)
    rows = members.withColumn("rate", mixture.rate).collect()
    named = [r for r in rows if r.row.label]
    right = sum(domains[max(range(3), key=lambda i: r.p[i])] == r.row.label for r in named)
    assert right > 0.9 * len(named) and all(r.rate >= 0 for r in rows)
    total = sum(r.n_tokens * r.rate for r in rows)
    for i, w in enumerate(weights):
        assert abs(sum(r.n_tokens * r.p[i] * r.rate for r in rows) / total - w) < 0.01 and abs(mixture.shares[i] - w) < 0.01


def test_mixing_drops_unwanted_domains_and_survives_missing_labels(spark):
    train = spark.createDataFrame(labelled(60), "text string, domain string")
    docs = frame(spark, [(i, t, d, None, None, None) for i, (t, d) in enumerate(labelled(80)[180:])])
    kept = mixing.mixed(docs, train)
    assert kept.columns == docs.columns and "toxic" not in {r.source for r in kept.collect()}
    assert mixing.mixed(docs, train.limit(0)).count() == docs.count()
    assert mixing.mixed(docs.limit(0), train).count() == 0
    assert mixing.mixed(frame(spark), train).columns == docs.columns


def test_a_domain_that_is_gone_is_not_made_up_from_others(spark, caplog):
    train = spark.createDataFrame(labelled(60), "text string, domain string")
    good = [(i, t, d, None, None, None) for i, (t, d) in enumerate(labelled(200)[180:]) if d == "good"]
    few = [(1000 + i, t, d, None, None, None) for i, (t, d) in enumerate(labelled(230)[600:606]) if d == "poor"]
    got = Counter(r.doc_id for r in mixing.mixed(frame(spark, good + few), train, {"good": 0.8, "poor": 0.2}, most=3).collect())
    assert all(got[r[0]] <= 3 for r in good + few) and all(got[r[0]] >= 2 for r in few)
    assert sum(got[r[0]] == 1 for r in good) > 0.95 * len(good)
    assert "domain poor gets" in caplog.text


def test_contradicting_labels_are_left_out(spark):
    docs = frame(spark, [(i, f"text {i}", None, None, None, None) for i in range(5)])
    labels = spark.createDataFrame([(0, 1, 0), (0, 1, 0), (1, 1, 0), (1, 0, 0), (2, None, 1), (3, None, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, mixing.labelled_documents(docs, labels).collect())) == [("text 0", "good"), ("text 2", "toxic")]
