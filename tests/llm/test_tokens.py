import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from texts import documents, frame
from tokenizers import Tokenizer

from wardlens.llm import bpe, token_counts, token_files
from wardlens.llm.common import tokenizer_file

WORD, BYTE = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")


def expected_ids(path):
    encode = Tokenizer.from_file(path)
    return [(d[0], encode.encode(d[1] or "", add_special_tokens=False).ids) for d in documents()]


def test_forced_boundaries_give_the_librarys_ids_and_text(spark):
    library = Tokenizer.from_file(WORD)
    want = sorted(((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                    hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())
                   for i, ids in expected_ids(WORD)), key=str)
    assert sorted(map(tuple, bpe.token_digests(frame(spark), WORD).collect()), key=str) == want
    assert bpe.token_digests(frame(spark, []), WORD).count() == 0


def test_fragments_are_cut_where_no_token_joins_two_bytes():
    with open(WORD, encoding="utf-8") as f:
        encoder = bpe.ForcedBoundaryBPE(f.read())
    assert encoder.fragments("the") == ["the"]
    cut = encoder.fragments("theqzxjthe")
    assert len(cut) > 1 and "".join(cut) == "theqzxjthe"


def test_encoded_texts_keep_the_other_columns(spark):
    rows = bpe.encode_texts(frame(spark), WORD, ids="label")
    assert rows.columns == ["doc_id", "text", "source", "n_tokens", "row", "label"]
    assert sorted(len(r.label) for r in rows.collect()) == sorted(len(ids) for _, ids in expected_ids(WORD))


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(frame(spark), path, BYTE)
    got = sorted((tuple(r) for r in token_files.token_positions(token_files.read_tokens(spark, path)).collect()),
                 key=lambda r: r[1])
    ids = {}
    for i, found in expected_ids(BYTE):
        ids.setdefault((i, len(found) + 1), zlib.crc32(np.array([*found, 2], "<u4").tobytes()))
    start = 0
    for doc_id, begin, n, crc in got:
        assert begin == start and ids[doc_id, n] == crc
        start += n
    named = [r[0] for r in got if r[0] is not None]
    assert named == sorted(named) and len(got) == len(documents())


def test_reading_a_few_documents_filters_in_the_scan(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(frame(spark), path, BYTE)
    few = token_files.read_tokens(spark, path, doc_ids=[4, 7])
    assert sorted(r.doc_id for r in few.collect()) == [4, 7]
    assert "PushedFilters: [In(doc_id, [4,7])]" in few._jdf.queryExecution().executedPlan().toString()
    token_files.write_tokens(frame(spark, []), str(tmp_path / "none"), BYTE)
    assert token_files.token_positions(token_files.read_tokens(spark, str(tmp_path / "none"))).count() == 0


def test_suffix_sums_answer_every_limit(spark):
    lengths = [len(ids) for _, ids in expected_ids(BYTE)]
    sums = token_counts.context_limits(token_counts.length_histogram(token_counts.encoded_lengths(frame(spark), BYTE)))
    rows = {r.n_tokens: r for r in sums.collect()}
    assert {n: r.n_docs for n, r in rows.items()} == Counter(lengths)
    for limit, r in rows.items():
        assert r.docs_from == sum(n >= limit for n in lengths) and r.tokens_from == sum(n for n in lengths if n >= limit)
        assert r.tokens_within == sum(min(n, limit) for n in lengths)
        assert r.share_within == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    wanted = [0, 7, 100, 10 ** 6]
    answers = {r.context_limit: (r.docs_cut, r.tokens_within) for r in token_counts.tokens_at_limits(sums, wanted).collect()}
    assert answers == {c: (sum(n > c for n in lengths), sum(min(n, c) for n in lengths)) for c in wanted}
    median = token_counts.length_quantiles(sums, [0.5]).first().n_tokens
    assert median == sorted(lengths)[(len(lengths) + 1) // 2 - 1]


def test_suffix_sums_per_group_keep_null_groups(spark):
    lengths = token_counts.encoded_lengths(frame(spark), BYTE, by=["source"])
    sums = token_counts.context_limits(token_counts.length_histogram(lengths, ["source"]), ["source"])
    totals = {(r.source, r.docs_total) for r in sums.collect()}
    assert totals == set(Counter(d[2] for d in documents()).items())
