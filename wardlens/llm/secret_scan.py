"""Secrets in texts: known formats, and hard-to-guess values next to credential words.

Known formats are found by pattern. Beyond them, the value assigned to a
credential word (password, token, key ...) is cut into dictionary words, dates,
repeats, keyboard walks and brute-force spans so that the number of guesses
needed is smallest. A value that still takes many guesses is a secret; a
placeholder such as "password123" is not, and neither is a quoted phrase.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.byte_tokens import ship_tokenizer
from wardlens.llm.common import in_slices, read_table, tokenizer_file

# Credential assignments, cloud access keys and long hexadecimal strings, each with its least length.
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_LEAST, ACCESS_LEAST = 12, 18
KINDS = ("assign", "access", "hex", "guess")

# Words that announce a credential, then the value, quoted or not.
CONTEXT = re.compile(r"""(?ai:passw(?:or)?d|passphrase|pwd|secret|token|api_?key|access_?key|credentials?)["']?\s{0,3}[:=]\s{0,3}"""
                     r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;<>]+))""")
HINTS = ("passw", "passphrase", "pwd", "secret", "token", "key", "credential")
# Whole values that stand for a secret kept elsewhere: ${NAME}, $NAME, {{ name }}, %s, %(name)s, %NAME%, <name>, ****.
PLACEHOLDER = re.compile(r"""(?:\$?\{{1,2}\s*[\w.-]+\s*\}{1,2}|\$[A-Z_][A-Z0-9_]*|%[sd]|%\(\w+\)s|%\w+%|<[\w\s.-]+>|\*+)[.:!?)\]}]*""")
LEAST_BITS = 45.0
SHORTEST_WORD, LONGEST_WORD = 3, 24

DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d")
DATE_BITS = math.log2(366 * 120)
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEY = {(a, b): way for row in KEY_ROWS for way, keys in ((1, row), (-1, row[::-1])) for a, b in zip(keys, keys[1:])}


def alphabet_bits(value: str) -> float:
    """Bits per character when every character of the kinds in use has to be tried."""
    size = 0
    for kind, n in ((r"[a-z]", 26), (r"[A-Z]", 26), (r"[0-9]", 10), (r"[^A-Za-z0-9]", 33)):
        size += n if re.search(kind, value) else 0
    return math.log2(max(size, 2))


class Words(NamedTuple):
    """Bits of known lowercase words, and the first three letters of each."""

    bits: dict[str, float]
    openings: frozenset[str]


def as_words(bits: dict[str, float]) -> Words:
    return Words(bits, frozenset(w[:SHORTEST_WORD] for w in bits))


def repeats(value: str, size: int) -> list[int]:
    """For each place, where the block of ``size`` characters that starts there stops repeating."""
    n = len(value)
    same, ends = 0, [0] * n
    for i in range(n - size - 1, -1, -1):  # same: how many characters from i on equal the one a block further
        same = same + 1 if value[i] == value[i + size] else 0
        ends[i] = i + size + same // size * size
    return ends


def walks(low: str) -> list[int]:
    """For each place, where a walk over neighbouring keys that starts there ends."""
    n = len(low)
    ways = [NEXT_KEY.get(pair) for pair in zip(low, low[1:])]
    ends = list(range(1, n + 1))
    for i in range(n - 2, -1, -1):
        if ways[i]:
            ends[i] = ends[i + 1] if i + 1 < n - 1 and ways[i + 1] == ways[i] else i + 2
    return ends


def guess_bits(value: str, words: Words) -> float:
    """log2 of the guesses for ``value`` under its cheapest segmentation, in time that grows with its length.

    Every further segment costs one bit for the order of attempts. An empty value costs 0.
    """
    low, n = value.lower(), len(value)
    low = low if len(low) == n else value
    per_character = alphabet_bits(value)
    typed = [(size, repeats(value, size)) for size in (1, 2, 3, 4)]  # a short block again and again
    walked = walks(low)
    best = [0.0] + [math.inf] * n
    for i in range(n):
        here = best[i] + (1.0 if i else 0.0)
        best[i + 1] = min(best[i + 1], best[i] + per_character)  # brute force goes on without a new segment
        if low[i:i + SHORTEST_WORD] in words.openings:
            for end in range(i + SHORTEST_WORD, min(n, i + LONGEST_WORD) + 1):
                bits = words.bits.get(low[i:end])
                if bits is not None:
                    best[end] = min(best[end], here + bits + (0.0 if value[i:end].islower() else 1.0))
        date = DATE.match(value, i) if value[i].isdecimal() else None
        if date:
            best[date.end()] = min(best[date.end()], here + DATE_BITS)
        for size, ends in typed:
            if ends[i] > i + size:
                best[ends[i]] = min(best[ends[i]], here + size * per_character + math.log2(ends[i] - i))
        if walked[i] - i >= 3:
            best[walked[i]] = min(best[walked[i]], here + math.log2(2 * sum(map(len, KEY_ROWS)) * (walked[i] - i)))
    return best[n]


def is_prose(value: str) -> bool:
    """Whether a quoted value is a phrase of three or more plain words, as in reported speech."""
    parts = value.split()
    return len(parts) >= 3 and all(re.sub(r"['’-]", "", p.strip(".,;:!?…()")).isalpha() for p in parts)


@lru_cache(maxsize=2)
def known_words(tokenizer_json: str) -> Words:
    """Bits of each alphabetic vocabulary entry: the log2 of its place in the vocabulary, frequent ones first."""
    vocab = json.loads(tokenizer_json)["model"]["vocab"]
    words: dict[str, float] = {}
    for token, i in vocab.items():
        word = token.removesuffix("</w>")
        if SHORTEST_WORD <= len(word) and word.isascii() and word.isalpha():
            words[word] = min(words.get(word, math.inf), math.log2(i + 2))
    return as_words(words)


def secret_spans(text: str | None, words: Words) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, ordered by start and kind. A null or empty text has none."""
    if not text:
        return []
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_LEAST]
    low = text.lower()
    if any(hint in low for hint in HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= ASSIGN_LEAST]
        known = sorted((a, b) for _, a, b in found)
        starts, reach = [a for a, _ in known], list(accumulate((b for _, b in known), max))
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            before = bisect_left(starts, end)  # known spans that begin before this value ends
            if before and reach[before - 1] > start or PLACEHOLDER.fullmatch(text, start, end) or is_prose(text[start:end]):
                continue
            if guess_bits(text[start:end], words) >= LEAST_BITS:
                found.append(("guess", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and spans, an array of (kind, start, end), of every whole text; repeated rows give repeated results."""
    shipped = ship_tokenizer(docs.sparkSession, vocabulary)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = known_words(shipped.value)
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t, words)]
                 for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(in_slices(scan, "text"), f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Secrets per document of ``documents``: counts of the known formats, their fingerprint, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents"), vocabulary or tokenizer_file("word_bpe_49k.json"))
    base = F.filter("spans", lambda s: s.kind != "guess")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
