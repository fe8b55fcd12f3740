"""BPE encoding and decoding by forced boundaries.

A merge only ever produces vocabulary tokens, so two neighbouring bytes that
occur side by side in no token can never end up in one: the text is certain to
be cut between them. White space and the split pattern force further cuts. The
fragments between cuts are encoded independently and their ids concatenated.
Words repeat, so each worker remembers the ids of those it met first.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlens.llm.byte_tokens import byte_alphabet, ship_tokenizer
from wardlens.llm.common import in_slices, read_table, tokenizer_file

REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 40
# Below this character none combines with another, so lower case is all that normalization changes.
END_OF_LATIN = "\u0250"
CHANGING_LENGTH = "\u0130"  # its lower case is two characters
# Characters at which str.split() cuts although they are not white space to the vocabulary's pattern.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")


class ForcedBoundaryBPE(dict):
    """Encoder and decoder of one vocabulary; as a dict, it maps a raw word to its ids (bytes)."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        model, self._end = spec["model"], spec["model"]["end_of_word_suffix"] or ""
        whole = Tokenizer.from_str(tokenizer_json)
        self._normalize, self._split = whole.normalizer.normalize_str, whole.pre_tokenizer.pre_tokenize_str
        self._pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._shown = {b: c for c, b in byte_alphabet().items()}
        self._known: dict[str, bytes] = {}
        self._last = whole.model
        spec["model"] = model | {"end_of_word_suffix": None}
        self._inner = Tokenizer.from_str(json.dumps(spec)).model
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = [t for t, _ in sorted((model["vocab"] | self.special).items(), key=lambda x: x[1])]
        bare = (t.removesuffix(self._end) for t in model["vocab"] if t not in self.special)
        joined = {t[i:i + 2] for t in bare for i in range(len(t) - 1)}
        letters = sorted(byte_alphabet())
        apart = {a: "".join(re.escape(b) for b in letters if a + b not in joined) for a in letters}
        self._cut = re.compile("|".join(f"{re.escape(a)}(?=[{b}])" for a, b in apart.items() if b))

    def fragments(self, piece: str) -> list[str]:
        """``piece`` (in the vocabulary's byte alphabet) cut wherever no token holds both neighbours."""
        cuts = [m.end() for m in self._cut.finditer(piece)]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])] if cuts else [piece]

    def _pieces(self, word: str) -> list[str]:
        """The pieces that the vocabulary's normalizer and split pattern make of a word, in its byte alphabet."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        if max(word) < END_OF_LATIN and CHANGING_LENGTH not in word:  # no normalization but the case
            return [p if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(self._shown)
                    for p in self._pattern.findall(word.lower())]
        return [piece for piece, _ in self._split(self._normalize(word))]

    def _encode_piece(self, piece: str) -> bytes:
        *inner, last = self.fragments(piece)
        ids = [t.id for fragment in inner for t in self._inner.tokenize(fragment)]
        return array("I", ids + [t.id for t in self._last.tokenize(last)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        parts = []
        for piece in self._pieces(word) if word else ():
            ids = self._known.get(piece)
            if ids is None:
                ids = self._encode_piece(piece)
                if len(self._known) < REMEMBERED_WORDS and len(piece) <= LONGEST_REMEMBERED:
                    self._known[piece] = ids
            parts.append(ids)
        found = b"".join(parts)
        if len(self) < REMEMBERED_WORDS and len(word) <= LONGEST_REMEMBERED:
            self[word] = found
        return found

    def _plain(self, text: str) -> bytes:
        words = regex.split(r"\s+", text) if SEPARATOR_CONTROLS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text (null: none) as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not any(s in text for s in self.special):
            return self._plain(text)
        return b"".join(array("I", [self.special[p]]).tobytes() if p in self.special else self._plain(p)
                        for p in self._at_special.split(text))

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, joined by blanks; word ends stay marked, special tokens stay in."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def forced_boundary_bpe(tokenizer_json: str) -> ForcedBoundaryBPE:
    """One encoder per Python worker, kept between tasks."""
    return ForcedBoundaryBPE(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of its whole texts in the array column ``ids`` (null or empty text: no ids).

    A column named like ``ids`` is replaced; all others stay as they are.
    """
    shipped = ship_tokenizer(docs.sparkSession, tokenizer)
    kept = docs.drop(ids) if ids != text else docs
    rows = kept.withColumn(ids, F.col(text))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        one = forced_boundary_bpe(shipped.value).encode
        found = [memoryview(one(t)).cast("i").tolist() for t in batch.columns[-1].to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.int32()))],
                                          names=batch.schema.names)

    schema = rows.withColumn(ids, F.array().cast("array<int>")).schema
    return rows.mapInArrow(in_slices(encode, ids), schema)


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens and fingerprints of its ids and of the text decoded from them.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (UTF-8), both in lowercase hex. Repeated rows give
    repeated results; an empty table gives none.
    """
    shipped = ship_tokenizer(docs.sparkSession, tokenizer)

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = forced_boundary_bpe(shipped.value)
        n, of_ids, of_text = [], [], []
        for text in batch.column("text").to_pylist():
            ids = bpe.encode(text)
            n.append(len(ids) // 4)
            of_ids.append(hashlib.sha256(ids).hexdigest())
            of_text.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(of_ids, pa.string()),
                                           pa.array(of_text, pa.string())],
                                          names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        in_slices(digest, "text"), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_bpe_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every whole text of ``documents`` with the word-end vocabulary."""
    return token_digests(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
