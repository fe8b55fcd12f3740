"""Byte-level BPE encoding on the executors."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The byte behind each printable character of a byte-level vocabulary file."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def ship_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text (a few MB, whatever the corpus) for all executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class ByteEncoder:
    """Encodes texts as the tokenizers library does when it adds no special tokens of its own."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=special)

    def ids(self, text: str | None) -> np.ndarray:
        """Token ids of a text (null: none); special tokens written in the text count as such."""
        if not text:
            return np.empty(0, np.uint32)
        return self._encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def byte_encoder(tokenizer_json: str) -> ByteEncoder:
    """One encoder per Python worker, kept between tasks."""
    return ByteEncoder(tokenizer_json)
