"""Token counts of byte-level BPE without encoding text by text.

Texts are cut into pre-tokens by the tokenizer's split pattern. The distinct
pre-tokens that a worker has not met yet lie end to end in one numpy array of
token ids. In each round every sequence finds its own lowest-ranked pair of
neighbours and merges all its places at once; the rounds end when no
sequence has a mergeable pair. What is left of a sequence is its token count.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.tables import load_text_table, tokenizer_path, with_text_columns

# The split pattern of byte-level BPE tokenizers with `use_regex`.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED_PRETOKENS = 500_000
CONTEXT_LIMIT = 1024


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    printable Latin-1 bytes stand for themselves, the others are numbered
    from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the tokenizer file's own library would give them."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        pre, model = spec["pre_tokenizer"], spec["model"]
        if (model["type"] != "BPE" or spec["normalizer"] or pre["type"] != "ByteLevel"
                or pre["add_prefix_space"] or not pre["use_regex"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"]
                       for t in spec["added_tokens"])):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        vocab = model["vocab"]
        self.byte_ids = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.base = max(vocab.values()) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or the number of merges where there is none."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], len(self.keys))

    def merge(self, sequences: list[bytes]) -> np.ndarray:
        """Token count of each byte sequence."""
        lengths = np.array([len(s) for s in sequences], np.int64)
        counts = lengths.copy()
        ids = self.byte_ids[np.frombuffer(b"".join(sequences), np.uint8)]
        owner = np.repeat(np.arange(len(sequences)), lengths)
        none = len(self.keys)
        while len(ids) > 1:
            ranks = self.pair_ranks(ids[:-1], ids[1:])
            ranks[owner[:-1] != owner[1:]] = none
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(np.r_[ranks, none], first)
            size = np.diff(np.r_[first, len(ids)])
            chosen = (ranks == np.repeat(lowest, size)[:-1]) & (ranks < none)
            # In a run of overlapping places (a a a) every second one merges.
            at = np.flatnonzero(chosen)
            run_start = np.r_[True, np.diff(at) != 1][:len(at)]
            place = np.arange(len(at))
            since = place - np.maximum.accumulate(np.where(run_start, place, 0))
            at = at[since % 2 == 0]
            ids[at] = self.made[ranks[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            counts -= np.bincount(owner[at], minlength=len(counts))
            # Sequences without a mergeable pair are done and leave the array.
            keep &= np.repeat(lowest < none, size)
            ids, owner = ids[keep], owner[keep]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of texts; a special token's string counts as one token."""
        found, extra = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            extra.append(len(parts) - 1)
            found.append([p for part in parts for p in SPLIT.findall(part)])
        if len(self.known) > REMEMBERED_PRETOKENS:
            self.known.clear()
        new = list({p for tokens in found for p in tokens if p not in self.known})
        if new:
            self.known.update(zip(new, self.merge([p.encode() for p in new]).tolist()))
        return [n + sum(map(self.known.__getitem__, tokens))
                for n, tokens in zip(extra, found)]


@functools.lru_cache(maxsize=2)
def _counter(tokenizer: str) -> TokenCounter:
    return TokenCounter(tokenizer)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add `n_tokens` (long) for column `text`.

    A null or empty text has 0 tokens. Other columns pass through; a column
    named `n_tokens` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    def compute(texts: list) -> list[pa.Array]:
        return [pa.array(_counter(tokenizer).count([t or "" for t in texts]), pa.int64())]

    return with_text_columns(docs, text, [T.StructField("n_tokens", T.LongType())], compute)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the
    context length of 1,024 tokens."""
    docs = load_text_table(spark, tables).select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"))
