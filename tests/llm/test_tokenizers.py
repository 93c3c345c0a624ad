"""Encoding and token counts against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm import piece_encoding
from fleetscope.llm.piece_encoding import PieceEncoder, encode_texts
from fleetscope.llm.tables import load_text_table, tokenizer_path
from fleetscope.llm.token_counts import TokenCounter, count_tokens

PIECES = tokenizer_path("piece_bpe_32k.model")
BYTES = tokenizer_path("byte_bpe_50k.json")

# Made-up odd texts: controls, marks, special strings, runs and long words.
ODD = ["", " ", "   ", "a", " a  b ", "\n\n\t x", "aaaaaaaaaaaaaaaaaaaaa", "<s>hi</s><unk><0x0A>",
       "x<|endoftext|>y <|endoftext|>", "▁▁a▁", "日本語のテキスト", "naïve café é",
       "🙂🙂 👩‍👩‍👧", "it's they'LL we've", "12345 67.89", " " * 40 + "z", " 　\x00\x7f", "=" * 700,
       "ab" * 3000, "the " * 500]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    letters = "etaoinshrdlu  \n.,'éßñABC019▁=-_"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(n)]


def sample_texts() -> list[str]:
    import pyarrow.parquet as pq
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return pq.read_table(f"{folder}/documents.parquet").column("text").to_pylist()


def test_pieces_equal_the_library():
    with open(PIECES, "rb") as file:
        encoder = PieceEncoder(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for text in ODD + random_texts(2000) + sample_texts():
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode(text), repr(text[:80])
        assert encoder.decode(ids) == library.decode(ids.tolist()), repr(text[:80])


def test_tokens_fit_if_merging_them_again_changes_nothing():
    with open(PIECES, "rb") as file:
        encoder = PieceEncoder(file.read())
    rng = random.Random(7)
    pieces = [piece for piece in encoder.starts if len(piece) < 5] + ["語", "🙂"]
    seen = set()
    for _ in range(20_000):
        pair = rng.choice(pieces), rng.choice(pieces)
        seen.add(fits := encoder.fits(*pair))
        assert fits == (encoder.merged("".join(pair))[0] == list(pair)), pair
    assert seen == {True, False}


def test_words_in_use_are_encoded_once_however_many_others_come(monkeypatch):
    monkeypatch.setattr(piece_encoding, "REMEMBERED_UNITS", 20)
    with open(PIECES, "rb") as file:
        encoder = PieceEncoder(file.read())
    encoded, tokens = [], encoder.tokens
    encoder.tokens = lambda unit: encoded.append(unit) or tokens(unit)
    for i in range(200):
        encoder.encode(f"the {i}")
    assert encoded.count("▁the") == 1
    assert len(encoder) + len(encoder.older) <= 20


def test_counts_equal_the_library():
    with open(BYTES, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    library = Tokenizer.from_file(BYTES)
    texts = ODD + random_texts(2000) + sample_texts()
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts) == expected


def test_null_texts_repeated_rows_and_clashing_columns(spark):
    rows = [(1, None, 7), (1, None, 7), (2, "", 7), (3, "to be", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sorted((r["doc_id"], len(r["ids"]), r["decoded"])
                 for r in encode_texts(docs, PIECES).collect())
    assert got == [(1, 0, ""), (1, 0, ""), (2, 0, ""), (3, 2, "to be")]
    counted = count_tokens(docs.withColumn("n_tokens", F.lit("x")), BYTES)
    assert sorted((r["doc_id"], r["ids"], r["n_tokens"]) for r in counted.collect()) == [
        (1, 7, 0), (1, 7, 0), (2, 7, 0), (3, 7, 2)]


@pytest.mark.parametrize("add", [lambda d: encode_texts(d, PIECES),
                                 lambda d: count_tokens(d, BYTES)])
def test_empty_table(spark, tables_small, add):
    assert add(load_text_table(spark, tables_small).limit(0)).count() == 0
