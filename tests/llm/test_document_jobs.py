"""The jobs over a tables folder, column by column, against plain Python or the
library whose results they must equal."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from fleetscope.llm import exact_dedup, near_dedup, piece_encoding, substring_dedup, token_counts
from fleetscope.llm.tables import load_text_table
from tests.llm.test_near_dedup import shingles
from tests.llm.test_substring_dedup import brute_force as without_repeats


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, tables_small):
    return {r["doc_id"]: r["text"] for r in load_text_table(spark, tables_small).collect()}


def rows(df, *columns):
    assert df.columns[:len(columns)] == list(columns)
    return sorted(tuple(r)[:len(columns)] for r in df.collect())


def test_documents_without_repeats(spark, tables_small, texts):
    got = rows(substring_dedup.documents_without_repeats(spark, tables_small),
               "doc_id", "n_words", "n_removed", "kept_sha256")
    assert got == [(*r[:3], sha(r[3])) for r in without_repeats(list(texts.items()), 50)]


def test_document_copies(spark, tables_small, texts):
    alike = {}
    for i, t in texts.items():
        alike.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), []).append(i)
    assert rows(exact_dedup.document_copies(spark, tables_small),
                "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(
        (i, min(ids), len(ids), i == min(ids), sha(t)) for t, ids in alike.items() for i in ids)


def test_document_groups(spark, tables_small, texts):
    sets = {i: shingles(t, 4) for i, t in texts.items()}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and group[i] != group[j] and a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert rows(near_dedup.document_groups(spark, tables_small),
                "doc_id", "n_shingles", "component_id", "kept") == sorted(
        (i, len(s), group[i], group[i] == i) for i, s in sets.items())


def pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_encoded_documents(spark, tables_small, texts):
    library = pieces()
    expected = []
    for i, t in texts.items():
        ids = library.encode(t or "")
        expected.append((i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    assert rows(piece_encoding.encoded_documents(spark, tables_small),
                "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected)


def test_document_token_counts(spark, tables_small, texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    expected = []
    for i, t in texts.items():
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        expected.append((i, len((t or "").encode("utf-8")), n, n > 1024))
    assert rows(token_counts.document_token_counts(spark, tables_small),
                "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(expected)


def test_the_whole_pipeline(spark, tables_small, texts):
    library = pieces()
    benchmark = [r["text"] for r in load_text_table(spark, tables_small, "benchmark").collect()]
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, tables_small).collect()}
    assert 100 < len(found) < len(texts)
    kept = [texts[i] for i in found]
    assert len({re.sub(r"\s+", " ", t) for t in kept}) == len(kept)
    assert not any(item in t for t in kept for item in benchmark)
    for i, r in found.items():
        assert r["ids"] == library.encode(texts[i]) and r["decoded_sha256"] == sha(library.decode(r["ids"]))
