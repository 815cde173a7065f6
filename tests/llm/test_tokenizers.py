"""Token counts, ids and decoded texts against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm.bpe import decode_documents, encode_documents
from shelfwise.llm.token_counts import count_tokens
from tests.llm.texts import ODD_TEXTS, documents, prose

ALPHABET = [
    "a", "B", "the", "ing", " ", "  ", "\t", "\n", "\r\n", " ", "　", "​", "▁", "'s", "'", "’ll", "1", "23", ".", "...", "é",
    "é", "́", "ß", "İ", "漢", "한국", "ﬁ", "😀", "👨‍👩‍👧", "\x00", "\x1c", "\x85", "﻿", "�", "<s>", "</s>", "<unk>",
    "<|endoftext|>", "<|startoftext|>", "<|", "<0x0A>", "_", "-", "@", "Ω", "ͅ",
]


def texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    mixed = ["".join(rng.choices(ALPHABET, k=rng.randrange(1, 120))) for _ in range(n)]
    return [*ODD_TEXTS, *mixed, prose(rng, 3_000), prose(rng, 50)]


@pytest.fixture(scope="module")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_those_of_whole_texts(spark, piece_model):
    model = SentencePieceProcessor(model_file=piece_model)
    some = texts(1, 1_500)
    rows = count_tokens(documents(spark, list(enumerate(some))).withColumn("n_bytes", F.lit("old")), piece_model)
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows.collect()}
    assert found == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(some)}


@pytest.mark.parametrize("part_chars", [48, 500])
def test_ids_and_decoded_texts_equal_those_of_whole_texts(spark, word_tokenizer, part_chars):
    library = Tokenizer.from_file(word_tokenizer)
    library.no_padding()
    library.no_truncation()
    some = texts(2, 1_500)
    docs = documents(spark, list(enumerate(some))).withColumn("token_ids", F.lit("old"))
    encoded = encode_documents(docs, word_tokenizer, part_chars=part_chars, decode=part_chars > 48)
    found = (encoded if part_chars > 48 else decode_documents(encoded, word_tokenizer)).collect()
    assert len(found) == len(some)
    for row in found:
        ids = library.encode(some[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids, repr(some[row.doc_id])
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)


def test_empty_tables_stay_empty(spark, piece_model, word_tokenizer):
    none = documents(spark, [])
    assert count_tokens(none, piece_model).collect() == []
    assert decode_documents(encode_documents(none, word_tokenizer), word_tokenizer).collect() == []
