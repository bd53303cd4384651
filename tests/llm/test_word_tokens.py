"""Encoding by distinct words against the tokenizer itself."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from hourglass.llm import tokenizers, word_tokens
from tests.llm.test_text_operators import DOCS, frame, odd_rows

TOKENIZER = "word_bpe_49k.json"

# Made up for the test: contractions, special tokens, combining marks, rare white space and letters that change when lower-cased.
PARTS = [
    "'s", "'S", "don't", "it's,", "<|endoftext|>", "<|ENDOFTEXT|>", "x<|startoftext|>y", "é", "́x", ",̸", "ΑΣ,", "İ", " ",
    " ", "\x0b", "\x1c", "\u0085", "123", "4,5", "a.b", "x)", "!?", "日本語", "น้ำ", "👩‍👧", "≠", "\x00", "ﬁ", "b.'t", "c'll)", ";;", "z;", "\r\n",
]


@pytest.mark.parametrize("block_bytes", [word_tokens.BLOCK_BYTES, 500])
def test_tokens_and_texts_equal_those_of_the_tokenizer(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(word_tokens, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(word_tokens, "BUCKET_BYTES", 2 * block_bytes)
    rng = random.Random(12)
    texts = ["".join(rng.choice(PARTS) + rng.choice(["", "", " ", "\n", "q"]) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts += ["", " \t", None, "word " * 5000 + "x" * 20_000]
    library = tokenizers.load_words(TOKENIZER)
    encoded = word_tokens.encode_texts(frame(spark, texts))
    digests = {r.doc_id: r for r in word_tokens.token_digests(encoded).collect()}
    got = {r.doc_id: r for r in word_tokens.decode_texts(encoded).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        assert (got[i].ids, got[i].text) == (ids, back)
        sums = sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(), sha256(back.encode()).hexdigest()
        assert tuple(digests[i])[1:] == (len(ids), *sums)


def test_odd_rows_and_an_empty_table(spark):
    got = word_tokens.encode_texts(odd_rows(spark)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, len(r.ids) > 0) for r in got) == [
        (-1, True), (1, False), (2, False), (3, False), (4, True), (5, True), (5, True)]
    assert word_tokens.decode_texts(word_tokens.encode_texts(spark.createDataFrame([], DOCS))).count() == 0
