"""Token counts and piece encoding against the SentencePiece library."""

import os
import random
from collections import Counter

import pytest
import sentencepiece

from tabloom.llm.piece_encoding import decode_pieces, encode_pieces
from tabloom.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def odd_texts(spark):
    r = random.Random(1)
    signs = " \n\tabceinorstTHE.,;0129éßñ日ะ😀́"
    texts = ["", None, " ", " " * 50, "a" * 300, "<s>x</s>"] + ["".join(r.choices(signs, k=r.randint(1, 60))) for _ in range(400)]
    return spark.createDataFrame(list(enumerate(texts)) + [(None, "x")], "doc_id long, text string")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_counts_equal_the_library(odd_texts, corpus, library):
    for docs in (odd_texts, corpus):
        want = [(r.doc_id, len((r.text or "").encode()), n := len(library.encode(r.text or "")), n > 4096) for r in docs.collect()]
        assert sorted(map(tuple, count_tokens(docs).collect()), key=str) == sorted(want, key=str)


def test_encoding_without_dropout_equals_the_library(odd_texts, library):
    want = {r.doc_id: library.encode(r.text or "") for r in odd_texts.collect()}
    assert {r.doc_id: r.ids for r in encode_pieces(odd_texts, dropout=0).collect()} == want


def test_dropout_varies_by_seed_and_restores_texts(odd_texts):
    mark = odd_texts.selectExpr("doc_id", "concat(coalesce(text, ''), '▁ a▁') as text", "doc_id as ids")
    cuts = [{r.doc_id: (r.ids, r.restored) for r in encode_pieces(mark, 0.3, seed).collect()} for seed in (1, 1, 2)]
    assert cuts[0] == cuts[1] != cuts[2]
    assert all(ok for _, ok in cuts[2].values())
    back = {r.doc_id: r.text for r in decode_pieces(encode_pieces(mark, 0.3)).collect()}
    assert back == {r.doc_id: r.text for r in mark.collect()}


def test_each_occurrence_draws_its_own_cut(spark, library):
    # Made-up texts: a word with one possible merge, and a long one, over and over.
    docs = spark.createDataFrame([(1, "a " * 4000), (2, "international " * 2000)], "doc_id long, text string")
    cuts = {r.doc_id: Counter(" ".join(map(library.id_to_piece, r.ids)).split("▁")) for r in encode_pieces(docs, 0.1).collect()}
    assert abs(cuts[1][" a "] - 400) < 80
    assert len(cuts[2]) > 20


def test_no_rows(nothing):
    assert count_tokens(nothing).count() == 0 and encode_pieces(nothing).count() == 0
