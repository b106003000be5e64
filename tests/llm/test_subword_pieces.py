"""SentencePiece ids and texts against the library that reads the same model."""

import os
import random

import pytest

from carryover.llm import subword_pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=PATH)


def test_ids_and_texts_match_the_library(spark, library):
    rng = random.Random(1)
    letters = " \t\n\r\x0b\x1c\x85\xa0　   aaabsdteinghou'té日本𝄞12٣½_-!?​́▁ﬁ\x00"
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += ["".join(rng.choice(names) for _ in range(rng.randrange(12))) for _ in range(1500)]
    texts += ["".join(rng.choice(names[:800]) for _ in range(15)).replace(" ", "") for _ in range(1500)]
    # Long words and blanks, strings of special tokens, and a repeated text.
    texts += ["a" * 9000, " " * 5001, "ab" * 5000, "the" * 3000, "<s> x </s><unk>", "", " ", "same", "same"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(-1, None, 0)], "doc_id long, text string, ids int")
    vocabulary = subword_pieces.read_vocabulary(PATH)
    found = subword_pieces.decode(subword_pieces.encode(docs, vocabulary), vocabulary).collect()
    got = {r.doc_id: (r.ids, r.text) for r in found}
    assert len(found) == len(texts) + 1 and got[-1] == ([], "")
    for i, text in enumerate(texts):
        ids = library.encode(text)
        assert got[i] == (ids, library.decode(ids)), text[:80]


def test_ids_in_any_order_decode_like_the_library(library):
    rng = random.Random(2)
    reader = subword_pieces.reader(subword_pieces.read_vocabulary(PATH))
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(3, 32000), rng.randrange(3, 259)]) for _ in range(rng.randrange(8))]
        assert reader.decode(ids) == library.decode(ids), ids


def test_empty_table(spark):
    vocabulary = subword_pieces.read_vocabulary(PATH)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert subword_pieces.decode(subword_pieces.encode(docs, vocabulary), vocabulary).collect() == []
