"""Token counts against the tokenizer library that reads the same file."""

import os
import random

import pytest

from carryover.llm import token_counts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with byte_bpe_50k.json")
def test_counts_match_the_library(spark):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(PATH)
    rng = random.Random(1)
    letters = " \t\n\r\x0b\x1c\x85\xa0　aaab'sdté日本𝄞12٣½_-!?​́"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(2000)]
    texts += ["", "a" * 3000, " " * 500, "<|endoftext|>", "a <|endoftext|>  <|endoftext|> b", "the " * 600]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(-1, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, PATH).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(got[i]) == (i, len(text.encode()), n, n > 512), text[:80]
    assert tuple(got[-1]) == (-1, 0, 0, False)
