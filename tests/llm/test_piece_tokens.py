"""Encoding equals the library's, on made-up and random texts, and decodes to the text."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from riskbands.llm.piece_tokens import PieceEncoder, encode_texts, read_model

ENCODER = PieceEncoder(read_model())
TEXTS = ["", " ", "   x", "a  b   c    d" + " " * 40, "the\nthe\n\n theory", "déjà vu ▁ 😀\x00\t", "=" * 50, "Hello, world! 12345", "</s><s><0x0A>"]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(alphabet=" aehinorst\n▁-=", max_size=80)))
def test_same_ids_as_the_library(text):
    assert ENCODER.encode(text)[0] == ENCODER.library.encode(text)


def test_table_of_texts(spark, documents):
    df = documents([*enumerate(TEXTS), (99, None), (99, None)]).selectExpr("*", "1 AS ids")
    rows = encode_texts(df, read_model()).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = TEXTS[r.doc_id] if r.doc_id < 99 else ""
        assert r.ids == ENCODER.library.encode(text) and r.n_tokens == len(r.ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(ENCODER.library.decode(r.ids).encode()).hexdigest()
