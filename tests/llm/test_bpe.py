import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import PROSE, odd_documents, table
from orderstar.llm import bpe

encoding = bpe.load_encoding(bpe.rank_file())


def test_odd_documents_round_trip(spark):
    docs = odd_documents(spark)
    rows = bpe.encode_and_decode(docs).collect()
    assert sorted(r.decoded for r in rows) == sorted((r.text or "").encode() for r in docs.collect())
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(bytes(r.decoded).decode())


def test_encoding_and_decoding_apart(spark):
    docs = odd_documents(spark)
    apart = docs.select("doc_id", bpe.token_ids(F.col("text")).alias("ids")).select("doc_id", "ids", bpe.decoded_bytes(F.col("ids")))
    assert table(apart) == table(bpe.encode_and_decode(docs))


def test_empty_table(spark):
    assert bpe.encode_and_decode(odd_documents(spark).where("false")).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab' 's9!\n\té漢 -"), max_size=120))
def test_cut_texts_have_the_ids_of_the_whole(text):
    pieces = bpe.PIECE_CHARS
    bpe.PIECE_CHARS = 3
    try:
        assert bpe.encode(encoding, text) == encoding.encode_ordinary(text)
    finally:
        bpe.PIECE_CHARS = pieces


@pytest.mark.parametrize("tail", ["", "x", "\n"])
def test_long_white_space(tail):
    for run in (" " * 5000, "\n" * 3000, " \t" * 1000):
        text = "word" + run + tail + " end" + run
        assert bpe.encode(encoding, text) == encoding.encode_ordinary(text)
    text = "word" + " " * 400_000 + "x"
    assert encoding.decode_bytes(bpe.encode(encoding, text)).decode() == text


def test_long_texts(spark):
    text = PROSE * 3000 + "漢字" * 60_000
    assert bpe.encode(encoding, text) == encoding.encode_ordinary(text)


def test_ids_are_computed_once(spark):
    frame = bpe.encode_and_decode(odd_documents(spark)).select(F.sha2("ids", 256), F.sha2("decoded", 256), F.length("ids"))
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ids_and_bytes_of(") == 1 and os.environ["TOKENIZER_DIR"]
