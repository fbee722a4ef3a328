"""Byte-level BPE over whole texts, with a local rank file and the tiktoken library.

Token ids are kept as little-endian unsigned 32-bit integers in a binary column, the
layout of flat token files, so they need four bytes each and can be hashed or written as
they are.

A text is first cut at places that no match of the split pattern can span: after a letter
or digit that an ASCII character other than a letter or digit follows. The pieces are
encoded one by one, which gives the ids of the whole text. White space runs of a thousand
characters and more, which the library's pattern matcher cannot backtrack over, are one
match without their last character and are merged as such.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
PIECE_CHARS = 50_000
_SAFE_CUT = regex.compile(r"(?<=[\p{L}\p{N}])(?=[\x00-/:-@\[-`{-\x7f])")
_LONG_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def load_encoding(path: str):
    """The encoding of a rank file (a token in base64 and its rank per line), read once
    per process."""
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens={})


def _pieces(text: str, start: int, end: int) -> Iterator[str]:
    while end - start > PIECE_CHARS and (cut := _SAFE_CUT.search(text, start + PIECE_CHARS, end)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:end]


def encode(encoding, text: str) -> list[int]:
    """Token ids of a text of any length, without special tokens."""
    ids: list[int] = []
    start = 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= 1000 else ():
        for piece in _pieces(text, start, run.start()):
            ids += encoding.encode_ordinary(piece)
        # What follows the run takes its last character.
        start = run.end() - (run.end() < len(text))
        ids += encoding._encode_single_piece(text[run.start():start])
    for piece in _pieces(text, start, len(text)):
        ids += encoding.encode_ordinary(piece)
    return ids


def _encoded(encoding, text: str | None, id_type: str = "<u4") -> bytes:
    return np.array(encode(encoding, text or ""), id_type).tobytes()


def _decoded(encoding, ids: bytes) -> bytes:
    return encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def token_ids(text: Column, path: str | None = None, id_type: str = "<u4") -> Column:
    """Binary column with the token ids of ``text``; a NULL text has none, like ''.

    ``path`` is the rank file on the executors, by default the one in TOKENIZER_DIR.
    ``id_type`` can be ``<u2`` for token files of a vocabulary below 65,536.
    """
    @F.pandas_udf("binary")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(path or rank_file())
        for texts in batches:
            yield pd.Series([_encoded(encoding, t, id_type) for t in texts], dtype=object)
    # Spark would otherwise encode again wherever the column is used.
    return ids_of.asNondeterministic()(text)


def decoded_bytes(ids: Column, path: str | None = None) -> Column:
    """Binary column with the bytes that token ids stand for; NULL ids give NULL."""
    @F.pandas_udf("binary")
    def bytes_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(path or rank_file())
        for rows in batches:
            yield pd.Series([None if r is None else _decoded(encoding, r) for r in rows], dtype=object)
    return bytes_of.asNondeterministic()(ids)


def round_trip(text: Column, path: str | None = None) -> Column:
    """Struct of the token ids of ``text`` and the bytes ``decoded`` from them.

    One Python worker does both. ``decoded_bytes`` on top of ``token_ids`` would start two
    per task, each with its own copy of the encoding.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def ids_and_bytes_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(path or rank_file())
        for texts in batches:
            ids = [_encoded(encoding, t) for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [_decoded(encoding, i) for i in ids]}, dtype=object)
    return ids_and_bytes_of.asNondeterministic()(text)


def encode_and_decode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every document.

    One row per input row, repeated rows included; other columns are left out. NULL and
    empty texts have empty ids.
    """
    return docs.select("doc_id", round_trip(F.col("text"), path).alias("tokens")).select("doc_id", "tokens.*")
