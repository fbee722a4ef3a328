"""Credentials in texts, linking the parts of those that come in several.

Three kinds are reported wherever they stand: assignments (``password = ...``), access
identifiers (``AKIA...``) and long hexadecimal strings. Two more are too common to report
alone: a bare 40-character secret counts only near an access identifier, and an endpoint
URL only near both an access identifier and a secret. Nearness is an interval join within
the text on sorted positions: a part matches when the other's interval comes within
``SCOPE`` characters of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "secret", "endpoint")
SCOPE = 300

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
BARE_SECRET = re.compile(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
ENDPOINT = re.compile(r"""https?://[^\s"'<>]+""")

Spans = list[tuple[int, int]]


def _near(spans: Spans, others: Spans, scope: int) -> Spans:
    """Those of ``spans`` with one of ``others`` within ``scope`` characters."""
    if not spans or not others:
        return []
    at, by = np.array(spans), np.array(others)
    begun = np.searchsorted(np.sort(by[:, 0]), at[:, 1] + scope, "right")
    ended = np.searchsorted(np.sort(by[:, 1]), at[:, 0] - scope, "left")
    return [span for span, hit in zip(spans, begun > ended, strict=True) if hit]


def _apart(spans: Spans, others: Spans) -> Spans:
    """Those of ``spans`` that share no character with ``others``."""
    near = set(_near(spans, others, -1))
    return [span for span in spans if span not in near]


def find_secrets(text: str, scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential part, by start and then in order of KINDS."""
    found = {
        "assign": [m.span() for m in ASSIGN.finditer(text) if len(m[1]) >= 6],
        "access": [m.span() for m in ACCESS.finditer(text)],
        "hex": [m.span() for m in HEX.finditer(text)],
    }
    if found["access"]:
        base = [span for kind in BASE_KINDS for span in found[kind]]
        bare = _apart([m.span() for m in BARE_SECRET.finditer(text)], base)
        found["secret"] = _near(bare, found["access"], scope)
        secrets = found["assign"] + found["hex"] + found["secret"]
        urls = _apart([m.span() for m in ENDPOINT.finditer(text)], base + found["secret"])
        found["endpoint"] = _near(_near(urls, found["access"], scope), secrets, scope)
    return sorted(((kind, *span) for kind, spans in found.items() for span in spans),
                  key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(text: Column, scope: int = SCOPE) -> Column:
    """Array column of (kind, start, end) structs; positions count code points, the end is
    exclusive."""
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "", scope)]
                             for t in texts], dtype=object)
    return spans.asNondeterministic()(text)


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, repeated rows included. NULL and empty
    texts have no spans; other columns are left out."""
    return docs.select("doc_id", secret_spans(F.col("text"), scope).alias("spans"))
