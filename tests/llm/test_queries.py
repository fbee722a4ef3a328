"""The jobs over a folder of tables against plain-Python versions of their columns. All texts
and credentials are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from helpers import PROSE, words
from orderstar.llm import bpe, queries

STORY = " ".join(f"word{n * n % 101}" for n in range(120))
TEXTS = {
    1: PROSE * 4, 2: STORY, 3: STORY.upper(), 4: STORY + " end", 5: None, 6: "", 7: "two words", 8: "Two  WORDS", 9: "two words more",
    10: 'api_key = "abcDEF123456"\npassword: short\nAKIA' + "Q7" * 8 + " " + "0a" * 12 + " \U0001F600 Token:x_token=abcdefgh",
    11: "# one | two\n\n# one | two\n \t\n \t\nthe same line\nthe same line\n\u2028\n\u2028",
    12: "a b c a b c a b", 13: " ".join(f"w{n}" for n in range(50)), 14: " ".join(f"w{n}" for n in range(49)),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(n, t, "made up") for n, t in TEXTS.items()], "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    pages = [(n, f"http://example.net/{n}", t) for n, t in TEXTS.items()] + [(0, "http://example.net/0", STORY)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def results(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_token_digests(spark, folder):
    encoding = bpe.load_encoding(bpe.rank_file())
    expected = {}
    for n, text in TEXTS.items():
        ids = encoding.encode_ordinary(text or "")
        expected[n] = len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256((text or "").encode())
    assert results(queries.tokenize_documents(spark, folder)) == expected


def test_credential_digests(spark, folder):
    patterns = {
        "assign": (r"""((?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6),
        "access": ("()(AKIA[A-Z0-9]+)", 20), "hex": ("()([0-9a-f]+)", 24)}
    found = results(queries.scan_secrets(spark, folder))
    for n, text in TEXTS.items():
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, size)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text or "") if len(m[2]) >= size]
        shown = [span for *_, span in sorted(spans)]
        counts = tuple(sum(s.startswith(kind) for s in shown) for kind in patterns)
        assert found[n][:4] == (*counts, sha256(",".join(shown).encode()))
        assert set(shown) <= set(found[n][4].split(","))
    assert found[10][:3] == (2, 1, 1) and found[1][4] == ""


def test_quality_measures(spark, folder):
    found = results(queries.judge_quality(spark, folder))
    for n, text in TEXTS.items():
        all_words, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = [tuple(all_words[i:i + 3]) for i in range(len(all_words) - 2)]
        repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        failed = len(all_words) < 50 or 100 * len(repeated) > 50 * len(all_words)
        assert found[n][:6] == (len(all_words), sum(map(len, all_words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and found[n][6])
    assert found[11][3] == 3 and found[13][5:] == (False, True) and found[14][5]


@pytest.mark.parametrize(("job", "size", "percent"), [("group_near_duplicates", 5, 80), ("group_similar_documents", 3, 85)])
def test_groups(spark, folder, job, size, percent):
    lower = {n: words(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for n, text in TEXTS.items()}
    sets = {n: {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for n, w in lower.items()}
    group = {n: n for n in TEXTS}
    for _ in TEXTS:
        for a in TEXTS:
            for b in TEXTS:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = results(getattr(queries, job)(spark, folder))
    assert {n: row[:2] for n, row in found.items()} == {n: (len(sets[n]), group[n]) for n in TEXTS}
    assert group[4] == 2 and group[8] == 7 and group[14] == 13


def test_archived_pages(spark, folder):
    found = results(queries.archive_pages(spark, folder))
    assert len(found) == len(TEXTS) + 1
    for n, text in (TEXTS | {0: STORY}).items():
        payload = (text or "").encode()
        assert found[n] == (len(payload), sha256(payload), *(("revisit", 0) if n == 2 else ("response", None)))
