import random
import re
import zlib
from collections import Counter

import pytest

from helpers import odd_documents, table
from orderstar.llm import spelling_variants as s


def count_words(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0 and doc_id is not None:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def one_edit(a, b):
    """By trying every edit."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(docs):
    counts = count_words(docs)
    by_length = {}
    for w in counts:
        by_length.setdefault(len(w), []).append(w)
    near = {w: [x for k in (-1, 0, 1) for x in by_length.get(len(w) + k, []) if one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted(((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()), key=repr)


def made_up_texts(rng, words, size):
    """Texts of random letters in which words occur in several spellings, made up for the test."""
    stems = ["".join(rng.choices("aeinrsté", k=rng.randrange(4, 9))) for _ in range(words)]
    for _ in range(size):
        text = []
        for _ in range(60):
            w = rng.choice(stems[:1 + rng.randrange(words)])
            at = rng.randrange(len(w))
            text.append(rng.choice([w, w, w.title(), w[:at] + rng.choice("aei") + w[at:], w[:at] + w[at + 1:], w[:at] + "o" + w[at + 1:]]))
        yield " ".join(text)


@pytest.mark.parametrize("block", [1_000, 12])
def test_matches_all_pairs(spark, monkeypatch, block):
    """The second run splits the halves that many words share."""
    monkeypatch.setattr(s, "BLOCK", block)
    rng = random.Random(8)
    docs = list(enumerate(made_up_texts(rng, 80, 150)))
    found = table(s.group_spellings(spark.createDataFrame(docs, "doc_id long, text string")))
    assert found == expected(docs) and len({r[2] for r in found if r[1]}) > 20


def test_whole_table(spark, sf_small):
    docs = spark.read.parquet(sf_small + "/documents.parquet")
    assert table(s.group_spellings(docs)) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_documents(spark):
    docs = odd_documents(spark)
    long = spark.createDataFrame([(7, " ".join(["x" * 50_000] * 3 + ["x" * 50_001] * 9), "", "", 1)], docs.schema)
    docs = docs.unionByName(long)
    assert table(s.group_spellings(docs)) == expected([(r.doc_id, r.text) for r in docs.collect()])
    assert s.group_spellings(docs.where("false")).count() == 0


def test_chains_of_forms_lead_to_their_root(spark):
    counts = {"abcde": 3, "abcdef": 6, "abcdefg": 12, "abcdefgh": 24, "abcdefghi": 48, "zbcdefghi": 48, "apart": 5}
    docs = [(None, " ".join(w for w, n in counts.items() for _ in range(n)))]
    found = {r.word: r for r in s.group_spellings(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {w: r.root for w, r in found.items()} == {w: w if w in ("apart", "zbcdefghi") else "abcdefghi" for w in counts}
    assert (found["abcdefghi"].form, found["abcdefghi"].n_near, found["abcde"].form_n) == (None, 2, 6)
