import random

import numpy as np
import pytest

from helpers import odd_documents, words
from orderstar.llm import tensored_minhash as t


def shingles(text):
    w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()


def expected(docs):
    """Set size, component and whether each id is kept, comparing all pairs that share a shingle."""
    sets = {k: shingles(text) for k, text in docs.items()}
    component = {k: k for k in docs}
    by_shingle = {}
    for k, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(k)
    for a, b in {(a, b) for ks in by_shingle.values() for a in ks for b in ks if a < b}:
        if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {k: low if c == high else c for k, c in component.items()}
    return {k: (len(sets[k]), c, k == c) for k, c in component.items()}


def groups(docs):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in t.similar_groups(docs).collect()}


def family(rng, size, length, most_edits):
    """Copies of a made-up text, each with up to so many words replaced."""
    base = [f"v{rng.randrange(5000)}" for _ in range(length)]
    for _ in range(size):
        copy = base[:]
        for _ in range(rng.randrange(most_edits)):
            copy[rng.randrange(length)] = f"E{rng.randrange(10**6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("part_weight", [400_000, 6_000])
def test_matches_all_pairs(spark, monkeypatch, part_weight):
    """Families of edited copies around the threshold; the second run splits them."""
    monkeypatch.setattr(t, "PART_WEIGHT", part_weight)
    rng = random.Random(3)
    texts = [x for size, length, edits in ((120, 60, 5), (60, 200, 10), (9, 9, 2), (5, 3, 2), (40, 30, 3)) for x in family(rng, size, length, edits)]
    texts += ["", "One two", "one TWO", "É a b c d e", "é a b c d e"] + texts[:20]
    rng.shuffle(texts)
    docs = dict(enumerate(texts))
    assert groups(spark.createDataFrame(list(docs.items()), "doc_id long, text string")) == expected(docs)


def test_whole_table(spark, sf_mid):
    docs = spark.read.parquet(sf_mid + "/documents.parquet")
    assert groups(docs) == expected({r.doc_id: r.text for r in docs.collect()})


def test_share_of_pairs_that_meet():
    """Pairs of sets at a similarity of 0.85 share a key of both collections."""
    rng = np.random.default_rng(4)
    met = 0
    for _ in range(1_000):
        numbers = np.unique(rng.integers(0, 2 ** 63, 400).astype(np.uint64))
        common = len(numbers) * 17 // 20
        one = (len(numbers) - common) // 2
        a, b = t.table_keys([numbers[:common + one], np.concatenate([numbers[:common], numbers[common + one:]])])
        met += (a == b)[:t.KEYS].any() and (a == b)[t.KEYS:].any()
    assert met >= 990


def test_odd_documents(spark):
    docs = odd_documents(spark)
    found = t.similar_groups(docs).collect()
    by_size = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in found}
    assert len(found) == docs.count() and by_size[2, 0] == (2, True) and by_size[None, 0] == (None, True) and by_size[5, 1] == (5, True)
    assert t.similar_groups(docs.where("false")).count() == 0
