import random

import pytest

from helpers import odd_documents, words
from orderstar.llm import near_duplicates as n
from orderstar.llm.components import connected_components


def shingles(text):
    w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(docs):
    """Component of each id, comparing all pairs."""
    sets = {k: shingles(t) for k, t in docs.items()}
    parent = {k: k for k in docs}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    by_shingle = {}
    for k, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(k)
    for a, b in {(a, b) for ks in by_shingle.values() for a in ks for b in ks if a < b}:
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {k: (len(sets[k]), root(k)) for k in docs}


def family(rng, size, length, most_edits):
    base = [f"v{rng.randrange(5000)}" for _ in range(length)]
    for _ in range(size):
        copy = base[:]
        for _ in range(rng.randrange(most_edits)):
            copy[rng.randrange(length)] = f"E{rng.randrange(10**6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("part_weight", [400_000, 6_000])
def test_matches_all_pairs(spark, monkeypatch, part_weight):
    """Families of edited copies around the threshold; the second run splits them."""
    monkeypatch.setattr(n, "PART_WEIGHT", part_weight)
    rng = random.Random(3)
    texts = [t for size, length, edits in ((120, 60, 5), (60, 200, 10), (9, 7, 2), (5, 3, 2), (40, 30, 3)) for t in family(rng, size, length, edits)]
    texts += ["", "One two", "one TWO", "É a b c d e", "é a b c d e"] + texts[:20]
    rng.shuffle(texts)
    docs = dict(enumerate(texts))
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in n.near_duplicate_groups(table).collect()}
    assert found == expected(docs)


def test_beginnings_of_one_text(spark, monkeypatch):
    """Cuts of a text that are just long enough, or just too short, to be similar. The filter
    before the join is so small that it lets through texts that nobody compares."""
    monkeypatch.setattr(n, "FILTER_BITS", 128)
    text = [f"w{k}" for k in range(504)]
    lengths = [504, 404, 403, 324, 323, 84, 67, 24, 20, 19, 8, 5]
    others = [" ".join(f"o{i}-{k}" for k in range(30)) for i in range(200)]
    docs = dict(enumerate([" ".join(text[:k]) for k in lengths] + others))
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in n.near_duplicate_groups(table).collect()}
    assert found == expected(docs) and found[1][1] == 0 and found[6][1] == 6


def test_whole_table(spark, sf_mid):
    docs = spark.read.parquet(sf_mid + "/documents.parquet")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in n.near_duplicate_groups(docs).collect()}
    assert found == expected({r.doc_id: r.text for r in docs.collect()})


def test_odd_documents(spark):
    docs = odd_documents(spark)
    groups = {(r.doc_id, r.n_shingles): r.component_id for r in n.near_duplicate_groups(docs).collect()}
    assert groups[2, 0] == 2 and groups[3, 0] == 3 and groups[None, 0] is None
    kept = n.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1  # four times the same prose is near to once
    assert n.near_duplicate_groups(docs.where("false")).count() == n.drop_near_duplicates(docs.where("false")).count() == 0


def test_one_document_of_a_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(100))
    docs = spark.createDataFrame([(5, text), (3, text + " more"), (None, text), (9, "other")], "doc_id long, text string")
    assert sorted(r.doc_id for r in n.drop_near_duplicates(docs).collect()) == [3, 9]


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}
