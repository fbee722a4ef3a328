import random
import re

from helpers import PROSE, odd_documents, words
from orderstar.llm import line_dedup as d


def repeated_words(docs, min_words):
    """For each text, the words in a run of ``min_words`` that also occurs at an earlier place
    which it does not overlap."""
    first, gone = {}, {n: set() for n in docs}
    for n, text in sorted(docs.items()):
        found = words(text)
        for a in range(len(found) - min_words + 1):
            home, at = first.setdefault(tuple(found[a:a + min_words]), (n, a))
            if home != n or at + min_words <= a:
                gone[n].update(range(a, a + min_words))
    return gone


def without(text, gone):
    parts = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+", text)
    kept = "".join(p for i, p in enumerate(parts) if i not in gone)
    return (kept.lstrip(" \n") if 0 in gone else kept) + re.search(r"[\x20\x09-\x0D]*\Z", text)[0]


def clean(spark, docs, min_words):
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    return {r.doc.doc_id: (r.clean_text, r.n_removed) for r in d.remove_repeated_passages(table, min_words).collect()}


def test_matches_all_runs(spark):
    """Passages of 8 to 90 words, each wrapped anew and set into lines of other words."""
    rng = random.Random(1)
    fresh = (f"w{n}" for n in range(10 ** 6))
    some = lambda most: [next(fresh) for _ in range(rng.randrange(most))]
    pool = [[next(fresh) for _ in range(rng.choice((8, 19, 20, 21, 35, 90)))] for _ in range(30)]
    docs = {}
    for n in range(150):
        found = [w for _ in range(rng.randrange(4)) for w in (*some(30), *rng.choice(pool))] + some(9)
        docs[n] = "".join(w + rng.choice((" ", " ", " ", "\n", " \n\n")) for w in found)
    for min_words in (1, 8, 20):
        gone, found = repeated_words(docs, min_words), clean(spark, docs, min_words)
        assert found == {n: (without(text, gone[n]), len(gone[n])) for n, text in docs.items()}


def test_few_different_words(spark):
    """Runs of all lengths repeat by chance, within texts too, and earlier texts hold parts of them."""
    rng = random.Random(2)
    docs = {n: " ".join(rng.choice("ab" if n % 3 else "abcd") for _ in range(rng.randrange(80))) for n in range(80)}
    gone = repeated_words(docs, 10)
    assert clean(spark, docs, 10) == {n: (without(text, gone[n]), len(gone[n])) for n, text in docs.items()}


def test_text_that_repeats_itself(spark):
    docs = {1: "na " * 400, 2: "do re mi " * 100, 3: "x " + "na " * 60}
    gone = repeated_words(docs, 50)
    assert clean(spark, docs, 50) == {n: (without(text, gone[n]), len(gone[n])) for n, text in docs.items()}


def test_short_repeats_and_first_copies_stay(spark):
    passage = "\n".join(f"line {n} of a passage that several documents hold in full" for n in range(5))
    notice = "Printed on recycled paper."
    docs = spark.createDataFrame([(2, f"{notice}\nsecond\n{passage}"), (1, f"{passage}\n{notice}"), (3, passage)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in d.dedup_documents(docs).collect()} == {1: f"{passage}\n{notice}", 2: f"{notice}\nsecond"}


def test_odd_documents(spark):
    docs = odd_documents(spark)
    done = d.remove_repeated_passages(docs)
    assert sorted((r.doc for r in done.collect()), key=repr) == sorted(docs.collect(), key=repr)
    changed = {r.doc.doc_id: r.clean_text for r in done.where("n_removed > 0").collect()}
    assert changed == {1: PROSE * 2, 5: "word " * 50}
    assert d.dedup_documents(docs).columns == docs.columns
    assert d.dedup_documents(docs.where("false")).count() == 0
