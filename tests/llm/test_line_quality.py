from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import PROSE, odd_documents, words
from orderstar.llm import line_quality as q

MENU = "Home | About | Products | Contact | Help | Imprint"


def measures(text):
    w = words(text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def cases():
    return [None, "", "one two", "a b c a b c", "a a a a a", "x y z x y z x y\nx y z\n\nx y z\n \n", PROSE * 3, MENU * 9,
            "a\x0bb\x0cc d  e", "#*$%&|<>", "w " * 5000, "a b c d a b c q b c d", "\u2028\n\u2028\n\x85\n\x85\n\r\n\r"]


def test_measures_match_plain_python(spark, cases):
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    for r in q.judge_documents(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r.doc.text), r.doc.text
        assert r.base_failed == (r.n_words < 50 or r.n_repeat_words * 2 > r.n_words)


def test_whole_table(spark, sf_small):
    docs = spark.read.parquet(sf_small + "/documents.parquet")
    for r in q.judge_documents(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r.doc.text)


def test_lines_go_before_documents(spark):
    story = "\n".join(" ".join(f"word{n}x{k}" for k in range(12)) + "." for n in range(12))
    docs = spark.createDataFrame([(1, f"{MENU}\n{story}\nAll rights reserved."), (2, "\n".join([MENU + str(n) for n in range(30)] + [story[:300]]))],
                                 "doc_id long, text string")
    assert [tuple(r) for r in q.clean_documents(docs).collect()] == [(1, story)]


@pytest.mark.parametrize("notice", ["© 2024 Example. All rights reserved.", "© 2024 Beispiel. Alle Rechte vorbehalten.",
                                    "© 2024 Exemple. TOUS DROITS RÉSERVÉS.", "© 2024 Ejemplo. Todos los derechos reservados."])
def test_notices_go_in_every_language(spark, notice):
    lines = spark.createDataFrame([(notice,), ("The rights of all were reserved for those who came later.",)], "line string")
    assert [r[0] for r in lines.select(q.line_passes(F.col("line"))).collect()] == [False, True]


def test_labelled_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    judged = q.judge_documents(docs).select("doc.doc_id", "kept").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    kept = dict(map(tuple, judged.collect()))
    assert kept[1] > 0.8 and kept[0] < 0.1


def test_odd_documents(spark):
    docs = odd_documents(spark)
    judged = q.judge_documents(docs)
    assert judged.count() == docs.count() and judged.where("kept and doc.text is null").count() == 0
    assert q.clean_documents(docs).columns == docs.columns and q.clean_documents(docs.where("false")).count() == 0
