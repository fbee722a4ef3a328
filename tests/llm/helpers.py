"""Small document tables and plain-Python versions that the operators are held against."""

import re

DOCS = "doc_id long, text string, source string, doc string, count long"
PROSE = ("The river rose in the night and by morning the lower fields were under water. "
         "Nobody in the village could remember a spring like it. ")


def odd_documents(spark):
    """NULLs, blanks, a repeated row, a repeated id and columns named like those that the
    operators use inside."""
    rows = [(1, PROSE * 4, "a", "x", 1), (1, PROSE * 4, "a", "x", 1), (1, "other text", None, None, None),
            (None, PROSE, "b", None, 2), (None, None, None, None, None), (2, None, "a", "y", 3), (3, "", "b", "z", 4),
            (4, " \n\t ", "b", "", 5), (5, "word " * 30_000, "c", "long", 6)]
    return spark.createDataFrame(rows, DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(df):
    return sorted(map(tuple, df.collect()), key=repr)
