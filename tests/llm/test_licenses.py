import re
from pathlib import Path

import pytest
from helpers import odd_documents, table
from pyspark.sql import functions as F

from orderstar.llm import licenses


def test_spelling_case_and_layout_do_not_matter(spark):
    mit = licenses.MIT.upper().replace(", ", ",\n   ").replace("SUBLICENSE", "sublicence")
    docs = spark.createDataFrame([
        (1, "The MIT License"), (2, f"Copyright (c) 2020 A. Person\nAll rights reserved.\n\n{mit}"),
        (3, "Some words.\nReleased under the MIT Licence!\nlicensed under CC-BY-NC 4.0"), (4, licenses.MIT + " And more."),
        (5, "MIT license")], "doc_id long, text string")
    assert table(licenses.find_licenses(docs)) == [(2, 0, "MIT"), (3, 2, "MIT"), (3, 3, "CC-BY-NC-4.0"), (5, 0, "MIT")]


def test_odd_documents(spark):
    assert licenses.find_licenses(odd_documents(spark)).count() == 0
    assert licenses.find_licenses(odd_documents(spark).where("false")).count() == 0


@pytest.mark.parametrize("path", sorted((Path(__file__).parent / "license_texts").glob("*.txt")), ids=lambda path: path.stem)
def test_full_texts_are_found_with_and_without_what_surrounds_them(spark, path):
    text = path.read_text(encoding="utf-8")
    commented = "import os\n" + "\n".join(f"# {line}" for line in text.split("\n")) + "\nprint(os.name)"
    changed = text.replace(" or ", " nor ")
    docs = spark.createDataFrame([(1, text), (2, commented), (3, changed)], "doc_id long, text string")
    first = {r.doc_id: next(i for i, x in enumerate(r.lines, 1) if re.search(licenses.OPENINGS, x))
             for r in docs.select("doc_id", licenses.canonical_lines(F.col("text")).alias("lines")).collect()}
    found = table(licenses.find_licenses(docs))
    whole = (1, 0 if first[1] == 1 else first[1], path.stem)
    assert found.count(whole) == found.count((2, first[2], path.stem)) == 1
    assert (3, first[3], path.stem) not in found and (3, 0, path.stem) not in found


def test_title_and_file_header(spark):
    header = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.'
    docs = spark.createDataFrame([(1, f"The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n\n{licenses.MIT}"), (2, header)], "doc_id long, text string")
    assert table(licenses.find_licenses(docs)) == [(1, 1, "MIT"), (1, 2, "MIT"), (2, 1, "Apache-2.0")]
