import os
import tempfile

import numpy as np
import pytest

from orderstar.llm import token_files

END = 9


@pytest.mark.parametrize("block, stretch", [(1 << 20, 1000), (7, 1000), (3, 2), (1, 3)])
def test_documents_across_blocks(spark, monkeypatch, block, stretch):
    monkeypatch.setattr(token_files, "STRETCH", stretch)
    rng = np.random.default_rng(5)
    folder, want = tempfile.mkdtemp(), []
    for name in ("a.bin", "b.bin", "open.bin", "empty.bin"):
        sizes = [] if name == "empty.bin" else [*rng.integers(0, 12, 30), 0, 40]
        data = [x for n in sizes for x in [*rng.integers(10, 99, n), END]]
        data = data[:-1] if name == "open.bin" else data  # no separator after the last document
        np.array(data, "<u2").tofile(os.path.join(folder, name))
        starts = np.cumsum([0, *(n + 1 for n in sizes)])
        want += [(name, k, starts[k], n) for k, n in enumerate(sizes)]
    found = token_files.document_lengths(spark, folder, END, "<u2", block)
    assert sorted((os.path.basename(r.file), *r[1:]) for r in found.collect()) == sorted(want)


def test_no_files(spark):
    folder = tempfile.mkdtemp()
    open(os.path.join(folder, "empty.bin"), "wb").close()
    assert token_files.document_lengths(spark, folder, END).count() == 0
