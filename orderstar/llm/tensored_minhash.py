"""Near-duplicate documents by MinHash with tensored banding.

Documents are alike when their sets of three-word shingles have a Jaccard similarity of at
least ``PERCENT``. Each document has two small collections of ``KEYS`` keys, each key made of
``MINHASHES`` minhashes. Every pair of a key from the first and one from the second collection
is the key of a table, so KEYS * KEYS tables cost only 2 * KEYS * MINHASHES minhashes. Two
documents meet in a table when they share a key of either collection. At the threshold one
pair in a thousand meets nowhere, at a similarity of 0.9 one in 17,000; such a link is missed
unless other documents connect the two.

Documents rarely share a key of the first collection with any other, so those that don't
leave before tables are formed. Documents that meet are gathered around one of them (a star)
and compared by their full shingle sets: NumPy multiplies the matrix of a star's shingles with
itself, which gives all intersections. Large stars are compared in parts: first each part
with itself and the centre, then what stayed apart from the centre with all parts.

Documents with equal shingle sets are one node throughout, known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.components import connected_components
from orderstar.sources.files import stage_table

WORDS, PERCENT = 3, 85
KEYS, MINHASHES = 8, 3
SLICE_CHARS = 4_000_000     # text whose shingles are held at the same time
PART_WEIGHT = 400_000       # shingles (and 300 per document) compared together
TABLE_CELLS = 8_000_000     # cells of a shingle matrix

_RANDOM = np.random.default_rng(11)
_ODD = lambda *shape: _RANDOM.integers(0, 2 ** 63, shape, np.uint64) * np.uint64(2) + np.uint64(1)
_OF_WORD, _OF_FUNCTION, _OF_KEY = _ODD(WORDS), _ODD(2 * KEYS, MINHASHES, 2), _ODD(2 * KEYS, MINHASHES)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes. Words are what ASCII white
    space separates, with A-Z in lower case; one or two words are one shingle."""
    from xxhash import xxh3_64_intdigest
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - WORDS + 1, min(len(words), 1))
    mixed = np.full(n, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for i in range(min(WORDS, len(words))):
        mixed += hashes[i:i + n] * _OF_WORD[i]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def table_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The 2 * KEYS keys of each set, none of them empty, as rows."""
    shingles, start = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), 2 * KEYS), np.uint64)
    for k in range(2 * KEYS):
        for m in range(MINHASHES):
            mask, factor = _OF_FUNCTION[k, m]
            lowest = np.minimum.reduceat((shingles ^ mask) * factor, start)
            keys[:, k] += (lowest ^ (lowest >> np.uint64(32))) * _OF_KEY[k, m]
    return keys.view(np.int64)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set id and keys of each document; NULL for those without words."""
    from xxhash import xxh3_64_intdigest
    for batch in batches:
        size = max(1, int(batch.num_rows * SLICE_CHARS / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            sets = [shingle_set(text) for text in part.column("text").to_pylist()]
            filled = np.array([len(s) > 0 for s in sets])
            keys = iter(table_keys([s for s in sets if len(s)]) if filled.any() else ())
            rows = [next(keys) if f else None for f in filled]
            ids = [int(np.uint64(xxh3_64_intdigest(s.tobytes())).astype(np.int64)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"),
                "n_shingles": pa.array(map(len, sets), pa.int64()), "set_id": pa.array(ids, pa.int64()),
                "first": pa.array([r if r is None else r[:KEYS] for r in rows], pa.list_(pa.int64())),
                "second": pa.array([r if r is None else r[KEYS:] for r in rows], pa.list_(pa.int64()))})


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each two sets."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, column, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(held_by[column] > 1)
    _, column = np.unique(column[shared], return_inverse=True)
    ranked = np.argsort(column, kind="stable")
    owner, column = owner[shared][ranked], column[ranked]
    both, width = np.zeros((len(sets), len(sets)), np.float32), max(1, TABLE_CELLS // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        some = slice(*np.searchsorted(column, [start, start + width]))
        table = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        table[owner[some], column[some] - start] = 1
        both += table @ table.T
    return both


def _compare(group: pa.Table) -> pa.Table:
    """Links that connect what is alike within a group, and (node, NULL) for each node that
    they leave apart from the centre. Nodes marked as settled are known to be connected."""
    group = group.take(np.unique(group.column("node").to_numpy(), return_index=True)[1])
    nodes, settled = group.column("node").to_numpy(), group.column("settled").to_numpy()
    sets = [shingle_set(text) for text in group.column("text").to_pylist()]
    size, both = np.array(list(map(len, sets))), intersections(sets)
    alike = 100 * both.astype(np.int64) >= PERCENT * (size[:, None] + size - both.astype(np.int64))
    label, links = np.where(settled, -1, np.arange(len(nodes))), []
    for i in np.argsort(-alike.sum(axis=1), kind="stable"):
        for j in np.flatnonzero(alike[i] & (label != label[i])):
            if label[i] != label[j]:
                links.append((nodes[i], nodes[j]))
                label[label == label[j]] = label[i]
    centre = group.column("centre")[0].as_py()
    apart = nodes[label != label[np.flatnonzero(nodes == centre)[0]]] if centre in nodes else []
    return pa.table({"centre": pa.array([centre] * (len(links) + len(apart)), pa.int64()),
                     "a": pa.array([a for a, _ in links] + list(apart), pa.int64()),
                     "b": pa.array([b for _, b in links] + [None] * len(apart), pa.int64())})


def _stars(nodes: DataFrame) -> DataFrame:
    """``centre`` and ``node`` of nodes that meet in a table. The centre is the node of the
    table that meets others most often, so copies of one text gather around few centres."""
    rows = nodes.select("node", F.explode("first").alias("key"), "second")
    shared = rows.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("key")
    rows = rows.join(shared, "key", "left_semi").select("node", F.explode(F.transform("second", lambda k: F.xxhash64("key", k))).alias("key"))
    rows = stage_table(rows, "table-rows")
    shared = rows.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("key")
    rows = stage_table(rows.join(shared, "key", "left_semi"), "shared-table-rows")
    met = rows.groupBy("node").agg(F.count(F.lit(1)).alias("met"))
    rows = rows.join(met, "node")
    centres = rows.groupBy("key").agg(F.max(F.struct("met", "node")).alias("centre")).select("key", "centre.node")
    return rows.select("key", "node").join(centres.withColumnRenamed("node", "centre"), "key").select("centre", "node").where("centre != node").distinct()


def _compare_groups(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Links found within each (centre, part, block) of ``groups``."""
    return texts.join(groups, "node").groupBy("centre", "part", "block").applyInArrow(_compare, "centre long, a long, b long")


def _links(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that connect all that are alike."""
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    parts = lambda df, name: df.groupBy("centre").agg(F.ceil(F.sum(F.col("n_shingles") + 300) / PART_WEIGHT).alias(name))
    place = lambda n: F.pmod(F.xxhash64("node"), F.col(n))

    stars = stage_table(_stars(nodes).join(nodes.select("node", "n_shingles"), "node"), "stars")
    stars = stars.join(parts(stars, "parts"), "centre").withColumn("part", place("parts"))
    centres = stars.select("centre", "parts").distinct().select("centre", F.col("centre").alias("node"), each("parts").alias("part"))
    groups = stars.select("centre", "node", "part").unionByName(centres).select("*", F.lit(0).cast("long").alias("block"), F.lit(False).alias("settled"))

    # All texts move once, to meet the nodes that are compared.
    compared = groups.select("node").distinct().join(nodes, "node").select("node", F.col("at.doc_id").alias("at_id"), F.col("at.text_hash").alias("at_hash"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(
        compared, F.col("doc_id").eqNullSafe(F.col("at_id")) & (F.col("text_hash") == F.col("at_hash")))
    texts = stage_table(texts.select("node", "text"), "compared-texts")
    first = stage_table(_compare_groups(texts, groups), "star-links")

    # In a star of several parts, what stayed apart from the centre meets all parts.
    left = first.where("b IS NULL").select("centre", F.col("a").alias("node"), F.lit(True).alias("apart"))
    split = stage_table(stars.where("parts > 1").join(left, ["centre", "node"], "left"), "split-stars")
    apart = split.where("apart")
    if apart.isEmpty():
        return first.where("b IS NOT NULL").select("a", "b")
    blocks = parts(apart, "blocks")
    inner = split.join(blocks, "centre").select("centre", "node", "part", each("blocks").alias("block"), F.col("apart").isNull().alias("settled"))
    outer = apart.drop("part").join(blocks, "centre").select("centre", "node", each("parts").alias("part"), place("blocks").alias("block"), F.lit(False).alias("settled"))
    second = _compare_groups(texts, inner.unionByName(outer))
    return first.unionByName(second).where("b IS NOT NULL").select("a", "b")


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``component_id`` is the smallest document id that links lead to, the document's own
    included, and only the document with that id is kept. Documents without words, NULL texts
    among them, have no shingles and are linked with nothing. Texts of any length are compared
    whole. Rows that repeat an id are documents of their own that share it, so all rows with
    the smallest id are kept. A NULL id counts as larger than all others. Other columns of
    ``docs`` are not read.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    profiles = stage_table(texts.mapInArrow(
        _profile, "doc_id long, text_hash long, n_shingles long, set_id long, first array<long>, second array<long>"), "minhash-keys")
    nodes = stage_table(profiles.where("set_id IS NOT NULL").groupBy(F.col("set_id").alias("node")).agg(
        F.first("n_shingles").alias("n_shingles"), F.min(F.struct("doc_id", "text_hash")).alias("at"),
        F.first("first").alias("first"), F.first("second").alias("second")), "shingle-sets")
    components = connected_components(_links(docs, nodes)).withColumnRenamed("node", "set_id")
    found = profiles.select("doc_id", "n_shingles", "set_id").join(components, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    smallest = found.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = found.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
