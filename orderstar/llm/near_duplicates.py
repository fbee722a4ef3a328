"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of
at least ``PERCENT``. The join is exact and finds its candidates by prefix filtering:

* Shingles are ordered from rare to frequent. Sets that similar share a shingle among the
  first few of each, so only these prefixes are indexed.
* The documents that share an indexed shingle fall apart into runs of like size: where the
  next larger set is too large to be similar, a new run begins. A run of one is dropped.
* A prefix that promises many candidates, since it is long or its shingles are frequent, is
  lengthened, and each step of length asks for one more shared shingle. Two documents are
  compared when they share as many prefix shingles as the less demanding one asks for. A
  document that shares fewer with all others together leaves before any text is moved.
* Documents of one run meet in the group of one of them (a star), where
  all of them are compared. No list of pairs is made, and within a group documents already
  connected are not compared again. Large groups are split: first each part is compared
  with itself and the centre, then what stayed apart with all parts.

Documents with equal shingle sets are one node throughout, known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.components import connected_components
from orderstar.sources.files import stage_table

WORDS, PERCENT = 5, 80
FREQUENT = 200_000          # most frequent shingles whose counts order the others
COUNTED = 3_000_000         # shingles counted together before the rare ones are let go
LENGTHENED = 20             # a prefix is longer by one shingle for so many in the set
MOST_EXTRA = 4              # and by up to so many for frequent shingles
PRUNINGS = 2                # how often documents that share too little are taken out
PART_WEIGHT = 400_000       # shingles (and 300 per document) compared together
SLICE_CHARS = 4_000_000
FILTER_BITS = 2 ** 27       # size of the filter that holds back texts nobody compares (16 MB)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xA0761D6478BD642F], np.uint64)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes. Words are what ASCII
    white space separates, with A-Z in lower case; up to four words are one shingle."""
    from xxhash import xxh3_64_intdigest
    word_lists = [(t or "").encode().lower().split() for t in texts]
    sets = []
    for words in word_lists:
        if len(words) < WORDS:
            sets.append(np.array([xxh3_64_intdigest(b" ".join(words), 1)] if words else [], np.uint64).view(np.int64))
            continue
        h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        mixed = sum((h[i:len(h) - WORDS + 1 + i] * _MIX[i] for i in range(1, WORDS)), h[:len(h) - WORDS + 1] * _MIX[0])
        mixed ^= mixed >> np.uint64(31)
        sets.append(np.unique(mixed.view(np.int64)))
    return sets


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit hash of a shingle set, None for the empty set."""
    from xxhash import xxh3_64_intdigest
    return int(np.uint64(xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)) if len(shingles) else None


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of batches with the shingle sets of their texts, about SLICE_CHARS at a time."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            size = max(1, int(batch.num_rows * SLICE_CHARS / max(batch.nbytes, 1)))
            part = batch.slice(start, size)
            yield part, shingle_sets(part.column("text").to_pylist())
            start += size


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size and id of each document, and counts of the shingles met more than once."""
    def counts(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(sets), return_counts=True)
        often = n > 1
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(1, pa.int64()), "text_hash": pa.nulls(1, pa.int64()), "n_shingles": pa.nulls(1, pa.int64()),
            "set_id": pa.nulls(1, pa.int64()), "shingles": pa.array([shingles[often]], pa.list_(pa.int64())),
            "counts": pa.array([n[often]], pa.list_(pa.int64()))})

    held, size = [], 0
    for part, sets in _slices(batches):
        none = pa.nulls(part.num_rows, pa.list_(pa.int64()))
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([set_id(s) for s in sets], pa.int64()), "shingles": none, "counts": none})
        held += sets
        size += sum(map(len, sets))
        if size >= COUNTED:
            yield counts(held)
            held, size = [], 0
    if held:
        yield counts(held)


def asked_by_size(n_shingles: int) -> int:
    """Shared prefix shingles that a set of this size asks for at least."""
    return 1 + n_shingles // LENGTHENED


class _Order:
    """Ranks shingles from rare to frequent and cuts prefixes."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        self.shingles, self.counts = np.append(shingles, np.iinfo(np.int64).max), np.append(counts, 0)

    def frequency(self, shingles: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.shingles[:-1], shingles)
        return np.where(self.shingles[at] == shingles, self.counts[at], 0)

    def prefix(self, shingles: np.ndarray) -> tuple[np.ndarray, int, int]:
        """Shingles of the lengthened prefix from rare to frequent, how many of them are
        indexed, and how many shared shingles are asked for."""
        frequency = self.frequency(shingles)
        ranked = np.lexsort((shingles, frequency))
        plain = len(shingles) - -(-PERCENT * len(shingles) // 100) + 1
        cost = int(frequency[ranked[:plain]].sum()) // plain
        least = asked_by_size(len(shingles))
        asked = least + min(cost.bit_length() // 2, MOST_EXTRA, len(shingles) - plain - least + 1)
        return shingles[ranked[:plain + asked - 1]], plain + least - 1, asked


def _index(order: _Order) -> Callable:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in _slices(batches):
            rows = []
            for shingles in sets:
                node = set_id(shingles)
                if node is None or node in seen:
                    continue
                seen.add(node)
                prefix, indexed, _ = order.prefix(shingles)
                rare = int(100 * np.mean(order.frequency(shingles) == 0))
                rows.append((prefix[:indexed], node, rare, len(shingles)))
            if rows:
                sizes = [len(r[0]) for r in rows]
                yield pa.RecordBatch.from_pydict({
                    "shingle": np.concatenate([r[0] for r in rows]), "node": np.repeat(np.array([r[1] for r in rows]), sizes),
                    "rare": np.repeat(np.array([r[2] for r in rows], np.int32), sizes),
                    "size": np.repeat(np.array([r[3] for r in rows], np.int32), sizes)})
    return index


def link_sets(nodes: np.ndarray, sets: list[np.ndarray], settled: np.ndarray, order: _Order) -> list[tuple[int, int]]:
    """Links that connect what is similar among ``sets``. Those marked as settled are known
    to be connected with each other."""
    size = np.array([len(s) for s in sets])
    prefixes = [order.prefix(s) for s in sets]
    asked = np.array([p[2] for p in prefixes])
    owner = np.repeat(np.arange(len(sets)), [len(p[0]) for p in prefixes])
    _, column, n = np.unique(np.concatenate([p[0] for p in prefixes]), return_inverse=True, return_counts=True)
    shared = n > 1
    table = np.zeros((len(sets), int(shared.sum())), np.float32)
    table[owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]] = 1
    label = np.where(settled, -1, np.arange(len(sets)))
    links = []
    for i in range(len(sets)):
        common = table[i + 1:] @ table[i]
        others = i + 1 + np.flatnonzero((common >= np.minimum(asked[i], asked[i + 1:]))
                                        & (100 * np.minimum(size[i], size[i + 1:]) >= PERCENT * np.maximum(size[i], size[i + 1:])))
        for j in others:
            if label[i] != label[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= PERCENT * (size[i] + size[j] - both):
                    links.append((int(nodes[i]), int(nodes[j])))
                    label[label == label[j]] = label[i]
    return links


def _compare(order: _Order) -> Callable:
    def compare(group: pa.Table) -> pa.Table:
        """Links within a group, and (node, NULL) for each node left apart from its centre."""
        import zstandard
        unpack = zstandard.ZstdDecompressor().decompress
        first = np.unique(group.column("node").to_numpy(), return_index=True)[1]
        group = group.take(first)
        nodes, centre = group.column("node").to_numpy(), group.column("centre")[0].as_py()
        ranked = np.argsort(nodes != centre, kind="stable")
        group, nodes = group.take(ranked), nodes[ranked]
        settled = group.column("settled").to_numpy()
        texts = [unpack(t).decode() for t in group.column("packed").to_pylist()]
        links = link_sets(nodes, shingle_sets(texts), settled, order)
        near, todo = {centre}, {}
        for a, b in links:
            todo.setdefault(a, []).append(b)
            todo.setdefault(b, []).append(a)
        ahead = [centre]
        while ahead:
            new = [b for b in todo.get(ahead.pop(), ()) if b not in near]
            near.update(new)
            ahead += new
        links += [(int(node), None) for node in nodes if node not in near]
        return pa.table({"centre": pa.array([centre] * len(links), pa.int64()), "a": pa.array([x[0] for x in links], pa.int64()),
                         "b": pa.array([x[1] for x in links], pa.int64())})
    return compare


def _wanted_bits(wanted: DataFrame) -> np.ndarray:
    """One bit for each value of ``bit`` in ``wanted``, in words of 64."""
    word, place = F.shiftright("bit", 6), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int"))
    found = wanted.groupBy(word.alias("word")).agg(F.bit_or(place).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bits


def _pack(wanted: np.ndarray) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts that are wanted, and a few others that share their bits, compressed one by one."""
        import zstandard
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((wanted[bit >> 6] >> (bit & 63)) & 1 == 1))
            packed = [compress((t.as_py() or "").encode()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(packed, pa.binary())],
                                             ["doc_id", "text_hash", "packed"])
    return pack


def _compare_groups(docs: DataFrame, sizes: DataFrame, groups: DataFrame, order: _Order) -> DataFrame:
    """Links found within each (centre, part, block) of ``groups``. A text meets the list of
    its groups first, so it is moved once and then once per group. Most texts are in no
    group. A filter of fixed size holds them back before the join, which decides."""
    wanted = groups.groupBy("node").agg(F.collect_list(F.struct("centre", "part", "block", "settled")).alias("groups")).join(sizes, "node")
    wanted = wanted.select("node", "groups", F.col("at.doc_id").alias("at_id"), F.col("at.text_hash").alias("at_hash"))
    wanted = stage_table(wanted, "compared-documents")
    bit = lambda doc_id, text_hash: F.pmod(F.xxhash64(doc_id, text_hash), F.lit(FILTER_BITS)).alias("bit")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").select("*", bit("doc_id", "text_hash"))
    texts = texts.mapInArrow(_pack(_wanted_bits(wanted.select(bit("at_id", "at_hash")))), "doc_id long, text_hash long, packed binary")
    met = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("at_id")) & (F.col("text_hash") == F.col("at_hash")))
    return (met.select("node", "packed", F.inline("groups")).groupBy("centre", "part", "block")
            .applyInArrow(_compare(order), "centre long, a long, b long"))


def _links(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Links (a, b) between set ids that connect all similar sets."""
    counts = (profiles.where(F.col("shingles").isNotNull()).select(F.inline(F.arrays_zip("shingles", "counts")))
              .groupBy("shingles").agg(F.sum("counts").alias("n")).orderBy(F.desc("n"), "shingles").limit(FREQUENT).toPandas()
              .sort_values("shingles"))
    order = _Order(counts["shingles"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))

    def shared(rows: DataFrame) -> DataFrame:
        """Index rows of shingles that several nodes of like size have, with one of these as
        the centre: one with few shingles of its own, so likely the origin of copies."""
        by_size = Window.partitionBy("shingle").orderBy("size", "node")
        rows = rows.select("shingle", "node", "rare", "size", F.lag("node").over(by_size).alias("last_node"), F.lag("size").over(by_size).alias("last_size"))
        rows = rows.withColumn("run", F.count_if(100 * F.col("last_size") < PERCENT * F.col("size")).over(by_size))
        # Copies indexed by different tasks give equal rows, side by side here; the first one counts.
        rows = rows.where(F.col("last_node").isNull() | (F.col("last_node") != F.col("node")))
        of_run = Window.partitionBy("shingle", "run").orderBy("rare", "node")
        rows = rows.select("shingle", "node", "rare", "size", F.first("node").over(of_run).alias("centre"), F.lead("node").over(of_run).alias("next"))
        return rows.where((F.col("centre") != F.col("node")) | F.col("next").isNotNull()).drop("next")

    index = docs.select("text").mapInArrow(_index(order), "shingle long, node long, rare int, size int")
    index = stage_table(shared(index), "shared-shingles")
    # The smallest set that can be similar asks for the least.
    asked = 1 + F.floor(F.ceil(PERCENT * F.col("size") / 100) / LENGTHENED)
    for _ in range(PRUNINGS):
        linkable = index.groupBy("node", "size").count().where(F.col("count") >= asked).select("node")
        index = stage_table(shared(index.join(linkable, "node", "left_semi")), "shared-shingles")
    stars = index.where("centre != node").select("centre", "node").distinct()
    sizes = profiles.where(F.col("set_id").isNotNull()).groupBy(F.col("set_id").alias("node")).agg(
        F.max("n_shingles").alias("n_shingles"), F.min(F.struct("doc_id", "text_hash")).alias("at"))
    stars = stage_table(stars.join(sizes, "node").select("centre", "node", "n_shingles"), "stars")

    parts = lambda df: df.groupBy("centre").agg(F.ceil(F.sum(F.col("n_shingles") + 300) / PART_WEIGHT).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    inner = stars.join(parts(stars), "centre").select("centre", "parts", "node", "n_shingles", part.alias("part"))
    centres = inner.select("centre", "parts").distinct().select("centre", F.col("centre").alias("node"), every("parts").alias("part"))
    groups = inner.select("centre", "node", "part").unionByName(centres).withColumns({"block": F.lit(0).cast("long"), "settled": F.lit(False)})
    first = stage_table(_compare_groups(docs, sizes, groups, order), "star-links")

    # Stars of several parts: what stayed apart from the centre meets the other parts.
    left = first.where("b IS NULL").select("centre", F.col("a").alias("node"), F.lit(True).alias("apart"))
    split = stage_table(inner.where("parts > 1").join(left, ["centre", "node"], "left"), "split-stars")
    if split.where("apart").isEmpty():
        return first.where(F.col("b").isNotNull()).select("a", "b")
    apart = split.where("apart").withColumnRenamed("parts", "all_parts")
    apart = apart.join(parts(apart), "centre").select("centre", "node", "all_parts", part.alias("block"), "parts")
    blocks = apart.select("centre", F.col("parts").alias("blocks")).distinct()
    rest = split.join(blocks, "centre").select("centre", "node", "part", every("blocks").alias("block"), F.col("apart").isNull().alias("settled"))
    spread = apart.select("centre", "node", every("all_parts").alias("part"), "block", F.lit(False).alias("settled"))
    second = _compare_groups(docs, sizes, rest.unionByName(spread), order)
    return first.unionByName(second).where(F.col("b").isNotNull()).select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest document id that links lead to, the document's own
    included. Documents without words have no shingles and are linked with nothing. Rows
    that repeat an id are documents of their own that share it. A NULL id counts as larger
    than all others. Other columns of ``docs`` are not read.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    profiles = stage_table(texts.mapInArrow(
        _profile, "doc_id long, text_hash long, n_shingles long, set_id long, shingles array<long>, counts array<long>"), "shingle-profiles")
    components = connected_components(_links(docs, profiles)).select(F.col("node").alias("set_id"), "component")
    found = profiles.where(F.col("n_shingles").isNotNull()).select("doc_id", "text_hash", "n_shingles", "set_id")
    found = found.join(components, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    smallest = found.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "component", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id
    stays. All columns are kept. Rows that share the smallest id stay together, and so do
    documents of a group in which no id is known."""
    extra = near_duplicate_groups(docs).where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    extra = extra.select(F.col("doc_id").alias("extra_id"), F.col("text_hash").alias("extra_hash")).distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("extra_id")) & (F.xxhash64("doc.text") == F.col("extra_hash"))
    return rows.join(extra, same, "left_anti").select("doc.*")
