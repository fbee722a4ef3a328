"""Spelling variants: frequent words that differ by one letter from a more frequent one.

Words that differ by one inserted, deleted or replaced letter have nearly the same letter
counts: the squared distance of the count vectors is at most two, and the lengths are equal
or adjacent. Words lie in blocks, and NumPy multiplies the letter-count matrix of a block with
itself (its Gram matrix), which gives all squared distances at once. The few pairs at a
distance of two or less are then compared letter by letter.

One edit leaves the first or the second half of a word as it was. So a block only holds
words that share one half, and each word lies in few blocks however many words there are.
Small blocks of a length are handled together; a half that very many words share is split,
and each two of its parts meet in a block of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.sources.files import stage_table

RUNS = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LETTERS, MIN_COUNT = 5, 3
DOMINANCE = 2               # a word's form occurs so many times as often
SLIP = 97                   # one in so many runs loses a letter
BLOCK = 1_000               # words of a block, as a rule
COLUMNS = 64                # letters are counted by code point modulo this number


def with_slips(doc_id: Column, run: Column) -> Column:
    """The run, or for one in SLIP runs what is left when it loses a letter. A hash of
    document and run decides, so all equal runs of a document fare alike."""
    draw = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), run).cast("binary"))
    place = F.pmod(draw, F.length(run)).cast("int")
    shorter = F.concat(F.substring(run, F.lit(1), place), F.substring(run, place + 2, F.length(run)))
    return F.when(F.pmod(draw, F.lit(SLIP)) == 0, shorter).otherwise(run)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all words with MIN_LETTERS letters that occur MIN_COUNT times."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUNS), 0)).alias("run"))
    lower = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", CAPITALS, CAPITALS.lower())).otherwise(F.col("run"))
    runs = runs.select("doc_id", lower.alias("run"))
    words = runs.select(with_slips(F.col("doc_id"), F.col("run")).alias("word"))
    return words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter occurs in each word, letters taken modulo COLUMNS."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % COLUMNS
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(owner * COLUMNS + letters, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(np.float64)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether ``b``, which is as long as ``a`` or longer by one, differs by one edit."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


def _near_pairs(block: pa.Table) -> pa.Table:
    """Pairs (a, b) of near words in a block, ``b`` being as long or longer by one."""
    words, n, part = block.column("word").to_pylist(), block.column("n").to_numpy(), block.column("part").to_numpy()
    shorter, by_end = block.column("shorter")[0].as_py(), block.column("by_end")[0].as_py()
    mixed = block.column("parts_differ")[0].as_py()
    length = np.array([len(w) for w in words])
    counts = letter_counts(words)
    norms = (counts ** 2).sum(axis=1)
    half, found = shorter // 2, []
    base = np.flatnonzero(length == shorter)
    for start in range(0, len(base), BLOCK):
        rows = base[start:start + BLOCK]
        squared = norms[rows, None] + norms - 2 * counts[rows] @ counts.T
        # Words of equal length meet twice; one of the two meetings counts.
        close = (squared <= 2) & ((length > shorter) | (rows[:, None] < np.arange(len(words))))
        if mixed:
            close &= part[rows, None] != part
        for i, j in zip(*np.nonzero(close)):
            a, b = words[rows[i]], words[j]
            # Pairs that share the first half are found there.
            if one_edit_apart(a, b) and (a[:half] != b[:half] if by_end else a[:half] == b[:half]):
                found.append((a, n[rows[i]], b, n[j]))
    columns = list(zip(*found)) or [()] * 4
    return pa.table({"a": pa.array(columns[0], pa.string()), "n_a": pa.array(columns[1], pa.int64()),
                     "b": pa.array(columns[2], pa.string()), "n_b": pa.array(columns[3], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """``a``, ``n_a``, ``b`` and ``n_b`` of each two words that differ by one edit, once."""
    size = F.length("word")
    place = lambda shorter, by_end: F.struct(shorter.alias("shorter"), F.lit(by_end).alias("by_end"), (
        F.substring("word", F.floor(shorter / 2) + 1 + (size - shorter), size) if by_end
        else F.substring("word", F.lit(1), F.floor(shorter / 2))).alias("half"))
    places = F.array(*(place(shorter, by_end) for shorter in (size, size - 1) for by_end in (False, True)))
    held = stage_table(words.select("word", "n", F.inline(places)), "word-halves")
    halves = held.groupBy("shorter", "by_end", "half").agg(F.count(F.lit(1)).alias("n_words"))
    of_length = halves.groupBy("shorter", "by_end").agg(F.ceil(F.sum("n_words") / BLOCK).alias("blocks"))
    crowded = halves.where(F.col("n_words") > 4 * BLOCK).select("shorter", "by_end", "half", F.ceil(F.col("n_words") / (2 * BLOCK)).alias("parts"))
    held = held.join(of_length, ["shorter", "by_end"]).join(crowded, ["shorter", "by_end", "half"], "left")
    held = held.withColumn("part", F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    met = held.select("*", other.alias("other")).select(
        "word", "n", "shorter", "by_end", "part", (F.col("part") != F.col("other")).alias("parts_differ"),
        F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("half"), "blocks")).alias("block"),
        F.when(F.col("parts").isNotNull(), F.struct("half", F.least("part", "other"), F.greatest("part", "other"))).alias("crowd"))
    return met.groupBy("shorter", "by_end", "block", "crowd", "parts_differ").applyInArrow(
        _near_pairs, "a string, n_a long, b string, n_b long")


def _roots(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, where the links (``word``, ``form``) lead to in the end. Each pass
    doubles the length of the steps. Counts grow by DOMINANCE with each link, so there are no
    circles and few passes."""
    steps = stage_table(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "form-steps")
    while not steps.where("moved").isEmpty():
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stage_table(steps.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "form-steps")
    return steps.select("word", "root")


def group_spellings(docs: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of each frequent word.

    Words are runs of letters with A-Z in lower case; one in SLIP runs loses a letter first,
    so that there are variants to find whatever the texts. ``n_near`` counts the frequent words
    that differ by one inserted, deleted or replaced letter. The most frequent of these is the
    word's ``form``, ties going to the first in code-point order, if it occurs DOMINANCE times
    as often; otherwise there is none. ``root`` is where forms lead to, the word itself without
    one. NULL and empty texts have no words, rows that repeat count each time, and runs of a
    document without id lose no letter. Words and texts may be of any length. Other columns
    than ``doc_id`` and ``text`` are not read.
    """
    words = stage_table(count_words(docs), "frequent-words")
    pairs = near_words(words)
    near = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.col("a").alias("b"), F.col("n_a").alias("n_b")))
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word"))).alias("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("best.n") >= DOMINANCE * F.col("n"), F.col("best")).alias("best"))
    found = stage_table(found.select("word", "n", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")), "forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
