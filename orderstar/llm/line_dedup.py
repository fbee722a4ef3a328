"""Removal of passages that repeat earlier ones, wherever lines break.

A passage is a run of ``min_words`` words or more. The first place of a passage (smallest
document id, then first in the text) keeps it; later ones lose it. Shorter repeats stay.

Copies of a passage are often wrapped differently or begin and end inside lines, so the
units hashed are short lines of a fixed number of words that begin at every word. Winnowing
keeps few of them: of the lines that begin in any window, the one that starts with the
smallest hash. Windows and lines together span ``min_words`` words, so all copies of a
passage share a fingerprint. Each fingerprint is joined to its first place; neighbours that
lie equally far from theirs form one match. Matches are extended in both directions, word by
word: all runs of ``min_words`` words around their ends are hashed, in every text that has
the fingerprints there, and looked up. That finds each repeated passage to its last word,
also where several earlier texts hold parts of it.

Only fingerprints, places and the runs around the ends of matches are shuffled, and the
texts that hold them. A filter of fixed size lets the other texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.columns import let, words
from orderstar.sources.files import stage_table

MIN_WORDS = 50
START = 4                   # words whose hash decides which lines are fingerprints
FILTER_BITS = 1 << 24       # 64 bits a row: 262,144 rows at most are broadcast
WORD_WITH_BREAK = "[ \\t-\\r]*[^ \\t-\\r]+"


def _key(doc_id: str, text: str) -> Column:
    """What tells documents apart, in the order in which they keep passages."""
    return F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _length(min_words: int) -> int:
    """Words of a fingerprint."""
    return max(1, min_words // 2)


def _over_next(values: Column, window: int, pick: Callable[[Column, Column], Column]) -> Column:
    """For each value, ``pick`` (least or greatest) over it and those after it, ``window`` in
    all. Each step joins two neighbouring windows, so few steps do."""
    def joined(with_: int) -> Column:
        return let(values, lambda v: F.zip_with(v, F.slice(v, with_ + 1, F.size(v)), pick))

    width = 1
    while width < window:
        step = min(width, window - width)
        values = joined(step)
        width += step
    return values


def _fingerprints(docs: DataFrame, min_words: int) -> DataFrame:
    """``key`` of each document, and ``at`` (word, from 0) and ``hash`` of its fingerprints."""
    length = _length(min_words)
    window = min_words - length + 1

    def chosen(hashes: Column) -> Column:
        starts = F.transform(F.sequence(F.lit(1), F.size(hashes) - length + 1), lambda i: F.xxhash64(F.slice(hashes, i, min(START, length))))

        def marks(starts: Column) -> Column:
            smallest = F.slice(_over_next(starts, window, lambda a, b: F.least(a, b)), 1, F.size(starts) - window + 1)
            # The windows that a start lies in begin up to window - 1 places before it.
            of_windows = _over_next(F.concat(F.array_repeat(F.lit(None).cast("long"), window - 1), smallest), window, lambda a, b: F.greatest(a, b))
            same = F.zip_with(starts, of_windows, lambda a, b: a == b)
            return F.filter(F.transform(same, lambda is_mark, i: F.when(is_mark, i)), lambda i: i.isNotNull())

        lines = F.transform(let(starts, marks), lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(hashes, i + 1, length)).alias("hash")))
        return F.when(F.size(hashes) >= min_words, lines)

    return docs.select(_key("doc_id", "text").alias("key"), F.inline(let(_word_hashes(F.col("text")), chosen)))


def _matched(docs: DataFrame, min_words: int) -> DataFrame:
    """Fingerprints that several places share, with the ``home`` that has each first. Those
    elsewhere have the match they are part of: the words from ``first`` to before ``end``,
    which ``home`` holds ``ahead`` words earlier."""
    length = _length(min_words)
    marks = stage_table(_fingerprints(docs, min_words), "fingerprints")
    homes = marks.groupBy("hash").agg(F.min(F.struct("key", "at")).alias("home"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = marks.join(homes.select("hash", "home"), "hash")
    met = met.select("key", "at", "hash", F.col("home.key").alias("home"), (F.col("at") - F.col("home.at")).alias("ahead"))
    lane = Window.partitionBy("key", "home", "ahead")
    in_order = lane.orderBy("at")
    met = met.withColumn("apart", F.coalesce(F.col("at") - F.lag("at").over(in_order) > length, F.lit(False)))
    met = met.withColumn("match", F.count_if("apart").over(in_order))
    match = Window.partitionBy("key", "home", "ahead", "match")
    return met.withColumns({"first": F.min("at").over(match), "end": F.max("at").over(match) + length}).drop("apart", "match")


def _possibly_in(keys: Column, wanted: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``possible``: false only if ``keys`` is not among ``key`` of ``wanted``."""
    bit = lambda key: F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    mask = lambda key: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit(key), F.lit(64)).cast("int"))
    filled = wanted.groupBy(F.shiftright(bit(F.col("key")), 6).alias("filter_row")).agg(F.bit_or(mask(F.col("key"))).alias("filter_bits"))
    met = rows.join(F.broadcast(filled), F.shiftright(bit(keys), 6) == F.col("filter_row"), "left")
    possible = F.coalesce(F.col("filter_bits").bitwiseAND(mask(keys)) != 0, F.lit(False))
    return met.withColumn("possible", possible).drop("filter_row", "filter_bits")


def _runs_around(docs: DataFrame, marks: DataFrame, min_words: int) -> DataFrame:
    """``key``, ``at`` and ``run`` (hash) of all runs of ``min_words`` words that hold one of ``marks``."""
    reach = min_words - _length(min_words)
    asked = stage_table(marks.groupBy("key").agg(F.collect_set("at").alias("marks")), "match-ends")

    def runs(hashes: Column) -> Column:
        starts = F.transform("marks", lambda m: F.sequence(F.greatest(m - reach, F.lit(0)), F.least(m, F.size(hashes) - min_words)))
        return F.transform(F.array_distinct(F.flatten(starts)), lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(hashes, i + 1, min_words)).alias("run")))

    texts = docs.select(_key("doc_id", "text").alias("text_key"), "text")
    texts = _possibly_in(F.col("text_key"), asked, texts).where("possible").select(F.col("text_key").alias("key"), "text")
    return texts.join(asked, "key").select("key", F.inline(let(_word_hashes(F.col("text")), runs)))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``key`` of the document, and ``first`` and ``last`` word (from 0) of runs of words
    that occur at an earlier place too; they may overlap."""
    marks = stage_table(_matched(docs, min_words), "matches")
    elsewhere = (F.col("key") != F.col("home")) | (F.col("ahead") >= min_words)
    whole = marks.where(elsewhere & (F.col("end") - F.col("first") >= min_words)).select("key", "first", (F.col("end") - 1).alias("last")).distinct()

    # A run around any other fingerprint lies within its match.
    near_end = (F.col("at") - F.col("first") < min_words - _length(min_words)) | (F.col("end") - F.col("at") < min_words) | ~elsewhere
    at_home = (F.col("key") == F.col("home")) & (F.col("ahead") == 0)
    open_marks = marks.where(near_end & ~at_home).select("hash").distinct()
    runs = stage_table(_runs_around(docs, marks.join(open_marks, "hash", "left_semi"), min_words), "runs-at-match-ends")
    earliest = runs.groupBy("run").agg(F.min(F.struct("key", "at")).alias("place"), F.count(F.lit(1)).alias("n")).where("n > 1")
    apart = (F.col("place.key") != F.col("key")) | (F.col("place.at") + min_words <= F.col("at"))
    ends = runs.join(earliest.select("run", "place"), "run").where(apart)
    return whole.unionByName(ends.select("key", F.col("at").alias("first"), (F.col("at") + min_words - 1).alias("last")))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every input row as the struct ``doc``, with ``clean_text`` and ``n_removed`` words.

    The blanks and line breaks before a removed word go with it. A NULL text stays NULL and
    an empty one empty; texts of any length are searched whole. Rows that repeat both id and
    text are one document and come out alike; rows that share only the id are documents of
    their own. NULL ids come after all others. Columns of ``docs`` may have any names.
    """
    by_doc = Window.partitionBy("key")
    before = by_doc.orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    cuts = repeated_runs(docs, min_words).withColumn("from", F.coalesce(F.max("last").over(before), F.lit(-1)) + 1)
    gap = F.struct("from", (F.col("first") - F.col("from")).alias("size"))
    cuts = cuts.groupBy("key").agg(F.sort_array(F.collect_list(F.when(F.col("first") > F.col("from"), gap))).alias("gaps"),
                                   F.min("first").alias("start"), (F.max("last") + 1).alias("rest"))
    cuts = stage_table(cuts, "repeated-passages")

    def keep(found: Column) -> Column:
        parts = F.transform("gaps", lambda g: F.slice(found, g["from"] + 1, g["size"]))
        kept = F.concat(F.flatten(parts), F.slice(found, F.col("rest") + 1, F.size(found)))
        return let(kept, lambda k: F.struct(F.array_join(k, "").alias("text"), (F.size(found) - F.size(k)).alias("n")))

    rows = docs.select(F.struct("*").alias("doc"))
    rows = _possibly_in(_key("doc.doc_id", "doc.text"), cuts, rows)
    text = F.col("doc.text")
    met = rows.where("possible").join(cuts, _key("doc.doc_id", "doc.text") == F.col("key"), "left")
    kept = F.when(F.col("key").isNotNull(), let(F.regexp_extract_all(text, F.lit(WORD_WITH_BREAK), F.lit(0)), keep))
    met = met.select("doc", "start", kept.alias("kept"))
    end = F.regexp_extract(text, "[ \\t-\\r]*\\z", 0)
    clean = F.when(F.col("start") == 0, F.regexp_replace("kept.text", "\\A[ \\t-\\r]+", "")).otherwise(F.col("kept.text"))
    met = met.select("doc", F.when(F.col("kept").isNull(), text).otherwise(F.concat(clean, end)).alias("clean_text"),
                     F.coalesce("kept.n", F.lit(0)).alias("n_removed"))
    return met.unionByName(rows.where("NOT possible").select("doc", text.alias("clean_text"), F.lit(0).alias("n_removed")))


def dedup_documents(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without their later repeated passages, all other columns as they
    were. Documents of which no word is left go; those that had none before stay."""
    done = remove_repeated_passages(docs, min_words).where((F.col("n_removed") == 0) | F.col("clean_text").rlike("[^ \\t-\\r]"))
    return done.select(F.col("doc").withField("text", F.col("clean_text")).alias("doc")).select("doc.*")
