"""Document filter that cleans lines first and then judges what is left.

Lines that read like menus, decoration or standard notices are removed one by one; a
document goes when that removes more than half of its text. Before that, a document fails
outright when it is very short or mostly repeats itself. Everything is built-in column
functions, evaluated in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.columns import WORD_BREAK, let, total, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50

# Line rules.
MAX_SYMBOL_PERCENT = 5      # of a line's characters
MAX_SHOUT_PERCENT = 5       # of a line's characters, counting doubled ! and ?
MENU_ITEM_CHARS = 25        # a shorter line must end like a sentence
SENTENCE_END = "[.!?:;,…。！？\"'”’»)\\]]\\s*$"
# Standard notices and controls of web pages in English, German, French and Spanish.
NOTICES = [
    "all rights reserved", "cookie (?:policy|settings)", "accept (?:all )?cookies", "enable javascript", "privacy policy",
    "terms of (?:use|service)", "skip to (?:main )?content", "click here", "sign up for our newsletter",
    "share (?:this )?on (?:facebook|twitter)",
    "alle rechte vorbehalten", "cookie-einstellungen", "alle cookies akzeptieren", "datenschutzerklärung",
    "nutzungsbedingungen", "zum inhalt springen", "hier klicken", "newsletter abonnieren",
    "tous droits réservés", "accepter (?:tous )?les cookies", "politique de confidentialité", "conditions d['’]utilisation",
    "aller au contenu", "cliquez ici", "inscrivez-vous à notre newsletter",
    "todos los derechos reservados", "aceptar (?:todas )?las cookies", "política de (?:privacidad|cookies)", "términos de uso",
    "saltar al contenido", "haga clic aquí", "suscríbase a nuestro boletín"]
# Most words begin with none of the notices' first letters, which is quickly seen.
_FIRST = "".join(sorted({notice[0] for notice in NOTICES}))
BOILERPLATE = f"\\b(?=[{_FIRST}{_FIRST.upper()}])(?iu:{'|'.join(NOTICES)})"


def _n_chars_of(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def line_passes(line: Column) -> Column:
    """Whether a line reads like running text; blank lines pass."""
    size = F.length(line)
    shouts = size - F.length(F.replace(F.replace(line, F.lit("!!"), F.lit("")), F.lit("??"), F.lit("")))
    return ((_n_chars_of(line, SYMBOLS) * 100 <= size * MAX_SYMBOL_PERCENT)
            & (shouts * 100 <= size * MAX_SHOUT_PERCENT)
            & ((size >= MENU_ITEM_CHARS) | (F.trim(line) == "") | line.rlike(SENTENCE_END))
            & ~line.rlike(BOILERPLATE))


def repeated_words(word_list: Column) -> Column:
    """How many words lie in a window of three that the text holds twice or more."""
    def covered(starts: Column) -> Column:
        """Words in windows of three at the given, sorted places."""
        return total(F.transform(starts, lambda at, k: F.least(
            F.lit(3), F.coalesce(F.get(starts, k + 1) - at, F.lit(3)))))

    def repeats(ranked: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ranked, k)["hash"] == x["hash"], F.lit(False))
        return F.transform(F.filter(ranked, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["at"])

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(let(ranked, repeats)), covered))

    return let(let(word_list, windows), count)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every input row as the struct ``doc``, with its measures, ``clean_text`` and ``kept``.

    Measures: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` and ``base_failed``. A NULL text
    counts as empty, and an empty one fails. Repeated rows are judged alike. The columns
    of ``docs`` may have any names, since they stay inside the struct.
    """
    text = F.coalesce("text", F.lit(""))
    word_list, lines = words(text), F.split(text, "\n")
    with_word = F.filter(lines, lambda line: ~line.rlike(f"^(?:{WORD_BREAK})?\\z"))
    of_words = let(word_list, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    of_lines = let(with_word, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    measured = docs.select(
        F.struct("*").alias("doc"), of_words.alias("m"), _n_chars_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        of_lines.alias("n_dup_lines"), F.array_join(F.filter(lines, line_passes), "\n").alias("clean_text"))
    n_words, repeated = F.col("m.n_words"), F.col("m.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (repeated * 100 > n_words * MAX_REPEATED_PERCENT)
    enough = F.length("clean_text") * 100 >= F.length(F.coalesce("doc.text", F.lit(""))) * (100 - MAX_LOST_PERCENT)
    return measured.select("doc", "m.*", "n_symbols", "n_dup_lines", failed.alias("base_failed"),
                           (~failed & enough).alias("kept"), "clean_text")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failing lines removed from ``text`` and all other
    columns as they were."""
    kept = judge_documents(docs).where("kept")
    return kept.select(F.col("doc").withField("text", F.col("clean_text")).alias("doc")).select("doc.*")
