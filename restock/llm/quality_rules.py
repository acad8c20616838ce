"""Heuristic quality rules for web text, as one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was", "a", "an", "on", "are", "be", "it",
    "der", "die", "das", "und", "ist", "von", "mit", "den", "zu", "ein", "eine", "für", "auf", "nicht", "im",
    "le", "la", "les", "des", "et", "est", "un", "une", "du", "de", "que", "qui", "dans", "pour", "par",
    "el", "los", "las", "y", "en", "del", "se", "por", "con", "una", "es", "como", "para", "su",
)


class Rule(NamedTuple):
    """Keep a text only if minimum <= numerator / denominator <= maximum."""

    name: str
    numerator: str
    denominator: str
    minimum: float
    maximum: float


#: Ratios of the measures below.  The bounds are loose: a rule should only catch text
#: that is plainly not prose.
RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbol_ratio", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_word_ratio", "n_stop_words", "n_words", 0.01, 1.0),
    Rule("duplicate_line_ratio", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to `value`, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _count_of(text: Column, letters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, letters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur at least twice.

    Windows are compared by hash.  Only texts that repeat a window are looked at closely:
    sorting the windows brings equal ones together, and each repeated start covers the
    words up to the next repeated start, five at most.
    """
    def hashed(i: Column) -> Column:
        return F.xxhash64(*(F.get(words, i + k) for k in range(5)))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            def repeats(e: Column, k: Column) -> Column:
                return (F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False))
                        | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False)))

            return F.array_sort(F.transform(F.filter(s, repeats), lambda e: e["i"]))

        def total(at: Column) -> Column:
            lengths = F.transform(at, lambda i, k: F.least(F.lit(5), F.coalesce(F.get(at, k + 1) - i, F.lit(5))))
            return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)

        return _let(_let(ordered, starts), total)

    def unless_distinct(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 5), hashed)
    return F.when(F.size(words) < 6, F.lit(0)).otherwise(_let(windows, unless_distinct))


def _measures(text: Column) -> Column:
    """Counts the rules are made of, as one struct."""
    def with_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
            _count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).cast("long").alias("n_stop_words"),
            _repeated_words(words).cast("long").alias("n_repeat_words"))

    def with_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACE, "")) > 0)
    return F.struct(_let(words, with_words).alias("w"), _let(lines, with_lines).alias("l"))


def quality_verdicts(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measures and verdict of every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_stop_words, n_lines, base_failed (fewer than 10 words, or more than a fifth of them in
    repeated 5-word windows), failed_rule (the first of `rules` that is broken, else null)
    and kept.  A null or empty text has no words, so it fails.  Rows are judged one by one:
    repeated rows get equal verdicts, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = docs.select("doc_id", _measures(text).alias("m")).select("doc_id", "m.w.*", "m.l.*")
    broken = None
    for rule in rules:
        low = F.col(rule.numerator) < F.lit(rule.minimum) * F.col(rule.denominator)
        high = F.col(rule.numerator) > F.lit(rule.maximum) * F.col(rule.denominator)
        broken = F.when(low | high, rule.name) if broken is None else broken.when(low | high, rule.name)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("base_failed", base)
            .withColumn("failed_rule", broken if broken is not None else F.lit(None).cast("string"))
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "n_stop_words", "n_lines", "base_failed", "failed_rule", "kept"))
