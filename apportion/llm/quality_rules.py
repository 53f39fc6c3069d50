"""Quality rules: measures of a text and a table of thresholds, compiled into one projection.

Every measure is a built-in expression, so a corpus is judged in a single pass without user
functions or shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.tables import GAP, read

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "as", "on", "be", "at", "by",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "qui", "dans", "pour", "au", "sur",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "des", "ein", "eine", "auf", "dem", "im",
    "el", "los", "las", "del", "y", "en", "con", "por", "para", "se", "su", "al", "una", "es",
)

# A text passes a rule if its measure lies between the bounds, both included; None leaves a side open.
RULES: tuple[tuple[str, Callable[[Column], Column], float | None, float | None], ...] = (
    ("word_length", lambda m: m.word_chars / m.n_words, 2.0, 12.0),
    ("symbol_ratio", lambda m: m.n_symbols / m.n_words, None, 0.1),
    ("exclamation_ratio", lambda m: m.n_exclamations / m.n_words, None, 0.1),
    ("stop_word_ratio", lambda m: m.n_stop_words / m.n_words, 0.01, None),
    ("duplicate_line_ratio", lambda m: m.n_dup_lines / F.greatest(m.n_lines, F.lit(1)), None, 0.5),
)

MIN_WORDS = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _n_repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash. The few hashes that repeat are looked up for each window; a text
    with many of them has its windows sorted instead, so that the work never grows with their product.
    """
    window_hashes = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def n_covered(starts: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    def by_lookup(hashes: Column, repeated: Column) -> Column:
        at = F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i))
        return n_covered(F.array_compact(at))

    def by_sorting(hashes: Column) -> Column:
        tagged = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(tagged, lambda s: n_covered(F.transform(
            F.filter(s, lambda x, j: x.h.eqNullSafe(F.get(s, j + 1).h)
                     | ((j > 0) & x.h.eqNullSafe(F.get(s, F.greatest(j - 1, F.lit(0))).h))),
            lambda x: x.i)))

    def of_hashes(hashes: Column) -> Column:
        repeated = _let(F.sort_array(hashes), lambda s: F.array_distinct(F.filter(s, lambda h, j: h == F.get(s, j + 1))))
        return _let(repeated, lambda r: F.when(F.size(r) == 0, 0).when(F.size(r) <= 32, by_lookup(hashes, r))
                    .otherwise(by_sorting(hashes)))

    return _let(window_hashes, of_hashes)


def measures(text: Column) -> Column:
    """Struct of the measures of a text; a null text counts as an empty one."""
    whole = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda marks: F.length(whole) - F.length(F.regexp_replace(whole, f"[{marks}]+", ""))

    def of_words(words: Column) -> Column:
        return _let(lines, lambda rows: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count(SYMBOLS).cast("long").alias("n_symbols"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
            _n_repeat_words(words).cast("long").alias("n_repeat_words"),
            count("!").cast("long").alias("n_exclamations"),
            F.size(F.filter(words, lambda w: w.isin(*dict.fromkeys(STOP_WORDS)))).cast("long")
            .alias("n_stop_words"),
            F.size(rows).cast("long").alias("n_lines"),
        ))

    return _let(F.filter(F.split(whole, GAP), lambda w: w != ""), of_words)


def passes(m: Column, rules=RULES) -> Column:
    """Whether a struct of measures keeps to every rule of the table."""
    bounds = [value(m) >= low for _, value, low, _ in rules if low is not None]
    bounds += [value(m) <= high for _, value, _, high in rules if high is not None]
    return F.coalesce(reduce(lambda a, b: a & b, bounds), F.lit(False))


def judge(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """Add a struct `quality` with the measures, `base_failed` and `kept` to every row.

    A text fails at base if it has under 50 words or if over half of its words stand in repeated
    three-word windows; a null or empty text therefore fails. Any other text is kept if it passes the
    rules. Equal rows get equal results, an empty table gives an empty one, and a column that is already
    named `quality` is replaced.
    """
    def verdict(m: Column) -> Column:
        failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > 50 * m.n_words)
        return m.withField("base_failed", failed).withField("kept", ~failed & passes(m, rules))

    return docs.withColumn("quality", _let(measures(F.col(text)), verdict))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document of the folder."""
    judged = judge(read(spark, data_dir, "documents", "doc_id", "text")).select("doc_id", "quality")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[F.col(f"quality.{n}").alias(n) for n in names])
