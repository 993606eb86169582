"""Quality rules whose thresholds come from the corpus.

Every document gets measures that are rates per word or line. Quantile sketches of them
are kept for each language and source; they merge, so that the fewer documents a source has,
the more its language counts, and the whole corpus for a small language. A document fails a
measure that lies far beyond the upper quantiles of its group. A group without outliers loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cadence.llm.corpus import SPACE, plain_spaces, text_or_empty
from cadence.sources.tables import saved

WINDOW = 5

#: Measures that fail a document when they are far above the usual, each with the least room
#: above the usual. It decides only where most documents of a group have the same value.
#: Repeated words are left to the fixed rule, which good documents come close to.
LEAST_ROOM = {"symbols_per_word": 0.25, "marks_per_word": 0.2, "capitals_per_word": 0.2, "repeated_lines": 0.35,
              "letters_per_word": 1.0}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _without(text: Column, characters: str) -> Column:
    """Length of ``text`` without the characters of a class."""
    return F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def with_counts(documents: DataFrame) -> DataFrame:
    """Adds to each document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (words
    in five-word windows that occur twice or more in the text), n_lines, n_marks (characters
    that are neither letters, digits nor white space) and n_capitals (A-Z)."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    counted = documents.select(
        *documents.columns,
        plain_spaces(text).alias("_spaced"),
        (F.length(text) - _without(text, "#*$%&|<>")).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
        _without(text, rf"\p{{L}}\p{{N}}{SPACE}").alias("n_marks"),
        (F.length(text) - _without(text, "A-Z")).alias("n_capitals"))
    counted = counted.withColumns({
        "_words": F.array_remove(F.split("_spaced", " "), ""),
        "word_chars": F.length(F.replace("_spaced", F.lit(" "), F.lit(""))).cast("long"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")}).drop("_spaced", "_lines")
    counted = counted.withColumn("n_words", F.size("_words").cast("long"))
    return repeated_window_words(counted, "_words").drop("_words")


def repeated_window_words(rows: DataFrame, words: str) -> DataFrame:
    """Adds n_repeat_words from each text's array of words.

    Window hashes are built from those of two and four words. Their distinct count tells
    whether any window repeats. Only then are windows sorted together with their places, to
    count the words that the repeated ones cover. Each step is a column of its own, computed once.
    """
    size = F.size(words)

    def at(array: str, i: Column) -> Column:
        return F.get(F.col(array), i)

    def joined(left: str, right: str, words_on: int) -> Column:
        """Each item of ``left`` hashed with the item of ``right`` that many words further on."""
        return F.zip_with(left, F.slice(right, words_on + 1, size), lambda a, b: F.xxhash64(a, b))

    kept = [c for c in rows.columns]
    steps = {
        "_pairs": joined(words, words, 1),
        "_fours": joined("_pairs", "_pairs", 2),
        "_windows": F.slice(joined("_fours", words, WINDOW - 1), 1, F.greatest(size - (WINDOW - 1), F.lit(0))),
        "_repeats": F.size(F.array_distinct("_windows")) < F.size("_windows"),
        "_placed": F.when(F.col("_repeats"), F.sort_array(
            F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
        "_starts": F.sort_array(F.filter(F.transform("_placed", lambda p, i: F.when(
            (i > 0) & (p["h"] == at("_placed", F.greatest(i - 1, F.lit(0)))["h"]) | (p["h"] == at("_placed", i + 1)["h"]),
            p["i"])), lambda i: i.isNotNull())),
        "n_repeat_words": F.coalesce(F.aggregate(F.transform("_starts", lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(at("_starts", i + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b), F.lit(0)),
    }
    for name, column in steps.items():
        rows = rows.select("*", column.cast("long").alias(name) if name == "n_repeat_words" else column.alias(name))
    return rows.select(*kept, "n_repeat_words")


def with_measures(counted: DataFrame) -> DataFrame:
    """Adds the rates that :data:`LEAST_ROOM` names and ``base_failed``, the rules that hold everywhere."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return counted.withColumns({
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "capitals_per_word": F.col("n_capitals") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "letters_per_word": F.col("word_chars") / words,
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    })


def limits(measured: DataFrame, reach: float = 25.0, usual_docs: int = 200) -> DataFrame:
    """The highest value of each measure that passes, for each language and source.

    In each group it lies above the 80th percentile, by ``reach`` times the distance from the
    median to that percentile or by the least room. A source of n documents takes the
    share n^2 / (n^2 + ``usual_docs``^2) from its own limit and the rest from its language's, which is
    mixed with that of the whole corpus in the same way. Their sketches are merged from those of the sources.
    """

    def high(sketch: str, least: float) -> Column:
        upper, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.8, 0.5))
        return upper + F.greatest(reach * (upper - middle), F.lit(least))

    def mixed(count: str, own: Column, wider: Column) -> Column:
        n = F.col(count).cast("double")
        share = n * n / (n * n + usual_docs * usual_docs)
        return share * own + (1 - share) * wider

    by_source = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in LEAST_ROOM))
    by_language = by_source.groupBy(F.col("lang").alias("whole_lang")).agg(
        F.sum("n").alias("whole_n"), *(F.kll_merge_agg_double(m).alias(f"whole_{m}") for m in LEAST_ROOM))
    corpus = by_source.agg(*(F.kll_merge_agg_double(m).alias(f"corpus_{m}") for m in LEAST_ROOM))
    groups = by_source.join(by_language, F.col("lang").eqNullSafe(F.col("whole_lang"))).crossJoin(F.broadcast(corpus))
    return groups.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *(
        mixed("n", high(m, least), mixed("whole_n", high(f"whole_{m}", least), high(f"corpus_{m}", least))).alias(f"limit_{m}")
        for m, least in LEAST_ROOM.items()))


def judge(documents: DataFrame, keep: list[str] | None = None, reach: float = 25.0, usual_docs: int = 200) -> DataFrame:
    """Quality verdict of every document.

    documents: columns ``text`` (null: empty), ``lang`` and ``source`` (null is a group of its
    own). The columns ``keep`` (all by default) come back inside the struct ``document``,
    whatever their names. Adds
    the counts of :func:`with_counts`, ``base_failed`` (fewer than ten words, or over a fifth
    of them in repeated windows) and ``kept``. Each row gives one row.
    """
    rows = documents.select(F.struct(*(keep or documents.columns)).alias("document"), "text", "lang", "source")
    measured = saved(with_measures(with_counts(rows)).drop("text"), "quality")
    usual = limits(measured, reach, usual_docs)
    joined = measured.join(usual, F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")))
    passed = ~F.col("base_failed")
    for measure in LEAST_ROOM:
        passed &= F.col(measure) <= F.col(f"limit_{measure}")
    return joined.select("document", *COUNTS, "base_failed", passed.alias("kept"))
