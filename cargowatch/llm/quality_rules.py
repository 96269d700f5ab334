"""Judge texts by a table of thresholds, as one projection of built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargowatch.llm.text import words_of

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was are with as be on by this from or an at what "
    "der die das und ist von zu mit den nicht ein eine auf im dem des für sich auch als "
    "le la les de des et un une en est que pour dans qui sur au avec du pas par "
    "el los las y se del una por con no para su lo como más es al"
).split()

#: Measure, comparison that a good text meets, threshold.
RULES = (
    ("chars_per_word", ">=", 2.0),
    ("chars_per_word", "<=", 15.0),
    ("symbols_per_word", "<=", 0.25),
    ("exclamations_per_word", "<=", 0.5),
    ("stop_word_share", ">=", 0.02),
    ("duplicate_line_share", "<=", 0.4),
)


def _given(value: Column, then) -> Column:
    """``then(value)`` with the value worked out once."""
    return F.transform(F.array(value), then)[0]


def _number_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """How many words stand in three-word windows that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        same = lambda x, k: F.coalesce((x["h"] == F.get(windows, k - 1)["h"]) | (x["h"] == F.get(windows, k + 1)["h"]), x["h"] == F.get(windows, k + 1)["h"], F.lit(False))
        starts = F.sort_array(F.transform(F.filter(windows, same), lambda x: x["k"]))
        return _given(starts, lambda s: F.aggregate(
            s, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
            lambda so_far, k: F.struct((so_far["n"] + F.least(F.lit(3), k - so_far["last"])).alias("n"), k.alias("last")),
            lambda so_far: so_far["n"],
        ))

    def hashed(h: Column) -> Column:
        window = lambda k: F.struct(F.xxhash64(F.get(h, k), F.get(h, k + 1), F.get(h, k + 2)).alias("h"), k.alias("k"))
        return _given(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(h) - 3), window)), covered)

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(_given(F.transform(words, lambda w: F.xxhash64(w)), hashed))


def judge(docs: DataFrame, rules=RULES) -> DataFrame:
    """Measure every text and keep those that meet all rules.

    Texts of under 50 words, and those with over half their words in repeated three-word windows, fail in any
    case (``base_failed``).  Null and empty texts have no words and fail.  Rows are independent: repeated ones are
    judged alike, an empty table gives no rows, and columns other than doc_id and text are ignored.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and the measures that rules name.
    """
    text = F.coalesce("text", F.lit(""))
    words, lines = F.col("words"), F.col("lines")
    per_word = lambda x: x / F.greatest(F.size(words), F.lit(1))
    measured = docs.select(
        "doc_id", text.alias("text"), words_of(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0).alias("lines"),
    ).select(
        "doc_id", F.size(words).cast("long").alias("n_words"), (F.length("text") - _number_of(F.col("text"), " \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
        _number_of(F.col("text"), "#*$%&|<>").cast("long").alias("n_symbols"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"), per_word(_number_of(F.col("text"), "!")).alias("exclamations_per_word"),
        per_word(F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS)))).alias("stop_word_share"), F.size(lines).alias("n_lines"),
    )
    per_word = lambda x: F.col(x) / F.greatest("n_words", F.lit(1))
    measured = measured.select(
        "*", per_word("word_chars").alias("chars_per_word"), per_word("n_symbols").alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_line_share"),
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
    )
    meets = " and ".join(f"{measure} {comparison} {threshold}" for measure, comparison, threshold in rules) or "true"
    return measured.withColumn("kept", ~F.col("base_failed") & F.expr(meets)).drop("n_lines")
