"""Quality rules whose limits follow each language and source instead of fixed cutoffs.

Every text is measured with built-in functions.  The measures of each language and source go into
quantile sketches; sketches merge, so a group too small for limits of its own uses those of its
language, merged from the same sketches.  A document is rejected if a measure lies far outside what
is usual for its group, further than chance takes a text of its length.  Measuring is one pass over
the texts; sketches and the filtering join read the stored measures only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.safe_write import StagedTable
from basketry.session import fresh_dir
from basketry.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[\p{P}\p{S}]"
#: Words per window when looking for repeated passages.
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Words in both copies of a passage that a text repeats once.
PASSAGE_WORDS = 50

#: Each measure with what it is a share of, and the quantiles between which it is usual.  Marks and
#: word lengths vary in any text.  Most texts repeat nothing, so only upper quantiles tell how much
#: repetition a group has.
MEASURES = {
    "mark_share": ("word_chars", 0.25, 0.75),
    "word_length": ("n_words", 0.25, 0.75),
    "dup_line_share": ("n_lines", 0.95, 0.95),
    "repeat_share": (f"n_words / {PASSAGE_WORDS}", 0.95, 0.95),
}
#: A measure is too high this many distances above its usual range.  A distance is the width of the
#: range, or the standard deviation of a count in a text of that length if this is more.
FENCE = 3.0
#: Documents a group needs for limits of its own.
MIN_GROUP = 200


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a window that occurs at least twice in the text."""
    last = F.size(hashes) - WINDOW_WORDS
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW_WORDS))),
    )

    def covered(starts: Column) -> Column:
        """Words covered by windows at these increasing positions."""
        steps = F.transform(
            starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def starts(ordered: Column) -> Column:
        """Positions of the windows that stand beside an equal one in hash order."""

        def same(window: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(ordered, i - 1)["hash"])
            return F.coalesce(window["hash"] == before, F.lit(False)) | F.coalesce(
                window["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(ordered, same), lambda window: window["at"]))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _with(_with(ordered, starts), covered)
        )

    return F.when(last < 1, 0).otherwise(_with(windows, count))


def measured(docs: DataFrame) -> DataFrame:
    """Counts per document; ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _with(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _with(F.transform(w, lambda word: F.xxhash64(word)), _repeated_words).alias("n_repeat_words"),
        ),
    )
    line_counts = _with(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    return docs.select(
        "doc_id",
        "lang",
        "source",
        counts.alias("counts"),
        line_counts.alias("lines"),
        (F.size(F.split(text, SYMBOLS)) - 1).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(MARKS)).alias("n_marks"),
    ).select(
        "doc_id",
        "lang",
        "source",
        *(F.col(f"counts.{c}").cast("long").alias(c) for c in ("n_words", "word_chars", "n_repeat_words")),
        "n_symbols",
        (F.col("lines.all") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("lines.all").cast("long").alias("n_lines"),
        (F.col("n_marks") / F.greatest(F.col("counts.word_chars"), F.lit(1))).alias("mark_share"),
        (F.col("counts.word_chars") / F.greatest(F.col("counts.n_words"), F.lit(1))).alias("word_length"),
        ((F.col("lines.all") - F.col("lines.distinct")) / F.greatest(F.col("lines.all"), F.lit(1))).alias("dup_line_share"),
        (F.col("counts.n_repeat_words") / F.greatest(F.col("counts.n_words"), F.lit(1))).alias("repeat_share"),
    )


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _usual_range(name: str) -> Column:
    """The usual range of a measure, from its sketch."""
    _, low, high = MEASURES[name]
    return F.struct(*(F.kll_sketch_get_quantile_double(name, F.lit(q)).alias(k) for k, q in (("low", low), ("high", high))))


def usual_ranges(measures: DataFrame) -> DataFrame:
    """The usual range of each measure for every ``lang`` and ``source``, nulls being a group too.

    Texts that fail whatever their group don't count.
    """
    groups = measures.where(~_base_failed()).groupBy("lang", "source").agg(
        F.count("*").alias("size"), *(F.kll_sketch_agg_double(name).alias(name) for name in MEASURES)
    )
    groups = StagedTable(groups, fresh_dir(measures.sparkSession, "quality")).df
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(
        *(F.kll_merge_agg_double(name).alias(name) for name in MEASURES)
    )
    languages = languages.select("of_lang", *(_usual_range(name).alias(f"{name}_lang") for name in MEASURES))
    own = groups.select("lang", "source", "size", *(_usual_range(name).alias(f"{name}_own") for name in MEASURES))
    return own.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"),
        F.col("source").alias("of_source"),
        *(
            F.when(F.col("size") >= MIN_GROUP, F.col(f"{name}_own")).otherwise(F.col(f"{name}_lang")).alias(f"usual_{name}")
            for name in MEASURES
        ),
    )


def _is_usual(name: str) -> Column:
    """Whether a document's measure is near enough to the usual range; words can be too short as well."""
    size, low, high = F.expr(MEASURES[name][0]), F.col(f"usual_{name}.low"), F.col(f"usual_{name}.high")
    distance = FENCE * F.greatest(high - low, F.try_divide(F.sqrt(high * size + 1), size))
    near = F.col(name) <= high + distance
    return near & (F.col(name) >= low - distance) if name == "word_length" else near


def judged(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, lang, source)`` -> counts, ``base_failed`` and ``kept`` per document.

    ``base_failed`` marks texts under 10 words or with over 20 % repeated words, whatever their
    group; such documents are never kept.  A null text has no words.  Other columns are dropped.
    """
    spark = docs.sparkSession
    measures = StagedTable(measured(docs), fresh_dir(spark, "quality")).df
    ranges = StagedTable(usual_ranges(measures), fresh_dir(spark, "quality")).df
    usual = F.lit(True)
    for name in MEASURES:
        usual = usual & _is_usual(name)
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return measures.join(ranges, same, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _base_failed().alias("base_failed"),
        F.when(_base_failed(), False).otherwise(usual).alias("kept"),
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to the whole ``documents`` table."""
    return judged(read_table(spark, data_dir, "documents"))
