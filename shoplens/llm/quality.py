"""Line-first cleaning: every line is judged on its own, failing lines are removed, and a
document is rejected when too much of its text went with them.

Only DataFrame functions are used. White space is ``[\\x20\\x09-\\x0D]`` throughout (Java's
``\\s``), and a word is a maximal run of anything else."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

#: A line shorter than this many characters must end like a sentence.
SHORT_LINE = 40
SENTENCE_END = r"[.!?:;,\x{2026}\x{3002}\x{ff01}\x{ff1f}\"'\x{201d}\x{bb})\]]\s*$"
#: Phrases that mark a short line as site furniture.
BOILERPLATE = (
    r"(?i)\b(cookies?|javascript|privacy policy|terms of (use|service)|all rights reserved|"
    r"subscribe|sign (in|up)|log ?in|click here|read more|share this|skip to content)\b"
)
BOILERPLATE_LINE = 160
#: Share of a line's characters that may be symbols.
SYMBOL_SHARE = 0.05
#: Share of a document's characters that may fail before the document is rejected.
LOST_SHARE = 0.3


def line_passes(line: Column) -> Column:
    """Whether one non-blank line reads as prose: few symbols (tables, link bars, markup
    residue), not all capitals, no site furniture, and a sentence end if it is short."""
    length = F.length(line)
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    shouting = (length >= SHORT_LINE) & (line == F.upper(line)) & (line != F.lower(line))
    furniture = (length <= BOILERPLATE_LINE) & line.rlike(BOILERPLATE)
    fragment = (length < SHORT_LINE) & ~line.rlike(SENTENCE_END)
    return ~(fragment | furniture | shouting | (symbols > SYMBOL_SHARE * length))


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its cleaned text and its verdict.

    Columns added: ``clean_text`` (lines that pass, in order, each kept whole), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words covered by 5-word windows that occur twice or more),
    ``base_failed`` (under 10 words, or over a fifth of them repeated) and ``kept``. A null
    text counts as empty and fails; repeated rows are judged alike; an empty table gives an
    empty result; the columns of ``docs`` stay inside ``row``, so no name can clash."""
    start = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = start.select(
        "row",
        "text",
        F.filter(F.split("text", r"\s+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    hashed = split.select(
        "row",
        "lines",
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(r"\s"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter("lines", line_passes).alias("good_lines"),
    )
    windowed = hashed.select(
        "*",
        F.when(
            F.col("n_words") >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - WINDOW),
                lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    paired = windowed.select(
        "*",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("pairs"),
    )
    repeated = paired.select(
        "*",
        F.sort_array(
            F.transform(
                F.filter(
                    F.transform(
                        "pairs",
                        lambda p, k: F.when(
                            (F.get("pairs", k - 1)["h"] == p["h"]) | (F.get("pairs", k + 1)["h"] == p["h"]), p["i"]
                        ),
                    ),
                    lambda i: i.isNotNull(),
                ),
                lambda i: F.coalesce(i, F.lit(0)),
            )
        ).alias("at"),
    )
    counted = repeated.select(
        "row",
        F.array_join("good_lines", "\n").alias("clean_text"),
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("at").isNull(), F.lit(0).cast("long"))
        .otherwise(
            F.aggregate(
                F.transform("at", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("at", k + 1) - i, F.lit(WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            )
        )
        .alias("n_repeat_words"),
        F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + F.length(x)).alias("line_chars"),
        F.aggregate("good_lines", F.lit(0).cast("long"), lambda total, x: total + F.length(x)).alias("good_chars"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdict = F.struct(
        "clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("good_chars") >= (1 - LOST_SHARE) * F.col("line_chars"))).alias("kept"),
    )
    # Through an array of one, as a filter on the verdict would otherwise be moved below all
    # steps above and compute each of them again for every word.
    return counted.select("row", F.explode(F.array(verdict)).alias("verdict")).select("row", "verdict.*")
