"""Line-first cleaning: judge each line, drop the failing ones, then the document.

A line fails on punctuation (markup or exclamation marks on most of its words), on
navigation (a row of separated labels, or a short label without closing punctuation)
or on boilerplate (a stock phrase of web pages). A document that loses more than a
given share of its word characters, or that has no words, is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.llm.columns import let, lines, total, words

# Stock phrases of web pages, matched anywhere in a line, in any letter case.
BOILERPLATE = (
    "accept cookies",
    "aceptar cookies",
    "accepter les cookies",
    "cookies akzeptieren",
    "all rights reserved",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "tous droits réservés",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "política de privacidad",
    "politique de confidentialité",
    "sign up for our newsletter",
    "skip to content",
    "terms of use",
)

# Scripts that put no spaces between words, and how many of their characters make a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
WORD_CHARS = 2

# What may close a sentence: marks of many scripts, with quotes or brackets after them.
CLOSED = r"""[.!?:;…。！？：；｡؟؛۔।॥။។"'”’»)\]」』）】]\s*$"""


def line_words(line: Column) -> Column:
    """About how many words a line has, also where its script puts no spaces between them."""
    spaced = F.size(words(line))
    unspaced = F.regexp_count(line, F.lit(UNSPACED))
    return F.when(F.octet_length(line) > F.length(line), F.greatest(spaced, F.ceil(unspaced / WORD_CHARS))).otherwise(spaced)


def failed_rule(line: Column, boilerplate: Sequence[str] = BOILERPLATE) -> Column:
    """The first rule that a line fails, or NULL for a line to keep."""
    marks = F.regexp_count(line, F.lit(r"[#*$%&<>!?！？]"))
    separators = F.regexp_count(line, F.lit(r"[|»›•]"))
    phrases = "|".join(map(re.escape, boilerplate)) or "(?!)"
    return let(
        line_words(line),
        lambda n: F.when((marks > 1) & (2 * marks > n), "punctuation")
        .when((separators >= 2) & (4 * separators > n), "navigation")
        .when((n < 4) & ~line.rlike(CLOSED), "navigation")
        .when(F.lower(line).rlike(phrases), "boilerplate"),
    )


def repeated_window_words(tokens: Column, size: int = 8) -> Column:
    """Words inside any ``size``-word window that the text holds twice or more.

    Windows are compared by 64-bit hashes within one text. Texts whose windows are all
    different, the usual case, stop after one distinct count; the others sort their
    windows, so the work stays near-linear in the text's length.
    """

    def windows(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(0)))
        return F.transform(starts, lambda _, i: F.xxhash64(*[F.get(h, i + k) for k in range(size)]))

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        same = lambda s, e, i: F.coalesce(F.get(s, i)["x"] == e["x"], F.lit(False))
        repeated = let(ordered, lambda s: F.filter(s, lambda e, i: same(s, e, i - 1) | same(s, e, i + 1)))
        at = F.sort_array(F.transform(repeated, lambda e: e["i"]))
        return let(
            at,
            lambda p: total(F.transform(p, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - x, F.lit(size))))),
        )

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    unique = lambda w: F.size(F.array_distinct(w)) == F.size(w)
    return let(
        let(hashes, windows), lambda w: F.when(unique(w), F.lit(0).cast("bigint")).otherwise(covered(w))
    )


def apply_rules(
    df: DataFrame, text: str = "text", into: str = "quality", max_lost: float = 0.5, boilerplate: Sequence[str] = BOILERPLATE
) -> DataFrame:
    """Add ``into``, a struct of what line-first cleaning finds in each row's text.

    Fields: ``clean_text`` (the lines that pass, in order), ``n_lines``, ``n_dropped``,
    ``lost`` (share of non-blank lines' characters that fail) and ``kept``. A NULL or
    blank text has no lines, an empty ``clean_text``, ``lost`` 1 and is not kept. Every
    row is judged on its own, so repeated rows get equal results; an existing column
    named ``into`` is replaced. ``boilerplate`` lists stock phrases in lower case. No shuffle.
    """
    judged = F.transform(
        lines(F.coalesce(F.col(text), F.lit(""))),
        lambda line: F.struct(line.alias("line"), failed_rule(line, boilerplate).alias("rule")),
    )

    def verdict(found: Column) -> Column:
        size = lambda part: total(F.transform(part, lambda x: F.length(x["line"])))
        passed = F.filter(found, lambda x: x["rule"].isNull())
        lost = let(size(found), lambda n: F.when(n == 0, 1.0).otherwise(1.0 - size(passed) / n))
        return F.struct(
            F.array_join(F.transform(passed, lambda x: x["line"]), "\n").alias("clean_text"),
            F.size(found).alias("n_lines"),
            (F.size(found) - F.size(passed)).alias("n_dropped"),
            lost.alias("lost"),
        )

    judged_df = df.withColumn(into, let(judged, verdict))
    return judged_df.withColumn(into, F.col(into).withField("kept", F.col(into)["lost"] <= max_lost))


def text_counts(df: DataFrame, text: str = "text", into: str = "counts") -> DataFrame:
    """Add ``into``, a struct of whole-text counts: ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines
    equal to an earlier one) and ``n_repeat_words`` (see ``repeated_window_words``). A
    NULL text counts as empty: all zero."""
    whole = F.coalesce(F.col(text), F.lit(""))

    def counts(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(lines(whole), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_window_words(tokens).alias("n_repeat_words"),
        )

    return df.withColumn(into, let(words(whole), counts))
