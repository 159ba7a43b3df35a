"""Line-first cleaning of documents.

Rules on punctuation, navigation and boilerplate judge every line by itself.
Failing lines go, and a document that loses too much of its text goes as a
whole.  Documents that are too short or repeat themselves fail beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.words import BLANKS, has_words, table

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
#: A document must keep this share of its characters.
MIN_KEPT_SHARE = 0.6

#: Signs instead of punctuation: at least one symbol or "!!" for every four words.
MAX_SIGNS_PER_WORD = 0.25
#: Menus and breadcrumbs: three or more items between separators.
NAVIGATION = r"^[^|»›•]*(?:[|»›•][^|»›•]*){3,}$"
#: Phrases of notices that sites repeat on every page.
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|(?:uses|accept) cookies"
    r"|enable javascript|click here|subscribe to our newsletter|licensed under|SPDX-License-Identifier"
)


def _repeated_words(text: str | None) -> tuple[int, int]:
    """Number of words, and of those in windows that occur more than once."""
    found = text.encode("utf-8", "replace").split() if text else []
    n, windows = len(found), len(found) - WINDOW_WORDS + 1
    if windows < 2:
        return n, 0
    # Hashes of bytes are salted by the process, which is enough inside one text.
    ids = np.fromiter(map(hash, found), np.int64, n).view(np.uint64)
    keys = np.zeros(windows, np.uint64)
    for k in range(WINDOW_WORDS):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + windows]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return n, 0
    repeated = np.zeros(windows, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(n + 1, np.int64)
    edges[:windows] += repeated
    edges[WINDOW_WORDS:] -= repeated
    return n, int((np.cumsum(edges) > 0).sum())


def word_repeats(text: Column) -> Column:
    """Struct of n_words and n_repeat_words of a text."""

    @F.pandas_udf("n_words bigint, n_repeat_words bigint")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([_repeated_words(t) for t in batch], columns=["n_words", "n_repeat_words"], dtype="int64")

    return counted(text)


def _count(text: Column, pattern_chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, pattern_chars, ""))


def line_fails(line: Column) -> Column:
    """Whether a line is noise, navigation or boilerplate.

    Lines without words are kept, as they part paragraphs.
    """
    words = F.length(line) - F.length(F.translate(line, " \t", "")) + 1
    signs = _count(line, "#*$%&<>") + _count(F.regexp_replace(line, "!!+", "\x00"), "\x00")
    return (signs > words * MAX_SIGNS_PER_WORD) | line.rlike(NAVIGATION) | line.rlike(BOILERPLATE)


def clean_lines(text: Column) -> Column:
    """The text without its failing lines; empty for null."""
    return F.array_join(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: ~line_fails(line)), "\n")


def _repeated_lines(text: Column) -> Column:
    keys = F.transform(F.filter(F.split(text, "\n"), has_words), lambda line: F.xxhash64(line))
    return F.transform(F.array(keys), lambda k: F.size(k) - F.size(F.array_distinct(k)))[0].cast("bigint")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Quality measures and verdict of each row of ``docs`` (doc_id, text).

    Adds to doc_id: n_words, word_chars, n_symbols, n_dup_lines (lines with
    a word that equal an earlier one), n_repeat_words (words in windows of
    eight that occur twice or more), base_failed, clean_text and kept.  A
    null text counts as empty; empty texts fail.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id", text.alias("text"), word_repeats(text).alias("counts"),
        F.length(F.translate(text, BLANKS, "")).cast("bigint").alias("word_chars"),
        _count(text, SYMBOLS.strip("[]")).cast("bigint").alias("n_symbols"),
        _repeated_lines(text).alias("n_dup_lines"),
        clean_lines(text).alias("clean_text"),
    )
    n, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    kept = ~failed & (F.length("clean_text") >= MIN_KEPT_SHARE * F.length("text"))
    return measured.select(
        "doc_id", n.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
        failed.alias("base_failed"), kept.alias("kept"), "clean_text",
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = judge_documents(table(spark, base, "documents"))
    return judged.withColumn("clean_chars", F.length("clean_text").cast("bigint")).drop("clean_text")
