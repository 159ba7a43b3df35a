"""Token counts of texts under a byte-level byte-pair vocabulary.

Only the number of tokens is wanted, so no identifiers are looked up: each
piece of text starts as a linked list of bytes, a heap hands out the adjacent
pair of lowest rank, and every merge takes one token off the count.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.words import table

#: White space as the vocabulary's splitting rule has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Contractions, words, numbers and signs with the space before them; runs of spaces.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Longer pieces are counted without being remembered.
REMEMBERED_CHARS = 64
REMEMBERED_PIECES = 600_000
LIMIT = 512


def byte_letters() -> list[str]:
    """The character that stands for each byte in vocabulary files:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(0x100 + k) for k in range(256))
    return [chr(b) if b in printable else next(others) for b in range(256)]


class PairCounter:
    """Counts tokens by the merges and special strings of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        symbols = {s: k for k, s in enumerate(byte_letters())}
        for left, right in merges:
            symbols.setdefault(left + right, len(symbols))
        self.merges = {
            (symbols[left], symbols[right]): (rank, symbols[left + right]) for rank, (left, right) in enumerate(merges)
        }
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def piece(self, data: bytes) -> int:
        """Tokens of one piece of text."""
        symbols, merges = list(data), self.merges
        count = n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []
        for at in range(n - 1):
            found = merges.get((symbols[at], symbols[at + 1]))
            if found:
                heap.append((found[0], at, found[1]))
        heapq.heapify(heap)
        while heap:
            _, at, merged = heapq.heappop(heap)
            right = after[at]
            # A pair is out of date if either side has been merged meanwhile.
            if symbols[at] is None or right >= n or merges.get((symbols[at], symbols[right]), (0, -1))[1] != merged:
                continue
            symbols[at], symbols[right] = merged, None
            count -= 1
            after[at] = end = after[right]
            if end < n:
                before[end] = at
                if found := merges.get((merged, symbols[end])):
                    heapq.heappush(heap, (found[0], at, found[1]))
            if (start := before[at]) >= 0 and (found := merges.get((symbols[start], merged))):
                heapq.heappush(heap, (found[0], start, found[1]))
        return count

    def plain(self, text: str) -> int:
        known, total = self.known, 0
        for piece in PIECES.findall(text) if len(text) < 1_000_000 else (m[0] for m in PIECES.finditer(text)):
            count = known.get(piece)
            if count is None:
                count = self.piece(piece.encode("utf-8", "replace"))
                if len(piece) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED_PIECES:
                        known.clear()
                    known[piece] = count
            total += count
        return total

    def count(self, text: str | None) -> int:
        """Tokens of a text; a special string inside it is one token."""
        if not text:
            return 0
        if self.special is None or not self.special.search(text):
            return self.plain(text)
        return sum(map(self.plain, self.special.split(text))) + len(self.special.findall(text))


@lru_cache(2)
def shared_counter(path: str) -> PairCounter:
    """One counter for each vocabulary and worker process."""
    return PairCounter(path)


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Number of tokens of a text (bigint), 0 for null and empty texts.

    ``vocabulary`` is the path of a byte-level ``tokenizer.json``.  Spark
    hands the file to the executors, so only the driver has to reach it.
    """
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    @F.pandas_udf("bigint")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = shared_counter(SparkFiles.get(name))
        for batch in texts:
            yield pd.Series([tokens.count(t) for t in batch], dtype="int64")

    return count(text)


def default_vocabulary() -> str:
    """The 50k vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds LIMIT
    tokens of the default vocabulary."""
    docs = table(spark, base, "documents")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(spark, F.col("text"), default_vocabulary()).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > LIMIT)
