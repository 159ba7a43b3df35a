"""Tokenizers from public vocabulary files, one of each in a worker process."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from eddy.llm.token_counts import byte_letters

#: The splitting rule of byte-level vocabularies: contractions, words, numbers
#: and signs with the space before them, runs of white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def byte_pairs(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``tokenizer.json`` whose identifiers
    follow the order of its merges."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    byte = {letter: k for k, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte.get, token)): k for token, k in spec["model"]["vocab"].items() if token not in special}
    merged = [ranks[bytes(byte[c] for side in (m.split(" ") if isinstance(m, str) else m) for c in side)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"identifiers in {path} don't follow the merges")
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(2)
def pieces(path: str) -> sentencepiece.SentencePieceProcessor:
    """The vocabulary of a sentencepiece ``.model`` file."""
    return sentencepiece.SentencePieceProcessor(model_file=path)


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for in a text: U+2581 is a space, ``<0xHH>`` a byte."""
    names = map(model.id_to_piece, range(len(model)))
    return [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(names)]


def shared_file(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to the executors; ``local_file`` of the
    returned name is its path there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def local_file(name: str) -> str:
    return SparkFiles.get(name)


def default_vocabulary(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
