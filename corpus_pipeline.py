"""From raw documents to training sequences, in five stages.

Each stage gets what the one before it kept.  Stages are written as Parquet
under the session's shared checkpoint folder and read again, so a lost
executor costs part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.llm.leak_removal import without_leaks
from eddy.llm.near_duplicates import one_of_each_class
from eddy.llm.packing import bins_of
from eddy.llm.quality_grades import good_documents
from eddy.llm.secret_scan import without_secrets
from eddy.llm.words import table
from eddy.streaming.runner import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, base, "labels"), table(spark, base, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave one document of each group of similar ones."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return without_leaks(docs, table(spark, base, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Deal the texts out to training sequences."""
    return bins_of(docs, keep_text=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of folder ``base``.

    Returns the pieces of text that make up the training sequences: doc_id,
    first (the piece's first token in its document), length, text, bin_id,
    capacity, filled and place in the sequence.  Null and empty texts take no
    room and get no row; rows without an id keep their text.  Of repeated rows
    and similar texts one is left.  An empty table gives an empty result.
    """
    docs = table(spark, base, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
