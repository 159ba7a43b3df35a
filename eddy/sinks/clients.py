"""Writers for external services: a key-value hash, a search index and a
message topic.

The data is reduced on the executors first.  Each task then opens one client
and sends its rows in chunks, so there is one connection per task, few round
trips, and never more than a chunk in memory.  The caller supplies the client
of the service at hand.  All three writes may be repeated: fields and
documents overwrite themselves, and messages carry their key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class Client(Protocol):
    def close(self) -> None: ...


class HashClient(Client, Protocol):
    def hset(self, name: str, mapping: dict[str, str]) -> None: ...


class IndexClient(Client, Protocol):
    def bulk(self, docs: list[tuple[str, str]]) -> None: ...


class TopicProducer(Client, Protocol):
    def send_all(self, topic: str, messages: list[tuple[str | None, str]]) -> None: ...


def in_chunks(client: Callable[[], Client], send: Callable[[Client, Iterable[Row]], None], size: int) -> Callable[[Iterator[Row]], None]:
    """What a task does with its rows: ``send`` them ``size`` at a time
    through a client of its own."""

    def handle(rows: Iterator[Row]) -> None:
        opened = client()
        try:
            for chunk in batched(rows, size):
                send(opened, chunk)
        finally:
            opened.close()

    return handle


def write_hash(rows: DataFrame, name: str, client: Callable[[], HashClient], chunk: int = 1000) -> None:
    """Set ``field`` to ``value`` of every row in hash ``name``."""
    send = lambda c, part: c.hset(name, {r["field"]: r["value"] for r in part})
    rows.select("field", "value").foreachPartition(in_chunks(client, send, chunk))


def index_documents(docs: DataFrame, client: Callable[[], IndexClient], chunk: int = 500) -> None:
    """Index the ``doc`` of every row under its ``doc_id``."""
    send = lambda c, part: c.bulk([(r["doc_id"], r["doc"]) for r in part])
    docs.select("doc_id", "doc").foreachPartition(in_chunks(client, send, chunk))


def publish(messages: DataFrame, topic: str, producer: Callable[[], TopicProducer], chunk: int = 1000) -> None:
    """Send ``(msg_key, value)`` rows to ``topic``; a null key sends no key."""
    send = lambda c, part: c.send_all(topic, [(r["msg_key"], r["value"]) for r in part])
    messages.select("msg_key", "value").foreachPartition(in_chunks(producer, send, chunk))


def kafka_frame(messages: DataFrame, topic: str) -> DataFrame:
    """Messages in the column layout of Spark's Kafka sink (binary key and
    value, a topic column), for ``write.format("kafka")`` where the Kafka
    connector and a broker are available."""
    return messages.select(
        F.col("msg_key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic")
    )
