"""Secret scans over all versions of all files, each content scanned once.

Every text is addressed by its SHA-256.  A ledger remembers which contents
have been scanned with which version of the rules; only unseen pairs are
scanned, and the findings are joined back to every place of the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.components import checkpointed
from eddy.llm.words import small, table

RULE_VERSION = 1

#: Kind, quick test, pattern, group of the secret, its least length.  The
#: order of kinds breaks ties between findings that begin together.
RULES = [
    ("assign", None, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", None, r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24}", r"[0-9a-f]+", 0, 24),
    ("private_key", None, r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", 0, 1),
    ("web_token", None, r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 1),
]
#: Kinds that make up the digest of basic findings.
BASIC = ("assign", "access", "hex")

LEDGER = "blob string, rule_version int"


def blob_id(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(place: int, kind: str, quick: str | None, pattern: str, group: int, least: int) -> Column:
    """All matches of a rule in column ``text`` with the gaps before them;
    null without any.  The gap behind the last match is an entry without one."""
    length = lambda s: F.length(s)
    parts = F.arrays_zip(
        F.transform(F.split("text", pattern, -1), length).alias("gap"),
        F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), length).alias("whole"),
        F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)), length).alias("secret"),
    )

    def entry(part: Column, at: Column) -> Column:
        fields = {"kind": F.lit(kind), "place": F.lit(place), "at": at, "gap": part["gap"], "whole": part["whole"], "valid": part["secret"] >= least}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return F.when(F.col("text").rlike(quick or pattern), F.transform(parts, entry))


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """Findings in ``blobs`` (blob, text): blob, kind, place, start, end.

    Matches are leftmost and do not overlap within a kind; those whose secret
    is too short are dropped.  Positions count code points, ``end`` is past
    the last.  Long texts are fine: matches become rows, and positions are
    running sums over the gaps and matches of one text.
    """
    found = [_matches(place, *rule) for place, rule in enumerate(RULES)]
    rows = blobs.select("blob", F.explode(F.flatten(F.array_compact(F.array(*found)))).alias("m")).select("blob", "m.*")
    end = F.expr("sum(gap + whole) OVER (PARTITION BY blob, place ORDER BY at ROWS UNBOUNDED PRECEDING)")
    return rows.withColumn("end", end).where("valid").select("blob", "kind", "place", (F.col("end") - F.col("whole")).alias("start"), "end")


def unseen_blobs(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Each content of ``versions`` (text) once, as (blob, text), without
    those that the ledger has for the present rules."""
    blobs = versions.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rule_version") == RULE_VERSION).select("blob"), "blob", "left_anti")
    return blobs.dropDuplicates(["blob"])


def summarise(findings: DataFrame) -> DataFrame:
    """One row for each blob with findings: numbers by kind, the span list
    ``kind:start:end,...`` and the SHA-256 of the list of basic findings."""
    span = F.struct("start", "place", F.concat_ws(":", "kind", "start", "end").alias("span"))
    spans = findings.groupBy("blob").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind, *_ in RULES], F.sort_array(F.collect_list(span)).alias("found")
    )
    basic = F.filter("found", lambda f: f["place"] < len(BASIC))
    return spans.select(
        "*",
        F.sha2(F.array_join(F.transform(basic, lambda f: f["span"]), ","), 256).alias("base_sha256"),
        F.array_join(F.col("found.span"), ",").alias("spans"),
    ).drop("found")


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan all texts of ``versions`` that the ledger lacks.

    Returns the findings joined back to every row, as (row, blob, n_...,
    base_sha256, spans) where ``row`` is a struct of the input's columns, and
    the ledger rows to append.  ``known`` has summaries of earlier scans for
    the blobs in ``ledger``.  Rows without findings have zeros and an empty
    span list.
    """
    fresh = unseen_blobs(versions, ledger)
    summary = summarise(scan_blobs(fresh))
    if known is not None:
        summary = summary.unionByName(known)
    rows = versions.select(F.struct("*").alias("row"), blob_id(F.col("text")).alias("blob"))
    numbers = [f"n_{kind}" for kind, *_ in RULES]
    joined = rows.join(summary, "blob", "left").select(
        "row", "blob", *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers],
        F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )
    return joined, fresh.select("blob", F.lit(RULE_VERSION).alias("rule_version"))


#: A private key from its first line to its last.  Without a last line only
#: the header and long lines of base64 behind the first one belong to it.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    r"|(?:\s*\n(?:(?:[A-Z][A-Za-z]*-[A-Z][A-Za-z-]*|Comment|Version): [^\n]*+|[A-Za-z0-9+/=]{40,}+\s*?(?=\n|\z)))*+)"
)
#: What a redacted text shows instead of each kind of secret.
REDACTIONS = [
    (PRIVATE_KEY, "<private key>"),
    (r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9+/_.=-]{6,}""", "$1<secret>"),
    (r"AKIA[A-Z0-9]{16,}", "<access>"),
    (r"(?<![0-9a-f])[0-9a-f]{24,}", "<hex>"),
    (r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", "<web token>"),
]


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` redacted where the scan found any."""
    found = checkpointed(scan_blobs(unseen_blobs(docs)).select("blob").distinct()).withColumn("found", F.lit(True))
    rows = docs.select(F.struct("*").alias("row"), blob_id(F.col("text")).alias("blob")).join(small(found), "blob", "left")
    clean = F.col("row.text")
    for pattern, shown in REDACTIONS:
        clean = F.regexp_replace(clean, pattern, shown)
    text = F.when(F.col("found"), clean).otherwise(F.col("row.text"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Number and places of secrets in every document."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found, _ = scan_versions(docs, spark.createDataFrame([], LEDGER))
    return found.select("row.doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_private_key", "n_web_token")
