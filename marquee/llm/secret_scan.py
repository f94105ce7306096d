"""Secret scanning with an incremental ledger of scanned blobs.

Every version of a text is addressed by the digest of its content. The ledger holds the findings
of each (blob, rule version) pair that was ever scanned. A run scans only pairs the ledger
lacks, each once however many paths hold the blob, and joins the findings back to all of them.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import in_turn, stored, text_of
from marquee.session import path_exists, read_table, run_folder


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    ignore_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"rules binary, blob binary, spans {SPANS}"


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) by start, then by the order of the rules."""
    found = []
    for order, r in enumerate(rules):
        for m in re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.ignore_case else 0)).finditer(text):
            if len(m[r.group]) >= r.least:
                found.append((m.start(), order, m.end()))
    return [(rules[order].kind, start, end) for start, order, end in sorted(found)]


def scan_secrets(df: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``blob`` (digest of the text) and ``spans`` (kind, start, end) of every row; no
    secret gives an empty array.

    ``ledger`` is a folder that later runs give again; a changed rule makes a new rule version,
    under which all blobs are scanned once. A null text counts as empty. Repeated rows each get
    their findings.
    """
    spark = df.sparkSession
    version = F.unhex(F.lit(hashlib.sha256(repr([astuple(r) for r in rules]).encode()).hexdigest()))
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches):
        for batch in in_turn(batches):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py(), rules)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kinds)], names=["blob", "spans"])

    text = text_of(text_col)
    versions = df.select(F.col(id_col), F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    paths = stored(versions.select(id_col, "blob"), "blob_paths")

    def scanned() -> DataFrame:
        return spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version)

    unseen = versions.select("blob", "text")
    if path_exists(spark, ledger):
        unseen = unseen.join(scanned(), "blob", "left_anti")
    unseen.dropDuplicates(["blob"]).mapInArrow(scan, f"blob binary, spans {SPANS}").select(
        version.alias("rules"), "blob", "spans").write.mode("append").parquet(ledger)
    # Blobs without findings need no join; two runs at the same time may both have scanned a blob.
    findings = scanned().where(F.size("spans") > 0).dropDuplicates(["blob"]).select("blob", "spans")
    return paths.join(findings, "blob", "left").select(
        id_col, "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redact(df: DataFrame, spans: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``df`` with every found span replaced by ``mark``; overlapping spans are replaced once.

    ``spans`` is what ``scan_secrets`` found and may leave out rows without findings. Rows are
    matched by the digest of their text, so their ids may be null or repeated.
    """
    @F.arrow_udf("string")
    def cover(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            parts, at = [], 0
            for s in spans or []:
                if s["start"] >= at:
                    parts += [text[at:s["start"]], mark]
                at = max(at, s["end"])
            out.append(text if not spans else "".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    found = spans.where(F.size("spans") > 0).dropDuplicates(["blob"]).select("blob", "spans")
    blob = F.unhex(F.sha2(text_of(f"d.{text_col}"), 256))
    joined = df.alias("d").join(found.alias("f"), blob == F.col("f.blob"), "left")
    text = F.when(F.col("f.spans").isNull(), F.col(f"d.{text_col}")).otherwise(cover(F.col(f"d.{text_col}"), F.col("f.spans")))
    return joined.select(*[text.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in df.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: how many of each kind, and where."""
    found = scan_secrets(read_table(spark, base, "documents", ["doc_id", "text"]),
                         ledger or run_folder(spark, "secret_ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(r.kind) for r in RULES],
                        F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
