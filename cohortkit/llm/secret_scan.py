"""Scan texts for secrets, each text and rule only once, with a ledger.

A text is known by its SHA-256, whatever documents or versions of them hold
it. The ledger keeps, for each such blob, the rules (name and version) that
have scanned it and what they found. A run scans only pairs of blob and rule
version that the ledger lacks: new texts by all rules, old ones by new or
changed rules. Findings are then joined back to every document with that text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_SCHEMA = "blob string, rules array<string>, findings array<struct<rule:string,start:long,end:long>>"


class Rule(NamedTuple):
    """Leftmost matches that do not overlap, if ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A run of [0-9a-f] or of [A-Z0-9] after AKIA that is too short fails as a whole,
# so its least length can stand in the pattern, which is faster.
RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{32,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
)


def scan_text(text: str, rules: Sequence[Rule]) -> list[tuple[str, int, int]]:
    """Rule key, first and last + 1 character of each finding."""
    return [
        (rule.key, *m.span())
        for rule in rules
        for m in re.finditer(rule.pattern, text, re.ASCII | re.IGNORECASE * rule.any_case)
        if len(m[rule.group]) >= rule.least
    ]


def read_ledger(spark, path: str) -> DataFrame:
    """The ledger at ``path``; an empty one if there is none yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_unseen(docs: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger rows: each blob of ``docs(text)`` with the rules that had not scanned it.

    Null texts are no blobs. Equal texts are scanned once.
    """
    by_key = {r.key: r for r in rules}

    @F.pandas_udf("array<struct<rule:string,start:long,end:long>>")
    def scan(texts: pd.Series, todo: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"rule": k, "start": a, "end": b} for k, a, b in scan_text(t, [by_key[key] for key in keys])] for t, keys in zip(texts, todo)],
            dtype=object,
        )

    blobs = docs.where(F.col("text").isNotNull()).select(F.sha2("text", 256).alias("blob"), "text").dropDuplicates(["blob"])
    seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    todo = F.array_except(F.array(*[F.lit(r.key) for r in rules]), F.coalesce("seen", F.array().cast("array<string>")))
    return (
        blobs.join(seen, "blob", "left")
        .withColumn("rules", todo)
        .where(F.size("rules") > 0)
        .select("blob", "rules", scan("text", "rules").alias("findings"))
    )


def update_ledger(docs: DataFrame, path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan what the ledger at ``path`` lacks, append it there, and return the whole ledger.

    A run that fails leaves the ledger as it was, and a repeated one adds nothing twice.
    """
    scan_unseen(docs, read_ledger(docs.sparkSession, path), rules).write.mode("append").parquet(path)
    return read_ledger(docs.sparkSession, path)


def findings_by_document(docs: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, findings)``, one row per input row.

    ``findings`` is an array of (start, rank, end), in order, of the given rules'
    present versions; ``rank`` is the rule's position in ``rules``. It is empty
    for null texts and texts without secrets.
    """
    rank = F.create_map(*[x for n, r in enumerate(rules) for x in (F.lit(r.key), F.lit(n))])
    found = (
        ledger.where(F.size("findings") > 0)
        .select("blob", F.explode("findings").alias("f"))
        .where(F.col("f.rule").isin([r.key for r in rules]))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct("f.start", rank[F.col("f.rule")].alias("rank"), "f.end"))).alias("findings"))
    )
    none = F.array().cast("array<struct<start:long,rank:int,end:long>>")
    return (
        docs.select("doc_id", F.sha2("text", 256).alias("blob"))
        .join(found, "blob", "left")
        .select("doc_id", F.coalesce("findings", none).alias("findings"))
    )
