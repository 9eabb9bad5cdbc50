"""The operators applied to whole tables of a folder: each function takes (spark, folder)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.config import run_dir
from cohortkit.llm import (
    bpe, clustering, decontaminate, embeddings, infill, line_dedup, neighbours, pseudonyms, quality, secret_scan, sharding, simhash,
)
from cohortkit.operators import stored

# Shingle length and most differing bits for near-duplicate documents.
SIMHASH_WORDS, SIMHASH_DISTANCE = 4, 4
SHARDS = 16


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The ranks of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced.

    PSEUDONYM_KEY holds the secret. Without one, a random key serves this run only:
    equal values are still linked within it, but not with those of other runs.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near-duplicates, its group, and whether it is the one to keep."""
    groups = embeddings.embedding_groups(table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(docs, rank_file(), decoded="decoded").select(
        "doc_id", bpe.token_count("token_ids").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 16 shards of near equal bytes, tokens and rows; equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    sizes = bpe.encode(docs, rank_file()).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        bpe.token_count("token_ids").alias("n_tokens"),
        F.lit(1).alias("n_rows"),
        F.md5(text).alias("digest"),
    )
    packed = sharding.pack(stored(sizes, "document-sizes"), "digest", ["size", "n_tokens", "n_rows"], ["doc_id", "digest"], SHARDS)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.simhash_groups(table(spark, folder, "documents"), SIMHASH_WORDS, SIMHASH_DISTANCE)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is found in benchmark items, and in which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_overlaps(docs, table(spark, folder, "benchmark")).select("doc_id", "found")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        decontaminate.hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of low quality or toxic, and whether it is rejected."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs, table(spark, folder, "labels"))
    evidence = stored(quality.with_evidence(docs, model).select("doc_id", "source", "lang", "evidence"), "text-evidence")
    return quality.with_posterior(evidence, model.base).select("doc_id", "source", "lang", "evidence", "prior", "posterior", "rejected")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets.

    SECRET_LEDGER names the folder of a ledger that outlives the run: texts that
    earlier runs scanned with the same rules aren't scanned again. Without it, the
    ledger is new.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    ledger = secret_scan.update_ledger(docs, os.environ.get("SECRET_LEDGER") or run_dir(spark, "secret-ledger"))
    found = secret_scan.findings_by_document(docs, ledger)
    kinds = F.array(*[F.lit(r.kind) for r in secret_scan.RULES])
    base = 3  # assign, access and hex come first among the rules
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
    count = lambda rank: F.size(F.filter("findings", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(joined(F.filter("findings", lambda s: s["rank"] < base)), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the lines removed that repeat earlier ones, and how many were."""
    rows = line_dedup.repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", F.size("repeated").alias("n_removed"), line_dedup.without_lines("text", "repeated").alias("text"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster of 16, its squared distance to the centroid, and how tight the clusters are."""
    return clustering.with_inertia(clustering.cluster(table(spark, folder, "embeddings")))


def infill_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut into a fill-in-the-middle example, and digests of that and of the text rebuilt from it."""
    framed = stored(infill.store_frames(table(spark, folder, "documents").select("doc_id", "text")), "text-frames")
    made = infill.examples(framed).withColumn("sha256", infill.digests("example", "form"))
    return made.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.col("sha256.output").alias("output_sha256"), F.col("sha256.restored").alias("restored_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors of each vector whose id is a multiple of 100."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
