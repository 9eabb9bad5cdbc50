"""Defaults shared by the jobs, and where jobs put the files they write."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Scheduling: at most this many members per slot (floor of members / slots).
SLOT_LIMIT = 6
# Seed of the repeatable member shuffle.
SHUFFLE_SEED = 7
# Repository host that submissions are collected from.
REPO_BASE_URL = "https://git.example.edu"
# Address template of a topic's post listing, and its placeholder.
POST_SOURCE_TEMPLATE = "https://forum.example.org/repos/NAME/issues?per_page=1000"
POST_SOURCE_TOKEN = "NAME"
# Assignment used by the grading-day jobs when none is given.
DEFAULT_ASSIGNMENT = 1
# Assignment used by the single-assignment collection manifest.
DEFAULT_COLLECTION_ASSIGNMENT = 8
# Number of logins in the most-active list.
TOP_POSTERS_K = 10


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a
    cluster one of them must be set to a shared file system. Only in local
    mode, when neither is set, a fresh temporary folder is made and installed
    as the context's checkpoint folder, so that lineage cuts still work in
    tests; later calls find it there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        base = tempfile.mkdtemp(prefix="cohortkit-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def output_dir(spark: SparkSession, job: str, source: str = "") -> str:
    """A stable output folder for one job over one input folder.

    Writes to it use overwrite mode (or a keyed merge), so a rerun over the
    same input replaces the previous output; runs over different inputs keep
    separate folders.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12] if source else "default"
    return f"{shared_dir(spark)}/cohortkit-out/{job}/{tag}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (streams, landed stand-in files)."""
    return f"{shared_dir(spark)}/cohortkit-run/{job}-{uuid.uuid4().hex[:12]}"
