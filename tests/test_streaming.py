"""Streaming jobs: final tables equal the batch jobs, across a restart."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from cohortkit import config, jobs
from cohortkit.plans import collection, participation
from cohortkit.streaming import collection as stream_collection


def _dirs(spark, name):
    base = f"{config.shared_dir(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"
    return f"{base}/landing", f"{base}/out", f"{base}/ck"


def _land(df, landing, key, k=4):
    """Append ``df`` to ``landing`` in ``k`` slices by hash of ``key``."""
    for i in range(k):
        df.where(F.pmod(F.xxhash64(key), F.lit(k)) == i).coalesce(1).write.mode("append").parquet(landing)


def _twice(run, raw, landing, key):
    first, second = raw.randomSplit([1.0, 1.0], seed=3)
    _land(first, landing, key)
    run()
    _land(second, landing, key)
    run()


def test_stream_collection_status_equals_manifest(spark, data_dir):
    t = jobs.Tables(spark, f"{data_dir}/odd")
    landing, out, ck = _dirs(spark, "collect")
    _twice(
        lambda: stream_collection.run_collection_status(spark, landing, t.handle_lists, out, ck),
        t.listing,
        landing,
        "name",
    )
    want = collection.manifest(t.handle_lists, t.listing).select("assignment", "handle", "status")
    got = stream_collection.current_status(spark, t.handle_lists, out)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
