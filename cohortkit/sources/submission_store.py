"""A data source that lists submission stores.

``spark.read.format("submission_store").load(root)`` gives the top-level entries
of every folder ``<root>/<assignment>``, hidden ones included: assignment, name,
is_dir, size_bytes (null for folders) and modified_at (UTC). Each store is listed
by a task of its own, which hands entries on in batches while it reads them, so
a store of millions of entries takes no more memory than a small one. That holds
for mounted folders; object stores answer with whole listings.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ENTRIES = 10_000


class SubmissionStore(DataSource):
    @classmethod
    def name(cls) -> str:
        return "submission_store"

    def schema(self) -> str:
        return "assignment INT, name STRING, is_dir BOOLEAN, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"

    def reader(self, schema) -> "SubmissionStoreReader":
        return SubmissionStoreReader(self.options["path"].rstrip("/"))


class Store(InputPartition):
    def __init__(self, assignment: int, folder: str) -> None:
        self.assignment, self.folder = assignment, folder


def entries(folder: str) -> Iterator[tuple]:
    """Name, is-folder, size and time in seconds of each entry, as the file system hands them out."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        with os.scandir(path) as found:
            for entry in found:
                about = entry.stat(follow_symlinks=False)
                yield entry.name, entry.is_dir(), about.st_size, about.st_mtime
    else:
        for about in store.get_file_info(fs.FileSelector(path)):
            yield about.base_name, about.type == fs.FileType.Directory, about.size, about.mtime and about.mtime.timestamp()


class SubmissionStoreReader(DataSourceReader):
    def __init__(self, root: str) -> None:
        self.root = root

    def partitions(self) -> list[Store]:
        return [Store(int(name), f"{self.root}/{name}") for name, is_dir, _, _ in entries(self.root) if is_dir and name.isdecimal()]

    def read(self, partition: Store) -> Iterator:
        from itertools import islice

        import pyarrow as pa

        found = entries(partition.folder)
        while rows := list(islice(found, BATCH_ENTRIES)):
            names, dirs, sizes, times = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([partition.assignment] * len(rows), pa.int32()),
                    pa.array(names, pa.string()),
                    pa.array(dirs, pa.bool_()),
                    pa.array([None if d else s for d, s in zip(dirs, sizes)], pa.int64()),
                    pa.array([None if t is None else int(t * 1_000_000) for t in times], pa.timestamp("us")),
                ],
                ["assignment", "name", "is_dir", "size_bytes", "modified_at"],
            )
