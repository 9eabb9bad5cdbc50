"""A data source that writes one text file per course.

``df.write.format("schedule_files").mode("overwrite").save(folder)`` writes rows
of ``(course, line)`` to ``<folder>/<course>_Presentations.txt``. All rows of a
course must be in one partition and follow one another, in the order of lines.

The tasks write the final files into a new folder beside ``folder``. Once all of
them have succeeded, two renames put it in the place of the old one, whatever the
number of courses. A failed run leaves the old files as they are. The folder that
was replaced is kept as ``<folder>.before-<run>``.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUFFIX = "_Presentations.txt"


class ScheduleFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "schedule_files"

    def schema(self) -> str:
        return "course STRING, line STRING"

    def writer(self, schema, overwrite: bool) -> "ScheduleFilesWriter":
        if not overwrite:
            raise ValueError("schedule files can only be written in overwrite mode")
        return ScheduleFilesWriter(self.options["path"].rstrip("/"))


class ScheduleFilesWriter(DataSourceArrowWriter):
    def __init__(self, folder: str) -> None:
        self.folder, self.run = folder, uuid.uuid4().hex[:12]

    def _place(self, name: str = ""):
        from pyarrow import fs

        return fs.FileSystem.from_uri(self.folder + name)

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        store, folder = self._place(f".next-{self.run}")
        store.create_dir(folder, recursive=True)
        current, out, partial = None, None, f"{folder}/.part-{uuid.uuid4().hex}"

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(partial, f"{folder}/{current}{SUFFIX}")  # a file is whole or absent, also if a task runs twice

        for batch in iterator:
            for course, line in zip(batch.column("course").to_pylist(), batch.column("line").to_pylist()):
                if out is None or course != current:
                    finish()
                    current, out = course, store.open_output_stream(partial)
                out.write(f"{line}\n".encode())
        finish()
        return WriterCommitMessage()

    def commit(self, messages: list) -> None:
        store, new = self._place(f".next-{self.run}")
        old = self._place()[1]
        store.create_dir(new, recursive=True)  # without any rows there is none yet
        if store.get_file_info(old).type.name != "NotFound":
            store.move(old, f"{old}.before-{self.run}")
        store.move(new, old)

    def abort(self, messages: list) -> None:
        store, new = self._place(f".next-{self.run}")
        if store.get_file_info(new).type.name != "NotFound":
            store.delete_dir(new)
