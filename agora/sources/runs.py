"""Result folders that later runs replace and stopped runs resume.

Every run writes under a folder of its own, ``<path>/run-000001``, ``run-000002``, ...
Empty marker files beside its data record what it read, which scopes (shards,
periods) are complete and whether the run is.  Readers take the newest finished run, so they see
whole results at any time, and a new run never touches what an older one wrote.

A run that was stopped is continued if its input and settings are the same as
now.  Its finished scopes are then skipped.  If the data has changed, a new run
computes everything again.  Earlier runs stay until their owner removes them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.session import checkpoint_root


def results_path(spark: SparkSession, name: str, folder: str) -> str:
    """The usual place of a job's results for the tables in ``folder``."""
    digest = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/results/{name}-{digest}"


def input_fingerprint(tables: Sequence[DataFrame], settings: str = "") -> str:
    """A digest of the files behind ``tables`` (names, sizes, times) and of ``settings``.

    The tasks that list the files return one row a table.
    """
    parts = [settings]
    for table in tables:
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        row = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
        parts.append(f"{row[0]}:{row[1]}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:24]


class ResultRun:
    """One run's folder; ``data`` is where it writes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path, self.data = spark, path, f"{path}/data"

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def marks(self) -> set[str]:
        files, path = self._path("_marks")
        return {status.getPath().getName() for status in files.listStatus(path)} if files.exists(path) else set()

    def mark(self, name: str) -> None:
        files, path = self._path(f"_marks/{name}")
        files.create(path, True).close()

    @staticmethod
    def _scope_mark(scope: tuple) -> str:
        return "scope-" + hashlib.sha256(repr(scope).encode()).hexdigest()[:24]

    def unfinished(self, scopes: Sequence[tuple]) -> list[tuple]:
        """Those of ``scopes`` that have not been written completely."""
        marks = self.marks()
        return [scope for scope in scopes if self._scope_mark(scope) not in marks]

    def scope_done(self, scope: tuple) -> None:
        self.mark(self._scope_mark(scope))

    def finish(self) -> None:
        self.mark("finished")


def all_runs(spark: SparkSession, path: str) -> list[ResultRun]:
    """Every run under ``path``, oldest first."""
    files, root = ResultRun(spark, path)._path("")
    if not files.exists(root):
        return []
    names = sorted(status.getPath().getName() for status in files.listStatus(root))
    return [ResultRun(spark, f"{path}/{name}") for name in names if name.startswith("run-")]


def open_run(spark: SparkSession, path: str, fingerprint: str, keep_finished: bool = False) -> ResultRun:
    """The run to write into: the newest one if it was stopped and read the same input,
    or with ``keep_finished`` also if it is finished; else a new one."""
    path = path.rstrip("/")
    runs = all_runs(spark, path)
    if runs:
        marks = runs[-1].marks()
        if f"input-{fingerprint}" in marks and (keep_finished or "finished" not in marks):
            return runs[-1]
    number = int(runs[-1].path.rsplit("-", 1)[1]) + 1 if runs else 1
    run = ResultRun(spark, f"{path}/run-{number:06d}")
    run.mark(f"input-{fingerprint}")
    return run


def newest_finished(spark: SparkSession, path: str) -> ResultRun | None:
    """The run whose data readers should take."""
    finished = [run for run in all_runs(spark, path.rstrip("/")) if "finished" in run.marks()]
    return finished[-1] if finished else None
