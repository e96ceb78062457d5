"""Storage utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

import copy
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from types import TracebackType
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Writer options that make Spark create a _SUCCESS marker when a batch write completes.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
NO_SUCCESS_MARKER_OPTIONS = dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")
_SUCCESS_MARKER = "_SUCCESS"

# Session config that lets a task write to several partitions concurrently. Without it, the task
# buffers all of its rows to sort them by partition.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Reference count and original value for each overridden (session, config key) pair.
_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_original_settings: dict[tuple[str, str], str | None] = {}


class Folder:
    """A directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(self.path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path, child._hadoop_path = (
            f"{self.path}/{name}",
            self._hadoop_path.suffix(f"/{name}"),
        )
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_complete(self) -> bool:
        """Check for the success marker of a completed batch write."""
        return (self / _SUCCESS_MARKER).exists()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding the markers and in-progress files that Spark ignores."""
        if not self.exists():
            return []
        entries = self._path_parts(self._file_system.listStatus(self._hadoop_path))
        return [name for *_, name in entries if not name.startswith(("_", "."))]

    def in_subfolders(self, pattern: str) -> list[tuple[str, str]]:
        """Return sorted (subdirectory, entry name) pairs for entries matching a glob pattern."""
        statuses = self._file_system.globStatus(
            self._hadoop_path.suffix(f"/*/{pattern}")
        )
        return [(subfolder, name) for *_, subfolder, name in self._path_parts(statuses)]

    def complete_subfolders(self) -> list[str]:
        """Return the sorted names of subdirectories that contain a success marker."""
        return [subfolder for subfolder, _ in self.in_subfolders(_SUCCESS_MARKER)]

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each data file directly in this directory."""
        statuses = self._file_system.globStatus(self._hadoop_path.suffix("/[^_.]*"))
        return [status.getLen() for status in statuses]

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def mark_complete(self) -> None:
        self._file_system.create((self / _SUCCESS_MARKER)._hadoop_path).close()

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on directories created in the same run."""
        self._file_system.delete(self._hadoop_path, True)

    def move_to(self, target: "Folder") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _path_parts(self, statuses: Any) -> list[list[str]]:
        """Return sorted paths split into components, fetching them from the JVM as a single string."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        wrapped = getattr(self._jvm, "scala.runtime.ScalaRunTime").genericWrapArray(
            paths
        )
        return sorted(
            path.split("/") for path in wrapped.mkString("\0").split("\0") if path
        )


class Workspace:
    """Working directory for a job's views, checkpoints and intermediate files.

    With ``work_dir``, the job uses a subdirectory named after it. Reruns overwrite or resume the
    output there but never delete it. Otherwise the job gets a new, non-resumable directory in the
    cluster's shared storage. Its intermediate files are deleted on exit, but its results are
    retained because the returned DataFrames read from them.
    """

    def __init__(self, spark: SparkSession, job: str, work_dir: str | None = None):
        self.spark = spark
        self.resumable = work_dir is not None
        self._run = uuid.uuid4().hex
        if self.resumable:
            self.root = f"{str(work_dir).rstrip('/')}/{job}"
        else:
            self.root = f"{get_shared_dir(spark)}/logfold/{job}-{self._run}"

    def path(self, name: str) -> str:
        """Return a path for output that persists after the job ends."""
        return f"{self.root}/{name}"

    def scratch(self, name: str) -> str:
        """Return a path for intermediate data used only by this run or a resumed one."""
        return self.path(f"scratch/{name}") if self.resumable else self.temporary(name)

    def temporary(self, name: str = "") -> str:
        """Return a temporary path that is scoped to this run and deleted on exit."""
        return self.path(f"run-{self._run}/{name}")

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        exc_type: type[BaseException] | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        Folder(self.spark, self.temporary()).remove()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors can access.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logfold-"))
    return sc.getCheckpointDir()


def write_table(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` to a new Parquet directory and return the resulting table and its row count.

    Unlike a checkpoint, a table gives Spark accurate size statistics for broadcast decisions.
    Spark can also split skewed keys when joining with a table, but not with an aggregate.
    """
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get.get(
        "rows", 0
    )


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session-only configs, restoring each when the last context using it exits.

    Concurrent contexts must use the same value for any shared key.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _settings_lock:
        for key, value in settings.items():
            _original_settings.setdefault((session_id, key), spark.conf.get(key, None))
            _setting_ref_counts[session_id, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                _setting_ref_counts[session_id, key] -= 1
                if not _setting_ref_counts[session_id, key]:
                    del _setting_ref_counts[session_id, key]
                    if (
                        original_value := _original_settings.pop((session_id, key))
                    ) is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, original_value)
