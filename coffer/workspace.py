"""Where jobs write intermediate and output tables by default.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor can read what another wrote and a lost executor's
work can be recomputed. A local session without that setting gets a fresh
temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    app = sc.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="coffer-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[app])
    return _LOCAL_FALLBACK[app]


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return posixpath.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


@contextmanager
def all_or_nothing(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder beside ``path`` to write tables into: it becomes ``path`` at the end, or is removed after an error.

    ``path`` must not exist yet.
    """
    path = path.rstrip("/")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    target, work = hadoop_path(path), hadoop_path(f"{path}-unfinished-{uuid.uuid4().hex}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(path)
    try:
        yield work.toString()
        if not files.rename(work, target):
            raise OSError(f"cannot move the finished tables to {path}")
    except BaseException:
        files.delete(work, True)
        raise


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table under the shared folder and read it back, so that later steps start from files."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
