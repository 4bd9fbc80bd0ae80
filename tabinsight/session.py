"""Session-level helpers: the shared work folder and input fingerprints.

The caller owns the SparkSession.  Jobs that must write (models, stream checkpoints,
quarantine tables) write below the folder the cluster names in ``spark.checkpoint.dir``,
or below the warehouse folder where that is unset.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

#: Step folders written since the innermost running ``tidied`` function began.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for this library's persisted artefacts.

    Without ``spark.checkpoint.dir`` it lies in the warehouse, which all executors share too.
    """
    # The configured folder itself, not the per-application subfolder Spark creates in
    # it, so artefacts outlive one session.
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return base.rstrip("/") + "/tabinsight"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder, on any storage that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def input_fingerprint(spark: SparkSession, *paths: str, extra: str = "") -> str:
    """Short digest of input files (name, size, time of change) and parameters.

    Persisted models are stored under this digest, so a change of input data or
    parameters never reuses a stale model.  Files are listed through Hadoop's file
    system interface, so any storage that Spark reads will do.
    """
    h = hashlib.sha1(extra.encode())
    for p in paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        h.update(p.encode())
        entries = []
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                f = files.next()
                entries.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
        h.update("|".join(sorted(entries)).encode())
    return h.hexdigest()[:16]


def step_dir(spark: SparkSession, name: str) -> str:
    """A new shared folder for a step of a job, which the surrounding :func:`tidied` removes."""
    path = fresh_dir(f"{work_dir(spark)}/steps/{name}")
    if _steps.get() is not None:
        _steps.get().append(path)
    return path


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    Values that depend on how rows were partitioned are fixed by this: every later read
    sees the same ones.
    """
    path = step_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidied(build: Callable) -> Callable:
    """Decorate a function that returns one frame, or a tuple of frames, made in steps.

    When it returns, the folders that its steps wrote are removed, but for those that the
    returned frames read.  Only folders written during this very call are ever removed.
    """

    @wraps(build)
    def call(*args, **kwargs):
        outer, own = _steps.get(), []
        token = _steps.set(own)
        try:
            result = build(*args, **kwargs)
        finally:
            _steps.reset(token)
        frames = [result] if isinstance(result, DataFrame) else result
        # Every run folder's name ends in digits of its own.
        read = {part[-32:] for frame in frames for file in frame.inputFiles() for part in file.split("/")}
        spark = frames[0].sparkSession
        for path in own:
            if path[-32:] in read:
                if outer is not None:
                    outer.append(path)
            else:
                folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return result

    return call


def fresh_dir(base: str) -> str:
    """A folder name under ``base`` that no earlier run used.

    Jobs write each run's output to a new folder and never delete or overwrite what an
    earlier run wrote; a DataFrame returned by an earlier run stays readable.
    """
    return f"{base.rstrip('/')}/run={uuid.uuid4().hex}"
