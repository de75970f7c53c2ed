"""Where jobs keep what they write.

Tables that later sessions look for lie under ``spark.demandcast.storage``, or else under the folder that
``spark.checkpoint.dir`` names.  Both have to be reachable from all executors.  Only a local session may have
neither; it gets a temporary folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

STORAGE_SETTING = "spark.demandcast.storage"


def shared_dir(spark: SparkSession) -> str:
    """The lasting storage folder of this session; raises if a cluster session names none."""
    sc = spark.sparkContext
    path = spark.conf.get(STORAGE_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {STORAGE_SETTING} or spark.checkpoint.dir to a folder all executors can reach")
        path = tempfile.mkdtemp(prefix="demandcast-")
    if not sc.getCheckpointDir():  # for jobs that checkpoint what they compute step by step
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<storage>/demandcast``."""
    return os.path.join(shared_dir(spark), "demandcast", *parts)


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path below ``<storage>/demandcast/<data folder key>``: tables derived from one data folder never mix
    with those of another, and later sessions find them again."""
    whole = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(whole.encode("utf-8")).hexdigest()[:12]
    return storage_path(spark, f"{os.path.basename(whole) or 'data'}-{key}", *parts)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for intermediate tables of one job run."""
    return storage_path(spark, "scratch", f"{name}-{uuid.uuid4().hex}")


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark reaches."""
    place, files = _file_system(spark, path)
    return files.exists(place)


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file and tell whether this call did: of several jobs that try at once, only one succeeds."""
    place, files = _file_system(spark, path)
    if files.exists(place):
        return False
    files.mkdirs(place.getParent())
    try:
        if files.getScheme() == "file":  # Hadoop's local file system looks first and creates then
            with open(place.toUri().getPath(), "x"):
                pass
        else:
            files.create(place, False).close()
    except Exception:
        if files.exists(place):
            return False
        raise
    return True


def claim_stamp(spark: SparkSession, claims: str, taken: Callable[[int], bool]) -> int:
    """A ``yyyyMMddHHmmss`` stamp from now on that is not ``taken`` and that no other job gets from ``claims``."""
    moment = dt.datetime.now().replace(microsecond=0)
    while taken(stamp := int(moment.strftime("%Y%m%d%H%M%S"))) or not claim(spark, f"{claims}/{stamp}"):
        moment += dt.timedelta(seconds=1)
    return stamp


def kept(df: DataFrame, path: str) -> DataFrame:
    """Write a job's result to its lasting place, replacing the previous one, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders and files directly under ``path``; none if it doesn't exist."""
    place, files = _file_system(spark, path)
    return [f"{path}/{found.getPath().getName()}" for found in files.listStatus(place)] if files.exists(place) else []


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder; only for what the caller has made itself in the same run."""
    place, files = _file_system(spark, path)
    files.delete(place, True)


class ScratchTable:
    """An intermediate table written once to a folder of its own, which ``remove`` deletes when the job is done.

    As a context it gives its rows and removes itself at the end: ``with ScratchTable(df, "name") as rows: ...``
    """

    def __init__(self, df: DataFrame, name: str, partition_by: str | None = None):
        self._spark = df.sparkSession
        self._path = new_scratch_path(self._spark, name)
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path).select(df.columns)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *error) -> None:
        self.remove()

    def remove(self) -> None:
        delete(self._spark, self._path)
