"""Replacing stored Parquet tables without ever losing the old one.

Spark's plain ``mode("overwrite")`` deletes the destination before the new files exist, so a
failed job loses the old data, and a job that reads its own destination destroys its input.

A table without partitions is an ordinary Parquet folder that anything can read by its path.  The new
data is written beside it and takes its place when it is complete, by renaming: the old folder gets
a name starting with ``_`` and stays there until someone deletes it.  Renaming is quick on HDFS and
disks.  On object stores it copies, and readers can meet a missing folder meanwhile.  A swap that
was cut short is finished by the next job that reads or replaces the table through this module.

A table replaced by partition keeps versions.  Every write goes to a new folder below the table's
location, and only when it is complete does one small file, ``_versions/<number>``, name the folders
that make up the table from now on.  ``read_dataset`` follows the newest of these files:

* a stop at any point leaves the previous version in force, and a rerun starts from it;
* a version may replace any number of partitions at once;
* DataFrames read earlier keep working, because no data file is moved or deleted.

Folders that no recent version names can be deleted by whoever looks after the storage, once no
job reads them any more.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Partition column of the written folders; the table keeps its own column as well.
_PART = "part"


def _fs(spark, location: str):
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return jvm, path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _newest(spark: SparkSession, location: str) -> tuple[int, dict | None]:
    """Number and content of the newest complete version (0 and None if there is none)."""
    jvm, folder, fs = _fs(spark, f"{location}/_versions")
    if not fs.exists(folder):
        return 0, None
    names = sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True)
    for name in (n for n in names if n.isdigit()):
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, name))
        try:
            return int(name), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except ValueError:  # its writer stopped part-way: the version before is in force
            continue
        finally:
            stream.close()
    return 0, None


def _switch(spark: SparkSession, location: str, after: int, version: dict) -> None:
    """Put ``version`` in force.  Fails if another writer has replaced version ``after`` meanwhile."""
    jvm, folder, fs = _fs(spark, f"{location}/_versions")
    taken = max([after, *(int(n) for s in (fs.listStatus(folder) if fs.exists(folder) else []) if (n := s.getPath().getName()).isdigit())])
    if _newest(spark, location)[0] != after:
        raise RuntimeError(f"{location} was changed by another job; run this one again")
    stream = fs.create(jvm.org.apache.hadoop.fs.Path(folder, f"{taken + 1:012d}"), False)
    try:
        stream.write(bytearray(json.dumps(version).encode()))
    finally:
        stream.close()


def _write(df: DataFrame, location: str, partition_by: str | None) -> dict[str, str]:
    """Write ``df`` to ``location`` or, by partition, to new folders below it (value -> folder)."""
    if partition_by is None:
        df.write.parquet(location)
        return {"": location}
    name = f"data-{uuid.uuid4().hex}"
    df.withColumn(_PART, F.col(partition_by).cast("string")).write.partitionBy(_PART).parquet(f"{location}/{name}")
    _, root, fs = _fs(df.sparkSession, f"{location}/{name}")
    folders = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    return {f.removeprefix(f"{_PART}="): f"{name}/{f}" for f in folders if f.startswith(f"{_PART}=")}


def _siblings(location: str, run: str) -> tuple[str, str]:
    """Where one replacement of a folder puts its new data, and then the old."""
    parent, _, name = location.rpartition("/")
    return f"{parent}/_{name}.new-{run}", f"{parent}/_{name}.old-{run}"


def finish_swap(spark: SparkSession, location: str) -> None:
    """Put a complete new folder in place if its job was stopped after moving the old one away."""
    location = location.rstrip("/")
    jvm, path, fs = _fs(spark, location)
    if fs.exists(path) or not fs.exists(path.getParent()):
        return
    names = {s.getPath().getName() for s in fs.listStatus(path.getParent())}
    old = f"_{path.getName()}.old-"
    for run in (n.removeprefix(old) for n in names if n.startswith(old)):
        new = jvm.org.apache.hadoop.fs.Path(_siblings(location, run)[0])
        if new.getName() in names:
            fs.rename(new, path)
            return


def _part_files(spark: SparkSession, location: str) -> set[str]:
    _, path, fs = _fs(spark, location)
    return {s.getPath().getName() for s in fs.listStatus(path)} if fs.exists(path) else set()


def _replace_folder(df: DataFrame, location: str) -> None:
    spark = df.sparkSession
    finish_swap(spark, location)
    before = _part_files(spark, location)
    new, old = _siblings(location, uuid.uuid4().hex)
    _write(df, new, None)
    if _part_files(spark, location) != before:
        raise RuntimeError(f"{location} was changed by another job; run this one again")
    jvm, path, fs = _fs(spark, location)
    new, old = jvm.org.apache.hadoop.fs.Path(new), jvm.org.apache.hadoop.fs.Path(old)
    if fs.exists(path) and not fs.rename(path, old):
        raise RuntimeError(f"{location} can't be moved aside")
    if not fs.rename(new, path):
        fs.rename(old, path)
        raise RuntimeError(f"the new data can't be moved to {location}")


def dataset_exists(spark: SparkSession, location: str) -> bool:
    location = location.rstrip("/")
    finish_swap(spark, location)
    return _newest(spark, location)[1] is not None or any(n.endswith(".parquet") for n in _part_files(spark, location))


def dataset_paths(spark: SparkSession, location: str, values: Iterable | None = None) -> list[str]:
    """Folders that make up the table, or only its partitions with these ``values``."""
    location = location.rstrip("/")
    if not dataset_exists(spark, location):
        raise FileNotFoundError(f"no table is stored at {location}")
    version = _newest(spark, location)[1]
    if version is None:
        return [location]
    wanted = None if values is None else {str(v) for v in values}
    return [f"{location}/{folder}" for part, folder in version["folders"].items() if wanted is None or part in wanted]


def read_dataset(spark: SparkSession, location: str, values: Iterable | None = None) -> DataFrame:
    """The table in its newest version, or only its partitions with these ``values``.

    Columns that only some partitions have are null elsewhere.
    """
    location = location.rstrip("/")
    paths = dataset_paths(spark, location, values)
    version = _newest(spark, location)[1]
    if version is None:
        return spark.read.parquet(location)
    schema = T.StructType.fromJson(version["schema"])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_dataset(df: DataFrame, location: str, partition_by: str | None = None) -> None:
    """Store ``df`` as the whole table, in place of what was there."""
    spark, location = df.sparkSession, location.rstrip("/")
    if partition_by is None:
        return _replace_folder(df, location)
    after, _ = _newest(spark, location)
    folders = _write(df, location, partition_by)
    _switch(spark, location, after, {"schema": df.schema.jsonValue(), "folders": folders})


def replace_partitions(df: DataFrame, location: str, column: str, values: Iterable = ()) -> None:
    """Replace the partitions that ``df`` has rows for, and those with ``values``, in one switch.

    The table is created if it is missing.  Files of other partitions are not touched.
    """
    spark, location = df.sparkSession, location.rstrip("/")
    after, version = _newest(spark, location)
    version = version or {"schema": T.StructType([]).jsonValue(), "folders": {}}
    kept = {part: folder for part, folder in version["folders"].items() if part not in {str(v) for v in values}}
    fields = T.StructType.fromJson(version["schema"]).fields
    fields += [f for f in df.schema.fields if f.name not in {known.name for known in fields}]
    folders = kept | _write(df, location, column)
    _switch(spark, location, after, {"schema": T.StructType(fields).jsonValue(), "folders": folders})


class StagedTable:
    """Write an intermediate result once to a fresh folder and read it back.

    Used where a plan fans out (one intermediate feeds two branches): both branches then read
    the stored columns they need instead of recomputing the whole lineage, and the lineage is
    cut, so a lost executor only costs re-reading the files.  The folder is made by this object
    and removed by :meth:`drop`.
    """

    def __init__(self, df: DataFrame, location: str):
        self.location = location
        df.write.mode("errorifexists").parquet(location)
        self.df = df.sparkSession.read.parquet(location)

    def drop(self) -> None:
        _, path, fs = _fs(self.df.sparkSession, self.location)
        if fs.exists(path):
            fs.delete(path, True)

    def __enter__(self) -> DataFrame:
        return self.df

    def __exit__(self, *exc) -> None:
        self.drop()
