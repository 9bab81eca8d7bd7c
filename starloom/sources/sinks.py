"""Writing tables and publishing mart snapshots.

Parquet has no in-place update, and overwriting a path that the same plan reads
deletes the input before it is read. So every new version of a table goes to a
new folder, and readers find the newest complete one through a small pointer
file that is replaced last, with a rename. A failed or stopped run therefore
never exposes partial output: the pointer still names the previous snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

POINTERS = "_published"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet. ``append`` matches columns by name.

    Tables hold much repeated text, which zstd makes smaller than the default codec does."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage.

    Several consumers then scan the written copy instead of recomputing the
    plan, and an executor lost later only recomputes from the written files."""
    write_table(df, path, "errorifexists", partition_by)
    return df.sparkSession.read.parquet(path)


def truncate(spark: SparkSession, path: str, schema) -> None:
    """Empty a table, keeping its schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file of one line."""
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """First line of a small file, or None where there is none."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def new_snapshot(root: str) -> str:
    """Folder for a snapshot that is not yet visible to readers."""
    return f"{root.rstrip('/')}/snapshots/{uuid.uuid4().hex}"


def _pointers(spark: SparkSession, root: str) -> list[str]:
    """Names of the published pointers, oldest first."""
    fs, folder, _ = _fs(spark, f"{root.rstrip('/')}/{POINTERS}")
    if not fs.exists(folder):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return sorted(n for n in names if n[0].isdigit())


def publish_snapshot(spark: SparkSession, root: str, snapshot: str, mark: str = "") -> None:
    """Make ``snapshot`` the one readers see.

    The pointer is written under a temporary name and renamed to the next free
    number, so a reader sees either the old or the new snapshot, never a mix.
    ``mark`` (letters, digits and dashes) says what the snapshot holds; ask for it
    with ``is_published``."""
    folder = f"{root.rstrip('/')}/{POINTERS}"
    tmp_path = f"{folder}/.new-{uuid.uuid4().hex}"
    write_text(spark, tmp_path, snapshot)
    found = _pointers(spark, root)
    number = int(found[-1].split("_")[0]) + 1 if found else 1
    fs, final, jvm = _fs(spark, f"{folder}/{number:012d}_{mark}")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(tmp_path), final):
        raise RuntimeError(f"could not publish {snapshot}")


def is_published(spark: SparkSession, root: str, mark: str) -> bool:
    """Whether a snapshot with this mark was ever published."""
    return any(name.partition("_")[2] == mark for name in _pointers(spark, root))


def latest_mark(spark: SparkSession, root: str) -> str | None:
    """The mark of the snapshot readers see, or None before the first publish."""
    found = _pointers(spark, root)
    return found[-1].partition("_")[2] if found else None


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The published snapshot folder, or None before the first publish."""
    found = _pointers(spark, root)
    return read_text(spark, f"{root.rstrip('/')}/{POINTERS}/{found[-1]}") if found else None


def published_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Every snapshot folder ever published under ``root``, oldest first."""
    return [read_text(spark, f"{root.rstrip('/')}/{POINTERS}/{name}") for name in _pointers(spark, root)]


def replace_table(df: DataFrame, root: str, table: str) -> DataFrame:
    """Write ``df`` and let readers of ``root`` see it in place of the copy before.

    Earlier copies stay in their folders, as queries may still read them."""
    snapshot = new_snapshot(root)
    write_table(df, f"{snapshot}/{table}")
    publish_snapshot(df.sparkSession, root, snapshot)
    return df.sparkSession.read.parquet(f"{snapshot}/{table}")


def read_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table of the published snapshot."""
    snap = latest_snapshot(spark, root)
    if snap is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{snap}/{table}")
