"""Parquet snapshots and the cached keyed sample.

Each write to a snapshot's place makes a new version folder ``v=<number>`` there,
in parallel, one file per task.  A version is complete when Spark's commit marker
``_SUCCESS`` exists, and readers take the latest complete one.  A write thus
replaces all earlier content at once, a failed write changes nothing, and jobs
still reading the version before are not disturbed.  Earlier versions are never
deleted here; their owner may remove them.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from probesift.operators.prepare import sample_rows

log = logging.getLogger(__name__)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _listed(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())


def versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[int]:
    """Numbers of the complete versions at ``root``, ascending."""
    root = root.rstrip("/")
    return [v for v in _listed(spark, root) if path_exists(spark, f"{root}/v={v}/{marker}")]


def latest_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """The folder of the latest complete version at ``root``, if there is one."""
    done = versions(spark, root, marker)
    return f"{root.rstrip('/')}/v={done[-1]}" if done else None


def next_version(spark: SparkSession, root: str) -> str:
    """The folder for a new version at ``root``, after every complete or broken one."""
    return f"{root.rstrip('/')}/v={max(_listed(spark, root), default=-1) + 1}"


def source_identity(spark: SparkSession, path: str) -> tuple[int, int]:
    """Total size and latest modification time of the files under ``path``."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    size, mtime = 0, 0
    while it.hasNext():
        st = it.next()
        size += int(st.getLen())
        mtime = max(mtime, int(st.getModificationTime()))
    return size, mtime


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier content, and read it back."""
    folder = next_version(df.sparkSession, path)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the snapshot at ``path``; fail when it is absent or incomplete."""
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete snapshot at {path}")
    return spark.read.parquet(folder)


@dataclass
class Sample:
    """A saved sample: its rows (read from the snapshot), row count and folder."""

    rows: DataFrame
    count: int
    path: str
    reused: bool


def cached_sample(spark: SparkSession, source_path: str, snapshot_root: str, key: str,
                  fraction: float = 0.1, salt: str = "sample") -> Sample:
    """The keyed sample of the table at ``source_path``, saved once and reused.

    The snapshot's folder name is a digest of the source path, its size and
    modification time, the fraction and the salt, so a changed source or
    parameter never reuses stale rows.  A complete snapshot is returned as
    saved; an absent or incomplete one is rebuilt.  The returned rows are
    always those read from the written folder.
    """
    size, mtime = source_identity(spark, source_path)
    ident = f"{source_path}|{size}|{mtime}|{fraction!r}|{salt}|{key}"
    digest = hashlib.sha256(ident.encode()).hexdigest()[:20]
    path = f"{snapshot_root.rstrip('/')}/sample-{digest}"
    reused = latest_version(spark, path) is not None
    if reused:
        log.info("reusing sample snapshot %s", path)
        rows = read_snapshot(spark, path)
    else:
        rows = write_snapshot(sample_rows(spark.read.parquet(source_path), key, fraction, salt), path)
    n = rows.count()
    log.info("sample of %s: %d rows", source_path, n)
    return Sample(rows, n, path, reused)
