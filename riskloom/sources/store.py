"""Atomic table publishing and versioned tables on any Hadoop file system.

Spark writes a table into a fresh folder; a small commit marker written last
makes it visible.  Readers only ever see committed folders, so a job stopped
mid-write leaves nothing half-visible, and a restarted job either finds the
committed result or writes a new attempt.  Nothing here deletes files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

COMMIT = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def switch(spark: SparkSession, new: str, current: str) -> None:
    """Make the finished folder ``new`` the one at ``current``. What was there is kept beside it under a hidden name.

    Both steps only rename. A job stopped between them leaves no current folder, and the next switch sets one.
    """
    parent, name = current.rsplit("/", 1)
    if exists(spark, current) and not rename(spark, current, f"{parent}/_replaced-{name}-{uuid.uuid4().hex[:12]}"):
        raise RuntimeError(f"could not set {current} aside")
    if not rename(spark, new, current):
        raise RuntimeError(f"could not move {new} to {current}")


def publish(df: DataFrame | None, path: str, staging_root: str, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` as the table at ``path`` all at once, or keep the table already published there.

    The data is written to a new folder under ``staging_root``, committed
    with a marker, then renamed into place (a single metadata operation on
    HDFS-like stores).  A rerun finds the published table and reads it.
    """
    spark = spark or df.sparkSession
    if exists(spark, f"{path}/{COMMIT}"):
        return spark.read.parquet(path)
    if df is None:
        raise ValueError(f"{path} is not published and nothing was given to write")
    tmp = f"{staging_root}/{path.rstrip('/').split('/')[-1]}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(tmp)
    write_text(spark, f"{tmp}/{COMMIT}", "{}")
    if not rename(spark, tmp, path):
        raise RuntimeError(f"could not publish {path}: the target exists without a commit marker")
    return spark.read.parquet(path)


def _extent(spark: SparkSession, path: str) -> dict[str, int]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return {"files": 0, "bytes": 0}
    found = fs.getContentSummary(p)
    return {"files": int(found.getFileCount()), "bytes": int(found.getLength())}


def save_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Save an output (a table, a model) at a lasting ``path``.

    ``write`` fills a new folder in ``path``. The marker, written last, names that folder and how much it holds, so
    a stopped attempt counts for nothing and can be repeated. A path that holds a complete output is an error.
    """
    if exists(spark, f"{path}/{COMMIT}"):
        raise FileExistsError(f"{path} already holds a saved output")
    name = f"content-{uuid.uuid4().hex[:12]}"
    write(f"{path}/{name}")
    write_text(spark, f"{path}/{COMMIT}", json.dumps({"content": name, **_extent(spark, f"{path}/{name}")}))


def saved(spark: SparkSession, path: str) -> str:
    """The folder with the output saved at ``path``. It is an error if it is missing, half-written or has lost files."""
    if not exists(spark, f"{path}/{COMMIT}"):
        raise FileNotFoundError(f"{path} holds no complete output")
    found = json.loads(read_text(spark, f"{path}/{COMMIT}"))
    folder = f"{path}/{found['content']}"
    if _extent(spark, folder) != {k: found[k] for k in ("files", "bytes")}:
        raise FileNotFoundError(f"{path} isn't complete any more: files are missing or changed")
    return folder


class VersionedTable:
    """A table replaced whole by numbered versions: ``<root>/v=<n>-<attempt>``.

    Version ``n`` is visible once its commit marker exists; the marker holds a
    small JSON document of metadata (for example the deliveries applied).  If
    two attempts of one version both commit, they hold the same content.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[int, str] | None = None
        self._meta: dict[str, dict] = {}

    def committed(self) -> dict[int, str]:
        """Committed versions; listed once, then kept current by this object's own writes."""
        if self._known is None:
            self._known = self._list()
        return dict(self._known)

    def refresh(self) -> None:
        self._known = None

    def _list(self) -> dict[int, str]:
        out: dict[int, str] = {}
        for name in list_children(self.spark, self.root):
            if not name.startswith("v="):
                continue
            n = int(name[2:].split("-")[0])
            if n not in out and exists(self.spark, f"{self.root}/{name}/{COMMIT}"):
                out[n] = f"{self.root}/{name}"
        return out

    def latest_version(self) -> int | None:
        c = self.committed()
        return max(c) if c else None

    def path(self, n: int) -> str | None:
        return self.committed().get(n)

    def read(self, n: int | None = None) -> DataFrame | None:
        c = self.committed()
        if not c:
            return None
        return self.spark.read.parquet(c[max(c) if n is None else n])

    def meta(self, n: int | None = None) -> dict:
        c = self.committed()
        if not c:
            return {}
        path = c[max(c) if n is None else n]
        if path not in self._meta:
            self._meta[path] = json.loads(read_text(self.spark, f"{path}/{COMMIT}") or "{}")
        return self._meta[path]

    def write(self, df: DataFrame, n: int, meta: dict | None = None) -> str:
        """Write version ``n`` (a no-op when it is already committed)."""
        done = self.committed().get(n)
        if done:
            return done
        target = f"{self.root}/v={n:010d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(target)
        write_text(self.spark, f"{target}/{COMMIT}", json.dumps(meta or {}))
        self._meta[target] = dict(meta or {})
        if self._known is not None:
            self._known[n] = target
        return target
