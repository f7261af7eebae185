"""Where jobs write, and how they write.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``, so
every executor and a restarted driver see the same files. Snapshots are written with
``mode('overwrite')``: a rerun replaces a snapshot instead of appending to it, and a
snapshot only counts as present once Spark has committed its ``_SUCCESS`` marker.
"""

from __future__ import annotations

import datetime as _dt
import functools
import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from .tables import table_path


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from the session (``spark.checkpoint.dir``).

    On a cluster it must be set, since executors and a restarted driver must see the same
    files. A local session without one (a test or a notebook) gets a fresh folder of its
    own, set as its checkpoint folder."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="epicube-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def output_root(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Output folder of jobs over ``data_dir``: ``out_dir`` when given, else a folder in the
    shared folder keyed by the input location (so two datasets never share outputs)."""
    if out_dir:
        return out_dir.rstrip("/")
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/epicube/{key}"


def today() -> str:
    return _dt.datetime.now(_dt.timezone.utc).date().isoformat()


def snapshot_path(root: str, name: str, run_date: str | None = None) -> str:
    return f"{root}/{name}/run_date={run_date or today()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


@functools.cache
def code_version() -> str:
    """Digest of this library's source, so a derived table written by other code is never reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as fh:
                h.update(name.encode() + fh.read())
    return h.hexdigest()[:12]


def input_fingerprint(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """Digest of the library version and of the size and modification time of the input
    tables, to tell whether a derived table is still current."""
    parts = [code_version()]
    for t in tables:
        fs, p = _fs(spark, table_path(data_dir, t))
        if fs.exists(p):
            st = fs.getFileStatus(p)
            size = fs.getContentSummary(p).getLength()
            parts.append(f"{t}:{size}:{st.getModificationTime()}")
        else:
            parts.append(f"{t}:missing")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path``, replacing what a previous run left there."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the shared folder and read from there. Later steps start
    from its files: their plans stay short, and a lost executor costs only its own step."""
    path = write_snapshot(df, f"{shared_dir(df.sparkSession)}/epicube/steps/{name}-{uuid.uuid4().hex}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def latest_snapshot(spark: SparkSession, root: str, name: str, before: str) -> str | None:
    """Path of the newest committed snapshot of ``name`` dated before ``before``, if any."""
    fs, folder = _fs(spark, f"{root}/{name}")
    dates = sorted(s.getPath().getName().removeprefix("run_date=") for s in fs.listStatus(folder)) if fs.exists(folder) else []
    done = [snapshot_path(root, name, d) for d in dates if d < before and committed(spark, snapshot_path(root, name, d))]
    return done[-1] if done else None


def materialized(spark: SparkSession, data_dir: str, name: str, tables: list[str],
                 build, partition_by: list[str] | None = None) -> str:
    """Path of a table derived from ``tables`` of ``data_dir``, written once per input
    version (a digest of the inputs' sizes and modification times) and per day; later
    jobs read the files instead of recomputing, and their plans start from a short lineage."""
    key = input_fingerprint(spark, data_dir, tables)
    path = snapshot_path(f"{output_root(spark, data_dir)}/materialized/{key}", name, today())
    if not committed(spark, path):
        write_snapshot(build(), path, partition_by)
    return path


# Committed snapshots read in this session, by path. A snapshot path names the code
# version, the input digest and the day, and a committed snapshot is never rewritten, so
# its file listing (the costly part of reading a partitioned table) can be reused.
_SNAPSHOT_READS: dict[tuple, DataFrame] = {}


def read_snapshot(spark: SparkSession, path: str, reader) -> DataFrame:
    """``reader(path)``, listed once per session for a committed snapshot."""
    key = (spark.sparkContext.applicationId, path)
    df = _SNAPSHOT_READS.get(key)
    if df is None:
        df = reader(path)
        _SNAPSHOT_READS[key] = df
    return df
