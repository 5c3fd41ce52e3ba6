"""Small helpers over the Hadoop FileSystem API (works for local paths, HDFS
and object stores alike) and the shared state folder of a session.

Durable state (round snapshots, merged partials, streaming checkpoints) lives
under the folder the session names in ``spark.checkpoint.dir``; nothing here
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession


class MissingStateDirError(RuntimeError):
    """The session names no shared checkpoint folder."""


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (empty if it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file, replacing an older copy."""
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Content identity of the input files, folders or glob in ``path``: names,
    sizes and modification times of all files. Used to key resumable state to one
    version of an input. Raises ``FileNotFoundError`` when nothing matches."""
    p, fs = _path(spark, path)
    items = []
    for found in fs.globStatus(p) or []:
        it = fs.listFiles(found.getPath(), True)
        while it.hasNext():
            s = it.next()
            items.append((str(s.getPath()), int(s.getLen()), int(s.getModificationTime())))
    if not items:
        raise FileNotFoundError(path)
    return hashlib.sha1(json.dumps(sorted(items)).encode()).hexdigest()[:16]


def state_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session: ``spark.checkpoint.dir`` if
    configured, else the folder given to ``setCheckpointDir`` (without the
    per-context subfolder Spark adds, so that state outlives the context)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return str(current).rstrip("/").rsplit("/", 1)[0]
    raise MissingStateDirError(
        "set spark.checkpoint.dir to a folder shared by all executors (for example on HDFS or object storage)"
    )


@cache
def code_identity() -> str:
    """Digest of this package's source, part of every state key: results stored by
    other code are never read."""
    digest, folders = hashlib.sha1(), [resources.files("quarry")]
    while folders:
        for entry in sorted(folders.pop().iterdir(), key=lambda e: e.name):
            if entry.is_dir():
                folders.append(entry)
            elif entry.name.endswith(".py"):
                digest.update(entry.read_bytes())
    return digest.hexdigest()


def state_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for one job's resumable state, keyed by the code,
    its inputs and parameters, so that a restarted job finds the rounds it
    already finished."""
    key = hashlib.sha1("\x1f".join((code_identity(), *keys)).encode()).hexdigest()[:16]
    return f"{state_root(spark)}/quarry-state/{job}/{key}"


class IncompleteOutputError(RuntimeError):
    """A target folder exists but holds no finished output."""


def write_once(spark: SparkSession, path: str, write) -> bool:
    """Run ``write(path)`` unless ``path`` already holds a finished output
    (Spark's ``_SUCCESS`` marker). Never deletes anything: a folder left
    without a marker by an interrupted job is reported, not removed.
    Returns whether a write happened."""
    if exists(spark, f"{path}/_SUCCESS"):
        return False
    if exists(spark, path):
        raise IncompleteOutputError(f"{path} exists without a finished output; remove it or choose a new folder")
    write(path)
    return True


def finished_attempt(spark: SparkSession, folder: str, outputs: tuple[str, ...]) -> str | None:
    """The first ``attempt-*`` subfolder of ``folder`` in which every name in
    ``outputs`` holds a finished output, or None. Interrupted attempts are
    skipped, never removed."""
    for name in list_names(spark, folder):
        path = f"{folder}/{name}"
        if name.startswith("attempt-") and all(exists(spark, f"{path}/{o}/_SUCCESS") for o in outputs):
            return path
    return None


def newest_result(spark: SparkSession, folder: str, outputs: tuple[str, ...] = ("",), before: int | None = None) -> str | None:
    """The last subfolder of ``folder``, by name, in which every name in ``outputs`` holds a finished output, or None. With
    ``before``, only results of smaller numbers count."""
    for name in reversed(list_names(spark, folder)):
        if (before is None or int(name.split("-")[0]) < before) and all(exists(spark, f"{folder}/{name}/{o}/_SUCCESS") for o in outputs):
            return f"{folder}/{name}"
    return None


def next_result(folder: str, number: int) -> str:
    """A fresh subfolder name that sorts after those of smaller numbers."""
    return f"{folder}/{number:012d}-{uuid.uuid4().hex[:8]}"


def new_attempt(folder: str) -> str:
    """A fresh attempt subfolder name under ``folder``."""
    return f"{folder}/attempt-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """``rows``, written into a new subfolder of ``folder`` and read from there: later plans neither repeat nor contain
    the work behind them, and lost executors lose nothing."""
    path = new_attempt(folder)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
