"""Session-level helpers: table paths and the shared working folder.

Jobs that must survive a restart (result tables, stream checkpoints, lineage
cuts) write under the folder named by ``spark.checkpoint.dir``. On a cluster
that setting points at shared storage; it is only filled in here when the
session has none, as happens in local tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raise this whenever a model or a stored format changes its results, so that none
# committed before are taken as done.
RESULTS_EDITION = 6


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only when none is set."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a unique child folder; use its parent as the root
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    fresh = tempfile.mkdtemp(prefix="sieveline-")
    sc.setCheckpointDir(fresh)
    return fresh


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short digest of the inputs' files: path, size and time of each, on any storage."""
    h = hashlib.sha1()
    for p in sorted(paths):
        # of these files only the listing is read, not their content
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
        facts = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        h.update(f"{p}:{tuple(files.agg(F.count('*'), F.sum(facts)).first())}".encode())
    return h.hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, inputs: list[str]) -> str:
    """Stable output folder for a job over given inputs, under the shared folder.

    The same job over the same files maps to the same folder, which is what lets a
    rerun find and skip the work a stopped run already committed. A refreshed table or
    another ``RESULTS_EDITION`` starts afresh.
    """
    return f"{shared_dir(spark)}/sieveline-{RESULTS_EDITION}/{job}/{input_fingerprint(spark, inputs)}"


def stream_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable folder for a stream's progress or a growing log, by job and table folder only.

    Files that arrive later continue the same stream or log.
    """
    name = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/sieveline-{RESULTS_EDITION}/{job}/{name}"


def fresh_dir(base: str) -> str:
    """A new, unique folder name under ``base`` for this run's own output.

    Jobs write each run's intermediate tables into a folder of their own, so
    nothing written by an earlier run is ever replaced or removed.
    """
    return f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:16]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def start_job(spark: SparkSession, pool: ThreadPoolExecutor, job: Callable, *args, **kwargs) -> Future:
    """Run ``job`` in a thread of its own, so that its short Spark jobs fill the gaps between those of others."""
    return pool.submit(inheritable_thread_target(spark)(job), *args, **kwargs)
