"""Session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone: every date and month boundary is a UTC one."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def build_session(master: str = "local[*]", app: str = "cargowatch", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the operators expect (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # A broadcast table takes a whole page, by default up to 64 MB, for as long as anything refers to its plan.
        .config("spark.buffer.pageSize", "1m")
        # The driver keeps the plans and metrics of past runs, megabytes for a large job; long sessions need few.
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.ui.retainedJobs", "50")
        .config("spark.ui.retainedStages", "100")
        .config("spark.ui.retainedTasks", "2000")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir`` (or via
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without one
    gets a fresh private folder, since a local folder is not shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="cargowatch-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()


def materialize(df, name: str):
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage (later plans start from the files, and a lost
    executor recomputes from them) at the cost of one Parquet write, where an
    RDD checkpoint would compute the plan twice unless it was cached.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def shuffle_files_deleted(spark: SparkSession):
    """Queries made and run inside leave no shuffle files, which otherwise stay until the driver collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


_cache_scopes: list[list] = []


def keep(df):
    """Persist ``df`` (memory, spilling to disk) because several results read it.

    Inside :func:`cache_scope` the frame is released when the scope ends;
    outside one it stays cached until the caller unpersists it or the session
    stops.
    """
    from pyspark import StorageLevel

    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _cache_scopes:
        _cache_scopes[-1].append(df)
    return df


class cache_scope:
    """Release every frame :func:`keep` persisted while the scope was open."""

    def __enter__(self):
        _cache_scopes.append([])
        return self

    def __exit__(self, *exc):
        for df in _cache_scopes.pop():
            df.unpersist()
        return False


def releasing_cached(job):
    """Make a job store its result and release what it cached, so that a session can run any number of jobs."""

    @wraps(job)
    def run(*args, **kwargs):
        with cache_scope():
            return materialize(job(*args, **kwargs), job.__name__)

    return run
