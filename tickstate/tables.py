"""Locating the named tables of a data folder and the job's shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from folder ``base``; ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and stream checkpoints.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). A local-mode session without one gets a fresh private temporary
    folder, created once per application; a cluster session without one is an
    error, because a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = context.master if context is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    app = context.applicationId if context is not None else "session"
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="tickstate-")
    return _LOCAL_ROOTS[app]


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under :func:`shared_root` for one run of ``job``."""
    return f"{shared_root(spark)}/tickstate/{job}/{uuid.uuid4().hex}"
