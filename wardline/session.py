"""Session helpers: building a session, the shared work folder and the run timestamp."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RUN_TS_CONF = "spark.wardline.runTimestamp"


def build_session(master: str | None = None, app_name: str = "wardline", **conf: str) -> SparkSession:
    """Create (or return) a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and aggregates at run time (skew splitting, partition
    coalescing, size-checked broadcast); the session time zone is UTC so that instants print the
    same everywhere.  Extra settings are passed as keyword arguments with dots replaced by ``__``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    for key, value in defaults.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach.  Where it is unset (a
    test or a laptop), a fresh local folder is taken and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="wardline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/wardline/{job}/{uuid.uuid4().hex}"


def resolve_run_ts(spark: SparkSession, run_ts: _dt.datetime | str | None = None) -> _dt.datetime:
    """One timestamp for a whole run, as a UTC-aware datetime.

    Taken from the argument, else from the ``spark.wardline.runTimestamp`` setting, else the
    current time truncated to whole seconds.  Every stamp written by one run uses this value, so a
    rerun with the same value writes the same rows.
    """
    value = run_ts if run_ts is not None else spark.conf.get(RUN_TS_CONF, None)
    if value is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def input_path(input_dir: str, table: str) -> str:
    """Location of one input table inside an input folder."""
    return os.path.join(input_dir, f"{table}.parquet") if "://" not in input_dir else f"{input_dir.rstrip('/')}/{table}.parquet"
