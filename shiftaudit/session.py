"""Session settings and shared storage locations.

The jobs rely on adaptive execution (runtime re-planning, skew-join splitting,
partition coalescing) and on UTC as the session zone.  Lineage cuts and
streaming checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``; a local folder is chosen only when that setting is
absent (tests, a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects; applied with setdefault semantics so a cluster
# configuration always wins.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


# Upper bound on the text of a query plan kept for logs and listeners.  Plans
# that read persisted intermediates embed those plans' text; without a bound
# the driver can spend its heap on strings.
PLAN_STRING_LIMIT = 100_000


def bound_plan_strings(spark: SparkSession) -> None:
    """Cap the plan text the session builds for listeners and logs."""
    try:
        text = spark.conf.get("spark.sql.maxPlanStringLength") or ""
    except Exception:  # unset or unreadable: treat as unbounded
        text = ""
    digits = "".join(ch for ch in text if ch.isdigit())
    current = int(digits) if digits else 2**31 - 1
    if current > PLAN_STRING_LIMIT:
        spark.conf.set("spark.sql.maxPlanStringLength", str(PLAN_STRING_LIMIT))


def build_session(master: str = "local[*]", app_name: str = "shiftaudit", shuffle_partitions: int = 8,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings; UI off."""
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    bound_plan_strings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the job settings to an existing session where they are unset."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and stream state.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  Only a local
    session (tests, a laptop) falls back to a fresh folder under the system
    temp dir; on a cluster the setting must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="shiftaudit-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once, as Parquet in the shared checkpoint folder, and continue from the written copy.

    Used where a costly step (parsing documents in Python, a long chain of
    normalisation) feeds several branches: each branch then reads only the
    columns and rows it needs instead of repeating the step.  Cutting the
    lineage also keeps later plans small.  The copy lives in
    ``spark.checkpoint.dir`` (a shared folder on a cluster), so it survives the
    loss of any executor.
    """
    spark = df.sparkSession
    bound_plan_strings(spark)
    path = job_folder(spark, "written") + "/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
