"""Session construction and the shared working folder.

Jobs that must cut lineage or persist intermediate tables (the clean
incident table, saved forecasters, streaming checkpoints) write under the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage; only a local-mode session without the setting falls back to
a fresh temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Java's full Unicode case mapping; the ICU path is several times slower for upper().
    "spark.sql.icu.caseMappings.enabled": "false",
    # One BLAS thread per Python worker: each task is already one core's worth of work.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "incident_lens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the operators rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for tables this library writes.

    Uses ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a new temporary folder is created and registered as the
    checkpoint folder, so later calls in the same session agree.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster")
    root = tempfile.mkdtemp(prefix="incident_lens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def allow_group_limit(spark: SparkSession, k: int) -> None:
    """Let Spark cut groups to their first ``k`` rows before the shuffle; by default it does so up to 1,000 rows."""
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(spark.conf.get(key, "1000")) < k:
        spark.conf.set(key, str(k))


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as file: or s3a:."""
    out = root.rstrip("/")
    for part in parts:
        out = out + "/" + str(part).strip("/")
    return out
