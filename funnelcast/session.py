"""Session helpers: building a session and finding the shared folder for durable state."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings that matter for these jobs on any cluster: adaptive execution re-plans joins
# and shuffle partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "funnelcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own, so tests and laptops work unchanged; a
    cluster session without it is an error, since a machine-local folder is not
    visible to executors.
    """
    sc = spark.sparkContext
    # The setting itself: the session's own checkpoint folder has another name in every session.
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelcast-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder under the shared folder for one job over one input ``key``.

    Re-running the same job on the same input reuses the folder, so a rerun after a
    stop replaces what the stopped run left behind.
    """
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{job}/{digest}"


WAREHOUSE_SETTING = "spark.funnelcast.warehouse"


def warehouse_dir(spark: SparkSession, root: str) -> str:
    """Where the marts built from ``root`` are stored, the same in every session.

    The setting ``spark.funnelcast.warehouse`` is used exactly as given; without it the marts
    lie in a folder of their own under the shared folder.
    """
    return spark.conf.get(WAREHOUSE_SETTING, None) or work_dir(spark, "warehouse", root)
