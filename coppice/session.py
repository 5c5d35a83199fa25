"""SparkSession creation and accessors for the session config that the library reads."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = "spark.coppice.maxBroadcastBytes"
HOT_KEY_ROWS = "spark.coppice.hotKeyRows"
PROFILE_STORE = "spark.coppice.profileStore"

_RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Job results do not depend on this config."""
    builder = SparkSession.builder.appName("coppice").config(
        map={**_RECOMMENDED_CONFIG, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all executors run on the same machine as the driver."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, used for checkpoints and default outputs.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. Only local mode falls back to
    a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="coppice-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def get_profile_store_name(spark: SparkSession) -> str | None:
    """Return the name of the catalog table that stores published profile sets, if configured."""
    return spark.conf.get(PROFILE_STORE, None)


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, applied to a table's measured, uncompressed size."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a join key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))
