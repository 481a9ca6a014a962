"""Session settings and the checkpoint folder.

The library never assumes where it runs.  ``configure`` applies the settings the
warehouse relies on (UTC session time, adaptive execution with skew handling) to
an existing session; ``checkpoint_dir`` returns the shared folder named by
``spark.checkpoint.dir`` and only invents a private one when the session runs in
local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job depends on.  Adaptive execution re-plans joins at run time
#: (broadcasting a side only when its measured size is small) and splits skewed
#: shuffle partitions, which matters because a few products and customers carry a
#: large share of all order lines.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Bad values and overflows must fail, not turn into NULL or wrap.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # A generated stage method above the JVM's JIT size limit (8000 bytes of
    # bytecode) runs interpreted and about ten times slower; such stages fall
    # back to per-operator code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Tasks keep a file open for each year they write, instead of sorting wide rows by year.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`WAREHOUSE_CONF` to a running session and return it."""
    for key, value in WAREHOUSE_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings and no web UI."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in WAREHOUSE_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder of this session.

    Uses the folder already set on the SparkContext, else ``spark.checkpoint.dir``.
    Only a local-mode session with neither gets a fresh private folder; on a
    cluster a missing setting is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no local SparkContext; the server's own
        # checkpoint setting applies.
        return spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="strata-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint folder for one job's own files."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/strata-{purpose}-{uuid.uuid4().hex}"
