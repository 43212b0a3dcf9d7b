"""Spark session settings and the shared working folder.

The engine is plain Spark SQL. The settings below matter for its plans:
adaptive execution (coalescing small shuffle partitions, splitting skewed
join partitions at run time), UTC session time, and the RocksDB state store
for the streaming jobs so that keyed state can grow beyond executor memory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the package expects. They are applied to a session
# only where the cluster configuration leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "stockflow", **conf) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings.

    On a cluster, pass the master and partition count that fit the data;
    ``spark.sql.shuffle.partitions`` should give shuffle partitions of a few
    hundred megabytes.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need to cut lineage or stage intermediate tables write below
    this folder, never to a machine-local temporary directory.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with: a fresh
        # local folder serves, and is set only because none was named.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockflow-checkpoint-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return str(d).rstrip("/")


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the checkpoint folder only when the session has none."""
    if not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
