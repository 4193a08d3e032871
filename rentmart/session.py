"""Session set-up and the shared folder that jobs write their state to."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. Adaptive execution re-plans joins at run time: a
# side whose measured size is small becomes a broadcast, and a skewed shuffle
# partition is split, so hot keys (a featured listing on every page) do not
# end up in a single task.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "rentmart", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their written tables, stream checkpoints and lineage cuts there,
    so a lost executor never takes state with it. On a cluster the setting must
    be given; only a local session gets a fresh folder of its own when it is
    unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="rentmart-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/rentmart/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def staged(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Used where one expensive intermediate (parsed pages) feeds several
    branches: it is computed once, survives the loss of an executor, and the
    branches read it back instead of recomputing it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread stored rows on ``keys`` over a number of tasks that grows with their size.

    For rows that need much time (HTML and JSON parsing) or are sorted afterwards.
    A file may hold its rows in one piece, however large it is, and a single task
    then reads them all; the splits of a scan only tell how large the files are.
    Next to parsing, the shuffle takes little time.
    """
    if df.isStreaming:
        return df
    return df.repartition(4 * max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()), *keys)
