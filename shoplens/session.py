"""Session settings the jobs are tuned for, and where durable job state lives."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time for the action log, adaptive execution so
# joins pick broadcast or sort-merge from runtime sizes and skewed partitions are split.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 128 * 1024**2, minimum: int = 8, maximum: int = 50_000) -> int:
    """Initial shuffle partition count for a job reading ``input_bytes``.

    Adaptive execution merges small shuffle partitions after the fact but cannot
    split large ones (apart from skewed join sides), so the initial count must be
    sized for the biggest shuffle: about one partition per ``partition_bytes`` of
    input, and no more than ``maximum``, which a driver can still keep track of."""
    return min(maximum, max(minimum, -(-int(input_bytes) // partition_bytes)))


def fit_shuffles(spark: SparkSession, folder: str) -> None:
    """Set the session's shuffle partitions for a job that reads the tables in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(files.getContentSummary(path).getLength())))


def build_session(
    master: str | None = None,
    app_name: str = "shoplens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
    input_bytes: int | None = None,
) -> SparkSession:
    """Create or reuse a session with the job settings applied.

    On a cluster leave ``master`` unset so spark-submit decides. Give either
    ``shuffle_partitions`` or the job's ``input_bytes`` (see
    :func:`shuffle_partitions_for`); adaptive execution then merges partitions down
    to about 128 MiB each.
    """
    if shuffle_partitions is None and input_bytes:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(JOB_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in JOB_CONF.items():
        if key != "spark.sql.execution.arrow.pyspark.enabled":
            spark.conf.set(key, value)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def state_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Folder for durable job state (counters, ban set, serving tables, checkpoints).

    Order: an explicit path, then the cluster's ``spark.checkpoint.dir``. When neither is
    set and Spark runs in local mode, a fresh folder is made and recorded as the
    session's checkpoint dir; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for job state")
    root = tempfile.mkdtemp(prefix="shoplens-state-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_run_folder(spark: SparkSession, name: str, explicit: str | None = None) -> str:
    """A folder below the state root that no earlier run has used."""
    import uuid

    return f"{state_root(spark, explicit)}/{name}-{uuid.uuid4().hex[:12]}"
