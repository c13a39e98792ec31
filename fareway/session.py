"""Session settings the pipeline relies on."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every pipeline session should carry: ANSI casts fail on overflow,
# adaptive execution re-plans joins and partition counts at run time and splits
# skewed shuffle partitions, and the UI server stays off for batch jobs.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Scans stream rows through projections and partial aggregates, so larger
    # splits only cut task count; post-shuffle partitions are sized by bytes.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fareway", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the configured checkpoint folder; only when none is set, make a private one.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a
    local-mode session falls back to a private temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; "
                               "a machine-local folder does not survive the loss of an executor")
        configured = tempfile.mkdtemp(prefix="fareway-checkpoints-")
        log.warning("spark.checkpoint.dir is not set; using %s for this session", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's own output, under the shared checkpoint folder."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/fareway-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def open_folder_writers(spark: SparkSession, count: int = 64) -> AbstractContextManager[None]:
    """Let each task of a partitioned write keep up to ``count`` folders open.

    Otherwise a task first sorts all its rows by folder, which takes memory for all of them. Rows of folders beyond
    ``count`` are still sorted.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(count))


def free_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of DataFrames made meanwhile as soon as each has been run.

    Otherwise they stay until the driver happens to collect its garbage. For steps whose results are checkpointed:
    Spark would have to shuffle again for a second run of the same DataFrame.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def streamed_partitions(spark: SparkSession) -> int:
    """How many partitions to deal many rows to by a few keys: as the session says, but no more than Spark streams to.

    Beyond ``spark.shuffle.sort.bypassMergeThreshold`` partitions each task holds the rows of its input split in
    memory, to sort them by partition.
    """
    most = spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), int(most))
