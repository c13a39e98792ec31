"""Land source files into the raw layer byte for byte.

The copy runs on the executors: the manifest (one row per file) is spread over
``parallelism`` partitions and each task streams its files from the source to
the target store, so many files are copied at once and none passes through the
Spark driver.  Bytes are never decoded.

Each file is first written under a hidden temporary name in its target folder
and then renamed into place, so a retried or repeated copy never leaves a
partial or second copy visible to readers (names starting with ``.`` are
skipped by Spark's file sources).  A failed copy is retried by the job after a
wait, up to ``retries`` times; each attempt has a time limit.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import time
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.session import new_work_dir
from fareway.sources.trips import DEFAULT_SUBFOLDER, landed_months

CHUNK_BYTES = 8 * 1024 * 1024
FILE_LISTING = "path string, modificationTime timestamp, length long, content binary"


def _ship_by_value() -> None:
    """Send this module's copy code to the Python workers with the task.

    The executors then need only pandas and pyarrow, not this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclasses.dataclass(frozen=True)
class RetryPolicy:
    """How a failed copy is retried: ``retries`` more attempts, ``wait_seconds`` apart."""

    retries: int = 3
    wait_seconds: float = 60.0
    attempt_timeout_seconds: float = 3600.0


COPY_RESULT_DDL = (
    "copy_key string, url string, target string, ok boolean, bytes_written bigint, error string, "
    "finished_at timestamp_ntz"
)


def _store(uri: str):
    """The pyarrow filesystem and path for a local path or a store URI."""
    from pyarrow import fs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def copy_file(source_url: str, target: str, timeout_seconds: float) -> tuple[bool, int, str | None]:
    """Stream one file to ``target`` through a hidden temporary name; returns (ok, bytes, error)."""
    import urllib.request

    filesystem, path = _store(target)
    folder, _, name = path.rpartition("/")
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    deadline = time.monotonic() + timeout_seconds
    written = 0
    made_tmp = False
    try:
        filesystem.create_dir(folder, recursive=True)
        with urllib.request.urlopen(source_url, timeout=timeout_seconds) as src:
            made_tmp = True
            with filesystem.open_output_stream(tmp) as out:
                while True:
                    if time.monotonic() > deadline:
                        raise TimeoutError(f"copy took longer than {timeout_seconds:.0f} s")
                    chunk = src.read(CHUNK_BYTES)
                    if not chunk:
                        break
                    out.write(chunk)
                    written += len(chunk)
        filesystem.move(tmp, path)
        made_tmp = False
        return True, written, None
    except Exception as exc:
        return False, 0, f"{type(exc).__name__}: {exc}"
    finally:
        if made_tmp:
            try:
                filesystem.delete_file(tmp)
            except Exception:
                pass


def _copy_batches(timeout_seconds: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, url, fetch, target in zip(batch["copy_key"], batch["url"], batch["fetch_url"],
                                               batch["target"]):
                ok, n, err = copy_file(fetch, target, timeout_seconds)
                rows.append((key, url, target, ok, n, err,
                             dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(rows, columns=["copy_key", "url", "target", "ok", "bytes_written", "error",
                                              "finished_at"])
    return run


def target_path(target_root: str, year, month, url, subfolder: str = DEFAULT_SUBFOLDER):
    """Column: ``<root>/year=YYYY/month=MM/<subfolder>/<file name of url>``."""
    base = F.concat(F.lit(target_root.rstrip("/") + "/year="), year, F.lit("/month="), month,
                    F.lit(f"/{subfolder}" if subfolder else ""), F.lit("/"))
    name = F.regexp_extract(url, r"([^/?#]+)(?:[?#].*)?$", 1)
    return F.concat(base, name)


def copy_with_retries(spark: SparkSession, manifest: DataFrame, policy: RetryPolicy = RetryPolicy(),
                      parallelism: int = 4, work_dir: str | None = None) -> DataFrame:
    """Copy every manifest row (copy_key, url, fetch_url, target), retrying failures.

    Attempt passes run as Spark jobs; between passes the job waits
    ``policy.wait_seconds`` and retries only the rows that failed.  Each
    round's outcome is written to ``work_dir`` before the next decision, so a
    lazy re-read never copies again.  Returns one row per manifest row with
    ``attempts`` and the final outcome.
    """
    _ship_by_value()
    work_dir = (work_dir or new_work_dir(spark, "copies")).rstrip("/")
    pending = manifest.select("copy_key", "url", "fetch_url", "target")
    done_paths = []
    for attempt in range(1, policy.retries + 2):
        if attempt > 1:
            time.sleep(policy.wait_seconds)
        out = f"{work_dir}/attempt={attempt}"
        (pending.repartition(max(1, parallelism))
         .mapInPandas(_copy_batches(policy.attempt_timeout_seconds), COPY_RESULT_DDL)
         .withColumn("attempts", F.lit(attempt))
         .write.mode("overwrite").parquet(out))
        done_paths.append(out)
        result = spark.read.parquet(out)
        failed = result.where(~F.col("ok"))
        if attempt > policy.retries or failed.limit(1).count() == 0:
            break
        pending = failed.join(manifest.select("copy_key", "fetch_url"), "copy_key").select(
            "copy_key", "url", "fetch_url", "target")
    passes = spark.read.parquet(*done_paths)
    successes = passes.where(F.col("ok"))
    # What went wrong first says more than what the last retry met.
    first = spark.read.parquet(done_paths[0]).select("copy_key", F.col("error").alias("first_error"))
    failures = spark.read.parquet(done_paths[-1]).where(~F.col("ok")).join(first, "copy_key")
    return successes.unionByName(failures.withColumn("error", F.col("first_error")).drop("first_error"))


def land_files(spark: SparkSession, manifest: DataFrame, target_root: str,
               subfolder: str = DEFAULT_SUBFOLDER, policy: RetryPolicy = RetryPolicy(),
               parallelism: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Copy each (url, year, month[, fetch_url]) row into ``year=YYYY/month=MM/<subfolder>/``.

    ``parallelism`` caps how many files are copied at once; by default every
    task slot of the cluster may copy.  Returns url, year, month, status,
    files_written, bytes_written and error_message per manifest row.
    """
    if parallelism is None:
        parallelism = spark.sparkContext.defaultParallelism
    fetch = F.col("fetch_url") if "fetch_url" in manifest.columns else F.col("url")
    m = manifest.select(
        F.col("url").alias("copy_key"), "url", fetch.alias("fetch_url"), "year", "month",
        target_path(target_root, F.col("year"), F.col("month"), F.col("url"), subfolder).alias("target"))
    results = copy_with_retries(spark, m, policy, parallelism, work_dir)
    ok = F.col("ok")
    return (m.select("copy_key", "year", "month").join(results, "copy_key")
            .select("url", "year", "month",
                    F.when(ok, "SUCCESS").otherwise("FAILED").alias("status"),
                    F.when(ok, 1).otherwise(0).cast("bigint").alias("files_written"),
                    F.when(ok, F.col("bytes_written")).otherwise(0).cast("bigint").alias("bytes_written"),
                    F.when(ok, F.lit(None).cast("string")).otherwise(F.col("error")).alias("error_message")))


def audit_landed_files(spark: SparkSession, target_root: str, sources: DataFrame,
                       subfolder: str = DEFAULT_SUBFOLDER) -> DataFrame:
    """Compare every landed file with the source listing's size for it.

    The landed side is a metadata-only listing (path and length; file
    contents are never read), so the audit costs one listing of the raw
    layer.  Listed files are those the listing saw answer 200.  ``status`` is
    ``ok`` (sizes equal), ``size_mismatch``, ``missing`` (listed, not landed)
    or ``unexpected`` (landed, not listed).
    """
    root = target_root.rstrip("/")
    mid = f"/{subfolder}" if subfolder else ""
    folders = f"{root}/year=*/month=*{mid}" if landed_months(spark, root, subfolder) else []
    landed = (spark.read.format("binaryFile").schema(FILE_LISTING).option("pathGlobFilter", "*.parquet")
              .load(folders)
              .select(F.regexp_extract("path", r"/year=([^/]+)/", 1).alias("year"),
                      F.regexp_extract("path", r"/month=([^/]+)/", 1).alias("month"),
                      F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                      F.col("length").alias("landed_bytes")))
    listed = (sources.where(F.col("http_status") == 200)
              .select("year", "month",
                      F.regexp_extract("url", r"([^/?#]+)(?:[?#].*)?$", 1).alias("file_name"),
                      F.col("size_bytes").alias("expected_bytes")))
    both = listed.join(landed, ["year", "month", "file_name"], "full")
    status = (F.when(F.col("landed_bytes").isNull(), "missing")
              .when(F.col("expected_bytes").isNull(), "unexpected")
              .when(F.col("landed_bytes") == F.col("expected_bytes"), "ok")
              .otherwise("size_mismatch"))
    return both.select("year", "month", "file_name", "expected_bytes", "landed_bytes", status.alias("status"))
