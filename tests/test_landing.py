"""Landing copies: byte for byte, retried, and never leaving a partial or second file."""

from __future__ import annotations

import os
import random

from fareway.sources.landing import RetryPolicy, land_files

FAST = RetryPolicy(retries=3, wait_seconds=0.2, attempt_timeout_seconds=60)


def _source(tmp, name: str, size: int) -> str:
    path = os.path.join(tmp, "source", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(random.Random(size).randbytes(size))
    return path


def _manifest(spark, rows):
    return spark.createDataFrame(rows, "url string, year string, month string, fetch_url string")


def _visible(root: str) -> list[str]:
    out = []
    for folder, _, files in os.walk(root):
        out += [os.path.relpath(os.path.join(folder, f), root) for f in files if not f.startswith(".")]
    return sorted(out)


def test_copies_bytes_and_reports_failures(spark, scratch):
    a = _source(scratch, "tripdata_2024-01.parquet", 3_000_001)
    b = _source(scratch, "tripdata_2024-02.parquet", 17)
    manifest = _manifest(spark, [
        ("https://example.invalid/t/tripdata_2024-01.parquet", "2024", "01", f"file://{a}"),
        ("https://example.invalid/t/tripdata_2024-02.parquet?v=1", "2024", "02", f"file://{b}"),
        ("https://example.invalid/t/tripdata_2024-03.parquet", "2024", "03", f"file://{scratch}/none"),
    ])
    target = os.path.join(scratch, "bronze")
    got = {r.month: r for r in land_files(spark, manifest, target, policy=FAST,
                                          work_dir=os.path.join(scratch, "work")).collect()}
    assert (got["01"].status, got["01"].files_written, got["01"].bytes_written) == ("SUCCESS", 1, 3_000_001)
    assert got["02"].bytes_written == 17 and got["02"].error_message is None
    assert (got["03"].status, got["03"].files_written, got["03"].bytes_written) == ("FAILED", 0, 0)
    assert got["03"].error_message
    copied = os.path.join(target, "year=2024", "month=01", "trip-data", "tripdata_2024-01.parquet")
    assert open(copied, "rb").read() == open(a, "rb").read()
    assert _visible(target) == [
        "year=2024/month=01/trip-data/tripdata_2024-01.parquet",
        "year=2024/month=02/trip-data/tripdata_2024-02.parquet",
    ]
    passes = spark.read.parquet(os.path.join(scratch, "work", "attempt=*")).collect()
    assert max(r.attempts for r in passes if r.url.endswith("03.parquet")) == 4
    assert max(r.attempts for r in passes if r.url.endswith("01.parquet")) == 1


def test_repeated_copy_leaves_one_file(spark, scratch):
    a = _source(scratch, "tripdata_2024-05.parquet", 1000)
    manifest = _manifest(spark, [("https://x.invalid/tripdata_2024-05.parquet", "2024", "05", f"file://{a}")] * 3)
    target = os.path.join(scratch, "bronze")
    for _ in range(2):
        rows = land_files(spark, manifest.distinct(), target, policy=FAST,
                          work_dir=os.path.join(scratch, f"w{_}")).collect()
        assert [r.status for r in rows] == ["SUCCESS"]
    assert _visible(target) == ["year=2024/month=05/trip-data/tripdata_2024-05.parquet"]
    assert [f for _, _, fs in os.walk(target) for f in fs if f.endswith(".tmp")] == []


def test_audit_finds_missing_short_and_unexpected_files(spark, scratch):
    a = _source(scratch, "tripdata_2024-01.parquet", 500)
    b = _source(scratch, "tripdata_2024-02.parquet", 700)
    target = os.path.join(scratch, "bronze")
    manifest = _manifest(spark, [("https://x.invalid/tripdata_2024-01.parquet", "2024", "01", f"file://{a}"),
                                 ("https://x.invalid/tripdata_2024-02.parquet", "2024", "02", f"file://{b}")])
    land_files(spark, manifest, target, policy=FAST, work_dir=os.path.join(scratch, "w")).collect()
    stray = os.path.join(target, "year=2024", "month=05", "trip-data", "extra.parquet")
    os.makedirs(os.path.dirname(stray))
    with open(stray, "wb") as f:
        f.write(b"x" * 10)
    listing = spark.createDataFrame(
        [("https://x.invalid/tripdata_2024-01.parquet", "2024", "01", 200, 500, None),
         ("https://x.invalid/tripdata_2024-02.parquet?v=2", "2024", "02", 200, 999, None),
         ("https://x.invalid/tripdata_2024-03.parquet", "2024", "03", 200, 42, None),
         ("https://x.invalid/tripdata_2024-04.parquet", "2024", "04", 404, None, None)],
        "url string, year string, month string, http_status int, size_bytes bigint, last_modified timestamp_ntz")
    from fareway.sources.landing import audit_landed_files

    got = {(r.month, r.file_name): r.status for r in audit_landed_files(spark, target, listing).collect()}
    assert got == {("01", "tripdata_2024-01.parquet"): "ok", ("02", "tripdata_2024-02.parquet"): "size_mismatch",
                   ("03", "tripdata_2024-03.parquet"): "missing", ("05", "extra.parquet"): "unexpected"}
