"""Job state tracking in the lake, used to skip jobs whose inputs have not changed."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import Any

from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from seqlake.plans import layout
from seqlake.sources.lake import Lake, generate_unique_name

FINISHED = "finished"
SKIPPED = "skipped"
FAILED = "failed"
NOT_RUN = "not run"


def run_if_stale(
    lake: Lake, name: str, inputs: Any, job: Callable[[], object], force: bool = False
) -> str:
    """Run ``job`` unless its last run succeeded with the same ``inputs`` (any JSON value)."""
    if not force and _read_job_state(lake, name).get("inputs") == inputs:
        return SKIPPED
    start = time.perf_counter()
    lake.write_report(f"stages/{name}")
    job()
    elapsed = time.perf_counter() - start
    lake.write_report(
        f"stages/{name}", inputs=inputs, output=generate_unique_name(), seconds=elapsed
    )
    return FINISHED


def get_output_version(lake: Lake, name: str) -> str | None:
    """Return an ID that changes on every successful run, or ``None`` if the job is unfinished."""
    return _read_job_state(lake, name).get("output")


def fingerprint_landed_files(lake: Lake) -> list[int]:
    """Fingerprint landed files by count and total size, which suffices as they are immutable."""
    paths = [
        lake.folder(name).make().path
        for name in (layout.FASTA_FILES, layout.METADATA_FILES)
    ]
    files = lake.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return list(files.agg(count("*"), zeroifnull(F.sum("length"))).first())


def _read_job_state(lake: Lake, name: str) -> dict:
    """Read a job's latest state. Inputs and output version are present only once it finishes."""
    return lake.read_report(f"stages/{name}") or {}
