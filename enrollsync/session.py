"""The Spark session, its shared scratch folder and concurrent actions."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from enrollsync.files import Location

# Makes adaptive execution split the hot partitions of a join even where that costs one more shuffle.
FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A run has a few hundred generated classes, and each run of a standing sync uses the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# The library knows a write is complete when it returns or is journaled, so it needs no _SUCCESS files.
# Most of what it writes is JSON text, which Zstandard packs into about half the bytes that Snappy needs.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "compression": "zstd",
}

_scoped_scratch: ContextVar[list[Location]] = ContextVar("scoped_scratch")


def build_session(
    name: str = "enrollsync", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """A session with the settings the jobs work best with. Any other session gives the same results."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def enable_skew_handling(spark: SparkSession) -> None:
    """Turn on the splitting of skewed joins, unless the session's owner has decided otherwise."""
    if spark.conf.get(FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_CONF, "true")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the folder that all executors share, which ``spark.checkpoint.dir`` names.

    Where nothing names one, it is Hadoop's temporary folder on the session's default file system.
    """
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not shared:
        shared = Location.temporary_root(spark).uri()
        if shared.startswith("file:") and context.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
    return f"{shared.rstrip('/')}/enrollsync/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into the shared scratch folder and read them back.

    This cuts the lineage in a way that survives lost executors, and tells the optimizer the true size
    of the rows. The files are removed at the end of the :func:`scratch_scope`, or else of the application.
    """
    spark = rows.sparkSession
    folder = Location(spark, new_scratch_path(spark, label))
    rows.write.options(**WRITE_OPTIONS).parquet(folder.path)
    folder.discard_on_exit()
    _scoped_scratch.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove what :func:`materialize` writes within the block at its end, so a standing job does not pile it up."""
    made: list[Location] = []
    token = _scoped_scratch.set(made)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in made:
            folder.discard()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions side by side and return their results in order.

    All actions have ended by the time this returns or raises.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def built_once(build: Callable[[Any], Any]) -> property:
    """A cached property that concurrent actions can share: one builds the value while the others wait."""
    name = build.__name__

    @wraps(build)
    def get(owner: Any) -> Any:
        kept = vars(owner)
        with kept.setdefault(f"_{name}_lock", threading.Lock()):
            if name not in kept:
                kept[name] = build(owner)
        return kept[name]

    return property(get)
