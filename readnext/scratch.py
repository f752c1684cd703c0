"""Intermediate results, checkpointed to shared storage so that they survive executor loss."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar
from dataclasses import is_dataclass
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from readnext.session import is_local

Result = TypeVar("Result")

LARGE_SHUFFLE_BYTES = 1 << 30
# Each pass rescans the input, so cap the number of passes regardless of input size.
MAX_TURNS = 8

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_settings_lock = threading.Lock()
_large_shuffle_lock = threading.Lock()
_large_job_lock = threading.Lock()
_cache_lock = threading.Lock()
_cache_holders: dict[object, tuple[DataFrame, ...]] = {}


class _DriverContextVar:
    """A picklable context variable whose value is driver-only and is not serialized into task closures."""

    def __init__(self, name: str) -> None:
        self._variable = ContextVar(name, default=None)
        self.get, self.set, self.reset = (
            self._variable.get,
            self._variable.set,
            self._variable.reset,
        )

    def __reduce__(self) -> tuple:
        return _DriverContextVar, (self._variable.name,)


_workspace = _DriverContextVar("workspace")


class Workspace:
    """A context manager that tracks checkpoints created by ``materialize`` in its block, including in concurrent jobs.

    Spark otherwise keeps a checkpoint until it is garbage collected on the driver, or for the application's lifetime.
    Checkpoints that remain on exit are also registered with the enclosing workspace.
    """

    def __init__(self) -> None:
        self.made: dict[str, SparkSession] = {}

    def __enter__(self) -> Workspace:
        self._entry = _workspace.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _workspace.reset(self._entry)
        if parent := _workspace.get():
            parent.made.update(self.made)

    def keep_only(self, *results: object) -> None:
        """Delete the workspace's checkpoints, except those referenced by a DataFrame in ``results``."""
        referenced_paths = set(_iter_checkpoint_paths(results)) if self.made else set()
        for folder in self.made.keys() - referenced_paths:
            spark = self.made.pop(folder)
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def keeps_only_result(compute: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate ``compute`` to delete, on return, any checkpoints it created that its result does not reference."""

    @wraps(compute)
    def wrapper(*args: object, **kwargs: object) -> Result:
        with Workspace() as workspace:
            workspace.keep_only(result := compute(*args, **kwargs))
        return result

    return wrapper


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="readnext-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return a job's output folder: ``chosen`` if given, otherwise a unique path under the shared folder."""
    return chosen or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute ``frame`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if workspace := _workspace.get():
        workspace.made.update(
            dict.fromkeys(_iter_checkpoint_paths(checkpointed_df), frame.sparkSession)
        )
    return checkpointed_df


def settle(frame: DataFrame, shuffle_bytes: int = 0) -> DataFrame:
    """Checkpoint ``frame`` and let Spark clean up its shuffle files immediately, since they are not read again.

    Calls with a large ``shuffle_bytes`` estimate run one at a time to limit peak disk usage across concurrent jobs.
    """
    conf = frame.sparkSession.conf
    # A DataFrame captures this setting at creation, so the session value can be restored right away.
    with _settings_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        cleanup_enabled_df = frame.select("*")
        conf.set(_SHUFFLE_CLEANUP, previous_value)
    with _large_shuffle_lock if shuffle_bytes >= LARGE_SHUFFLE_BYTES else nullcontext():
        return materialize(cleanup_enabled_df)


@contextmanager
def temporary(frame: DataFrame, shuffle_bytes: int = 0) -> Iterator[DataFrame]:
    """Yield a checkpoint from ``settle`` and delete it on exit. Derived results must be checkpointed in the block."""
    with Workspace() as workspace:
        checkpointed_df = settle(frame, shuffle_bytes)
    try:
        yield checkpointed_df
    finally:
        workspace.keep_only()


def lock_if_large(checkpoint_bytes: int) -> AbstractContextManager:
    """Return a lock for blocks that hold large checkpoints, or a no-op context for small ones. Not reentrant."""
    return _large_job_lock if checkpoint_bytes >= LARGE_SHUFFLE_BYTES else nullcontext()


def count_shuffle_passes(shuffle_bytes: int) -> int:
    """Return how many passes to split a shuffle into, so that only one pass's shuffle files are on disk at a time."""
    return min(MAX_TURNS, max(1, math.ceil(shuffle_bytes / LARGE_SHUFFLE_BYTES)))


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist ``frames`` until the last ``with`` block that requested them, in any thread, exits.

    Spark caches by query plan, so DataFrames with equivalent plans share a cache entry.
    """
    holder = object()
    with _cache_lock:
        for frame in frames:
            if not _has_cache_holder(frame):
                frame.persist()
        _cache_holders[holder] = frames
    try:
        yield
    finally:
        with _cache_lock:
            for frame in _cache_holders.pop(holder):
                if not _has_cache_holder(frame):
                    frame.unpersist()


def _has_cache_holder(frame: DataFrame) -> bool:
    return any(
        frame.sameSemantics(other)
        for cached_frames in _cache_holders.values()
        for other in cached_frames
    )


def _iter_checkpoint_paths(result: object) -> Iterator[str]:
    """Yield the checkpoint paths that a DataFrame references, recursing into sequences, mappings and dataclasses."""
    if isinstance(result, DataFrame):
        leaves = result._jdf.queryExecution().analyzed().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if (
                leaf.nodeName() == "LogicalRDD"
                and (folder := leaf.rdd().getCheckpointFile()).isDefined()
            ):
                yield folder.get()
    elif isinstance(result, (tuple, list)):
        for element in result:
            yield from _iter_checkpoint_paths(element)
    elif isinstance(result, Mapping):
        yield from _iter_checkpoint_paths(list(result.values()))
    elif is_dataclass(result):
        yield from _iter_checkpoint_paths(vars(result))
