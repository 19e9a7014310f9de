"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelftick.storage.folders import HadoopPath

# How an operator handles a DataFrame that it reuses: `materialize` or `recompute`.
PersistStrategy = Callable[[DataFrame], DataFrame]

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = Lock()
_steps_folder: ContextVar[HadoopPath | None] = ContextVar("steps_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    root = get_scratch_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    with _run_folders_lock:
        if run_key not in _run_folders:
            run_dir = HadoopPath(spark, root) / f"shelftick-{uuid4().hex}"
            run_dir.create_until_exit()
            _run_folders[run_key] = str(run_dir)
    return f"{_run_folders[run_key]}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    This truncates the lineage and lets Spark choose join strategies from actual file sizes.
    """
    steps_dir = _steps_folder.get()
    path = (
        str(steps_dir / uuid4().hex)
        if steps_dir
        else new_scratch_path(rows.sparkSession, "step")
    )
    return _write_and_read_back(rows, path)


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate files."""

    @wraps(operator)
    def wrapper(rows: DataFrame, /, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        with HadoopPath(
            spark, new_scratch_path(spark, "steps")
        ).created_for_block() as steps_dir:
            context = copy_context()
            context.run(_steps_folder.set, steps_dir)
            return materialize(context.run(operator, rows, *args, **kwargs))

    return wrapper


def recompute(rows: DataFrame) -> DataFrame:
    """Return `rows` without persisting, so the result reflects input changes, as views require."""
    return rows


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for actions inside the `with` block, then delete the staging files."""
    spark = rows.sparkSession
    with HadoopPath(
        spark, new_scratch_path(spark, "stage")
    ).created_for_block() as staging_dir:
        yield _write_and_read_back(rows, str(staging_dir / "rows"))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
