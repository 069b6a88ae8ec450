"""Utilities for Parquet tables and scratch directories on the cluster's shared file system."""

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from duesight.sources.schemas import Schema

T = TypeVar("T")

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists on any file system Spark can read."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    file_system, hadoop_path = _hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def require_distinct_folders(spark: SparkSession, *folders: str) -> None:
    """Raise ``ValueError`` if two folders resolve to the same path, since a job would overwrite its own input."""
    fs_paths = (_hadoop_path(spark, folder) for folder in folders)
    if len(
        {file_system.makeQualified(path).toString() for file_system, path in fs_paths}
    ) < len(folders):
        raise ValueError(
            f"Each layer needs a folder of its own, but these overlap: {', '.join(folders)}"
        )


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured on a cluster with ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duesight-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark).rstrip('/')}/duesight-{label}-{uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Create or overwrite a Parquet table and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish(rows: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Create or overwrite ``folder/name.parquet``, using a new scratch directory if no folder is given."""
    return write_table(
        rows, f"{folder or new_scratch_path(rows.sparkSession, name)}/{name}.parquet"
    )


def publish_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Create or overwrite independent tables in ``folder`` concurrently."""
    return run_concurrently(
        spark, {name: partial(publish, df, folder, name) for name, df in tables.items()}
    )


def read_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read published tables from ``folder``, keyed by name."""
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in names}


def register_layer(spark: SparkSession, folder: str, namespace: str) -> None:
    """Register each published table in ``folder`` in the catalog as ``namespace.name``. No data is copied."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    for path in glob(spark, f"{folder}/*.parquet"):
        table = f"`{namespace}`.`{path.rsplit('/', 1)[1].removesuffix('.parquet')}`"
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path, "parquet")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage. The result survives executor loss.

    The data is written to a new scratch directory in shared storage, which is deleted when the enclosing
    :func:`scratch_scope` exits or, if there is none, when the application exits.
    """
    scratch_dir = new_scratch_path(rows.sparkSession, "scratch")
    file_system, hadoop_path = _hadoop_path(rows.sparkSession, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (scratch_dirs := _scratch_folders.get()) is not None:
        scratch_dirs.append(scratch_dir)
    return write_table(rows, scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up directories :func:`materialize` creates in the block, so long-running jobs do not accumulate them."""
    scratch_dirs: list[str] = []
    token = _scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for scratch_dir in scratch_dirs:
            file_system, hadoop_path = _hadoop_path(spark, scratch_dir)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection.

    A job with several large steps then only needs enough local disk for the largest one.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def materialize_all(*dfs: DataFrame) -> tuple[DataFrame, ...]:
    """Materialize independent DataFrames concurrently."""
    actions = {str(index): partial(materialize, df) for index, df in enumerate(dfs)}
    return tuple(run_concurrently(dfs[0].sparkSession, actions).values())


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with ``schema``, which the optimizer prunes from any plan that reads it."""
    return (
        spark.range(0)
        .selectExpr(
            *(
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in schema.items()
            )
        )
        .limit(0)
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
