"""Session-level helpers: input table paths, the shared output folder and table round trips."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.claimwise.output.dir"


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` inside ``data_dir`` (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (or the directory set on the
    SparkContext). A local session without one uses the SQL warehouse folder; a
    cluster session without one is an error, as its executors share no other
    folder. The session's settings are never changed.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/_claimwise_checkpoints"


def output_root(spark: SparkSession, job_name: str) -> str:
    """Root folder for the tables a job writes: ``spark.claimwise.output.dir`` or the shared folder."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or (shared_dir(spark).rstrip("/") + "/tables")
    return base.rstrip("/") + "/" + job_name


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (overwriting) and return the re-read table, which cuts lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


_written: list[str] = []


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and return the re-read table.

    Used where one table feeds many branches: each branch reads the saved files
    (with column pruning and filter pushdown) instead of re-planning and
    re-running the upstream plan, and a lost executor is recovered from the saved
    copy. The plan runs once; a folder is never reused, so concurrent jobs cannot
    collide. ``release_tables`` removes the copies when their results are no
    longer needed.
    """
    spark = df.sparkSession
    path = shared_dir(spark).rstrip("/") + "/materialized/" + uuid.uuid4().hex
    _written.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_tables(spark: SparkSession, paths: list[str] | None = None) -> None:
    """Remove tables that ``checkpointed`` wrote in this process: those at ``paths``, or all.

    DataFrames built on them can't be read afterwards, so call it once their
    results are written or collected.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for written in [x for x in _written if paths is None or x in paths]:
        path = hadoop(written)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _written.remove(written)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Within the block, the yielded function saves tables as ``checkpointed`` does; they go when it ends.

    For jobs of several steps over a large corpus: while the block runs, Spark
    also drops the shuffle files of each step that has been written, so disk use
    is that of the largest step and not of their sum.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    own: list[str] = []

    def save(df: DataFrame) -> DataFrame:
        saved = checkpointed(df)
        own.append(_written[-1])
        return saved

    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield save
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
        release_tables(spark, own)


class LazyTables(Mapping):
    """Name -> DataFrame mapping that plans each table on first use (and checkpoints it if asked)."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]], materialize: bool = True):
        self._builders = builders
        self._materialize = materialize
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            df = self._builders[name]()
            self._built[name] = checkpointed(df) if self._materialize else df
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)
