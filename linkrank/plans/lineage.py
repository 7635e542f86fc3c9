"""Truncate lineage by writing to the cluster's shared folder, so that results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import scoped_settings
from linkrank.sources.folders import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_cleanup: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            folder = tempfile.mkdtemp(prefix="linkrank-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving partitioning and sort order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a new scratch table and read it back.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate size statistics.
    Iterative self-joins need these, as their size estimates would otherwise square on every iteration.
    The table is deleted when the enclosing :func:`scratch_scope` exits, or else when the application ends.
    """
    return _write_scratch(rows)[0]


class LoopStateStore:
    """Materializes successive states of a loop, keeping only the latest on disk.

    If ``buckets`` is given as ``(count, column)``, the table is bucketed accordingly, so that joins and
    aggregations on that column do not shuffle it.
    """

    def __init__(self, buckets: tuple[int, str] | None = None):
        self._buckets = buckets
        self._remove_last = lambda: None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like :func:`store` and delete the previous table, which must not be read again."""
        stored_df, delete_table = _write_scratch(rows, self._buckets)
        self._remove_last()
        self._remove_last = delete_table
        return stored_df


def _write_scratch(
    rows: DataFrame, buckets: tuple[int, str] | None = None
) -> tuple[DataFrame, Callable[[], object]]:
    """Write a new scratch table and return it with a callback that deletes it early."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    # Shuffle files are never reused once the table is written, so delete them without waiting for garbage collection.
    with scoped_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        # Page ids rarely repeat within a file, so dictionary encoding only adds overhead.
        writer = rows.write.option("parquet.enable.dictionary", "false").mode(
            "errorifexists"
        )
        if buckets is None:
            writer.parquet(path)
            stored_df = spark.read.schema(rows.schema).parquet(path)
        else:
            # Bucketing requires a catalog table. The table is external, so dropping it keeps the files.
            table_name = f"linkrank_scratch_{uuid.uuid4().hex}"
            writer.bucketBy(*buckets).saveAsTable(
                table_name, "parquet", path=path, compression="zstd"
            )
            stored_df = spark.table(table_name)
            spark.sql(f"DROP TABLE {table_name}")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    delete_table = partial(file_system.delete, hadoop_path, True)
    if (cleanup := _scratch_cleanup.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        cleanup.callback(delete_table)
    return stored_df, delete_table


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`store` created within this context.

    This stops them from accumulating in a long-running application. Results must be written out before exiting.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_scratch_cleanup.reset, _scratch_cleanup.set(cleanup))
        yield
