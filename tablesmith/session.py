"""Session helpers: the shared checkpoint folder and the output folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "tablesmith.output.dir"
#: Rows of a few short columns that every executor can hold, some tens of megabytes.
BROADCAST_ROWS = 200_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, registering spark.checkpoint.dir if needed.

    Cluster jobs must name a shared folder in ``spark.checkpoint.dir``. Only a
    ``local`` master, whose executors share the driver's disk, gets a fresh folder of
    its own when none is named.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf and sc.master.startswith("local"):
        conf = tempfile.mkdtemp(prefix="tablesmith-checkpoint-")
    if not conf:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: ordered operators pin their "
            "row numbering there so a lost executor cannot change it"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_dir(spark: SparkSession) -> str:
    """Folder that job functions write their results under.

    Taken from ``tablesmith.output.dir``; otherwise a subfolder of the checkpoint folder.
    """
    out = spark.conf.get(OUTPUT_DIR_KEY, None)
    if out:
        return out.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tablesmith-output"


@contextmanager
def planned_with(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Build plans with a session setting. Other threads that build plans meanwhile see it too."""
    usual = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def exact_names(spark: SparkSession) -> AbstractContextManager[None]:
    """Tell columns apart by their exact names while a plan is built, so that ``Bar`` and ``BAR`` can stand side by side."""
    return planned_with(spark, "spark.sql.caseSensitive", "true")


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Write a result aside, as ``write`` does to the folder it is given, and put it at ``path`` once it is complete.

    A stopped run leaves the former result in place. A former result that is replaced moves to ``_replaced``
    beside ``path``, which Spark's readers skip, as results are never deleted here.
    """
    context = spark.sparkContext
    new_path = context._jvm.org.apache.hadoop.fs.Path
    target = new_path(path)
    files = target.getFileSystem(context._jsc.hadoopConfiguration())
    run = uuid4().hex
    staged = new_path(target.getParent(), f"_staged-{run}")
    write(staged.toString())
    if files.exists(target):
        former = new_path(target.getParent(), f"_replaced/{target.getName()}-{run}")
        files.mkdirs(former.getParent())
        if not files.rename(target, former):
            raise OSError(f"cannot move the former result {path} aside")
    if not files.rename(staged, target):
        raise OSError(f"cannot move the finished result to {path}")


def pin(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back from there.

    Later steps start from the written files, so their plans stay short and a lost
    executor costs a re-read of those files instead of a rerun of everything before.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_side(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Send ``df``, the narrow side of a join with ``rows`` rows, whole to every executor unless it has over ``limit``.

    The wide side then stays where it was read. Beyond that size Spark shuffles both sides.
    """
    return F.broadcast(df) if rows <= limit else df
