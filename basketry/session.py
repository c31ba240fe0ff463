"""Session helpers: where shared working folders live and how tables are read.

Every folder the library writes to by itself (level tables of a mining run,
staged pair lines, report files) lies under the checkpoint folder that the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    It is read from the session, never invented: a folder that only one machine
    sees would break on a cluster.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor shares (for example an HDFS or object-store path)"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to one run of ``name``."""
    return f"{shared_dir(spark)}/basketry/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written to ``path`` once and read back.

    A join against a written table can be split at a hot key, which Spark does not
    do where the other side is an aggregate.
    """
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def path_missing(error: AnalysisException) -> bool:
    """True when a read failed because its path does not exist, and for no other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return False
