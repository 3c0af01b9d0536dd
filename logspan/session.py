"""Session settings the jobs rely on: the shared checkpoint folder.

Jobs cut long lineages and stage intermediate tables in the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage
visible to every executor, so work survives the loss of an executor.  When
the setting is missing, the session's table warehouse
(``spark.sql.warehouse.dir``, shared storage on a cluster) hosts a
``_logspan_work`` folder instead; the library never picks a machine-local
temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_logspan_work")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any storage that Spark reads."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table that is known to be empty when a query is planned, so no task runs for it."""
    row = F.lit(None).cast(StructType.fromDDL(schema))
    return spark.range(1).where(F.lit(False)).select(row.alias("row")).select("row.*")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one job's tables."""
    return os.path.join(checkpoint_root(spark), "logspan", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder, read it back.

    Later stages read the saved copy, so a lost executor does not force the
    upstream work to run again, and the lineage is cut.  Unlike an eager RDD
    checkpoint of an uncached DataFrame, the input is computed only once
    (one job computes and writes), and the copy is columnar.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
