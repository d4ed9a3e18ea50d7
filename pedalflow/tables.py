"""Reading the input tables and materialising intermediate results."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that the driver and all executors see.

    It comes from the cluster's ``spark.checkpoint.dir``. When that is unset the
    session warehouse is used, unless it is a machine's own disk on a cluster.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not sc.master.startswith("local") and (warehouse.startswith("file:") or ":" not in warehouse):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder.

    Used where later steps need the exact same rows on every re-evaluation
    (id numbering, check-then-write).
    """
    _shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class Stored:
    """An intermediate table on shared storage, which its job deletes when it has the next one."""

    rows: DataFrame
    path: str

    def delete(self) -> None:
        spark = self.rows.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame) -> Stored:
    """Write ``df`` to a fresh folder beside the session's checkpoints and read it back."""
    path = f"{_shared_folder(df.sparkSession)}/table_{uuid.uuid4().hex}"
    df.write.parquet(path)
    return Stored(df.sparkSession.read.schema(df.schema).parquet(path), path)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the session's warehouse for one job's output."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/pedalflow_{purpose}_{uuid.uuid4().hex}"
