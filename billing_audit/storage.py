"""Where jobs write, and tables whose parts are written whole or not at all.

Jobs write under the session's shared checkpoint folder
(``spark.checkpoint.dir``, else the table warehouse), never under a
machine-local temporary folder, so any executor can read what another wrote
and a lost executor loses nothing.

Lasting tables live in databases of the session's catalog, so other sessions
find them by name.  A table is partitioned by ``part``: a run, an export file, a
batch or, where its content is replaced as a whole, a single part.  Spark swaps
the partitions that a write brings rows for when all of them are complete.  A
write that stops half-way therefore leaves the old rows, and starting it again
replaces its own part instead of adding to it; the catalog's list of partitions is
the record of what is done.  Each table has one writer at a time.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The part of a table that is replaced as a whole.
WHOLE = "all"


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and intermediate results.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set,
    else a folder under the session's table warehouse
    (``spark.sql.warehouse.dir``), which a cluster keeps on shared storage.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local") and not context.getConf().contains("spark.sql.warehouse.dir"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir") + "/_billing_audit_work"
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the work root for one table or run."""
    return f"{work_root(spark)}/billing_audit/{label}-{uuid.uuid4().hex[:12]}"


def open_database(spark: SparkSession, name: str) -> str:
    """The catalog database ``name``, created under the work root if need be."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{work_root(spark)}/billing_audit/{name}.db'")
    return name


def new_database(spark: SparkSession, label: str) -> str:
    """A fresh database with a unique name."""
    return open_database(spark, f"{label}_{uuid.uuid4().hex[:12]}")


class PartTable:
    """A catalog table ``<database>.<table>`` whose rows come in parts.

    ``schema`` creates the table if it does not exist.  With ``key`` its files are bucketed by that column, so that
    joins by the key read the stored rows where they lie.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType | None = None, key: str | None = None, buckets: int = 32
    ):
        self.spark, self.name = spark, name
        if schema is not None and not spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != "part")
            bucketed = f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS" if key else ""
            spark.sql(
                f"CREATE TABLE {name} ({columns}, part string) USING parquet"
                f" OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY (part) {bucketed}"
            )

    def parts(self) -> set[str]:
        """The names of all complete parts."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {unquote(r["partition"].removeprefix("part=")) for r in rows}

    def with_parts(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)  # another session, such as a stream's, may have written
        return self.spark.table(self.name)

    def read(self, but: str | None = None) -> DataFrame:
        """All rows, or those of every part ``but`` one."""
        rows = self.with_parts()
        return (rows if but is None else rows.where(F.col("part") != but)).drop("part")

    def write_parts(self, rows: DataFrame) -> None:
        """Replace each part that ``rows`` name in their column ``part``; other parts stay."""
        rows.select(*self.with_parts().columns).write.mode("overwrite").insertInto(self.name)

    def write(self, part: str, rows: DataFrame) -> int:
        """Make ``rows`` the whole content of one part, also when there are none; returns their number."""
        counted = Observation()
        self.write_parts(rows.observe(counted, F.count(F.lit(1)).alias("rows")).withColumn("part", F.lit(part)))
        name = part.replace("'", "\\'")
        if not counted.get["rows"]:  # Spark replaces no partition without rows for it
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (part = '{name}')")
            self.spark.sql(f"ALTER TABLE {self.name} ADD PARTITION (part = '{name}')")
        return counted.get["rows"]
