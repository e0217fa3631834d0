"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideline.workspace import new_path

#: Most buckets that a table is written in; Spark's own default limit.
MOST_BUCKETS = 100_000
#: A row's number has its task's number above this bit, and its place in the task below.
TASK_BIT = 33


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did
    it, and Spark knows the table's true size when it picks a join.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class NumberedRows:
    """Wide rows that are kept or dropped by what is found out about them, without being shuffled.

    ``df`` is best a table as it was read: its partitions are counted first. The rows
    are written with their number, in buckets by the task that wrote them.
    What is decided about them, one flag for each row, is gathered for each of these
    tasks and meets the rows where they lie: only the flags move, at any size.
    """

    def __init__(self, df: DataFrame, name: str) -> None:
        spark = df.sparkSession
        self.names = df.columns
        numbered = df.withColumn("__row", F.monotonically_increasing_id())
        numbered = numbered.withColumn("__task", F.shiftright("__row", TASK_BIT).cast("int"))
        table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
        self.buckets = max(1, min(df.rdd.getNumPartitions(), MOST_BUCKETS))
        numbered.write.format("parquet").bucketBy(self.buckets, "__task").option("path", new_path(spark, name)).saveAsTable(table)
        self.rows = spark.table(table)
        spark.sql(f"DROP TABLE {table}")  # only its name: the files are read by their path

    def keep(self, flags: DataFrame) -> DataFrame:
        """The rows that ``flags`` (__row, keep) names with keep true; it has each row once."""
        place = F.col("__row").bitwiseAND(F.lit((1 << TASK_BIT) - 1))
        flags = flags.select(F.shiftright("__row", TASK_BIT).cast("int").alias("__of"), F.struct(place.alias("place"), "keep").alias("flag"))
        # as many partitions as buckets, or Spark would move the rows to match the flags
        of_task = flags.repartition(self.buckets, "__of").groupBy("__of").agg(F.transform(F.array_sort(F.collect_list("flag")), lambda flag: flag["keep"]).alias("__keep"))
        kept = (F.col("__task") == F.col("__of")) & F.get("__keep", place.cast("int"))
        # hashed, as a merge would sort the wide rows
        return self.rows.join(of_task.hint("shuffle_hash"), kept, "left_semi").select(*self.names)
