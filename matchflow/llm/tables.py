"""Small helpers the corpus operators share: reading columns and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.plans.lake import fresh_folder


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only id and text of each row, under the names ``doc_id`` and ``text``."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))


def written(df: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` as a table in the session's shared folder and read it back.

    What follows starts from files that every executor can read, so a lost
    executor costs a re-read.  Each call uses a new folder.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_base(totals: DataFrame, order: str, value: str, by: list[str] | None = None) -> DataFrame:
    """Sum of ``value`` over the earlier rows of a table that has one row per partition or bucket."""
    from pyspark.sql import Window

    window = Window.partitionBy(*[F.col(c) for c in by or []]).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("base", F.coalesce(F.sum(value).over(window), F.lit(0)).cast("long")).drop(value)
