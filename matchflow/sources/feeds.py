"""Reading raw feeds and Parquet tables.

Raw feeds are read with declared schemas so the scan prunes nested
columns and a drifted batch is reported instead of silently re-typed.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchflow.schemas import FEEDS
from matchflow.session import table_path


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root`` with its declared schema."""
    schema = FEEDS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_parquet_parts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read several Parquet folders of one table as one, aligning columns by name.

    Each part is read with its own schema (footer metadata only) and the
    parts are unioned by name: a column missing from a part is null
    there, integer widths widen and nested fields align at every level.
    Every row of every part appears once.
    """
    return union_drifted([spark.read.parquet(p) for p in paths])


def read_json_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read every ``*.jsonl`` file under ``folder`` (recursively) with a declared schema.

    Blank lines and empty files give no rows and a missing folder gives an
    empty table; a malformed line fails the job (``FAILFAST``) rather than
    becoming a row of nulls.  The declared schema avoids a sampling pass
    over the files and keeps types stable across batches.
    """
    if not _path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", "*.jsonl")
        .option("recursiveFileLookup", "true")
        .json(folder)
    )


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_row_counts(spark: SparkSession, root: str, names: Iterable[str]) -> DataFrame:
    """Row count per named table under ``root``, tolerating absent tables.

    One row per name: (table_name, exists, n) with n null when the table is
    absent.  Counts come from one aggregate per table, unioned.
    """
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("exists", T.BooleanType()),
            T.StructField("n", T.LongType()),
        ]
    )
    parts = []
    for name in names:
        path = table_path(root, name)
        if _path_exists(spark, path):
            parts.append(
                spark.read.parquet(path)
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("table_name"), F.lit(True).alias("exists"), F.col("n"))
            )
        else:
            parts.append(
                spark.createDataFrame([(name, False, None)], schema)
            )
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _widen(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return _merge_struct(a, b)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(_widen(a.elementType, b.elementType))
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    numeric = integral + (T.FloatType, T.DoubleType)
    if isinstance(a, integral) and isinstance(b, integral):
        return T.LongType()
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.DoubleType()
    return T.StringType()


def _merge_struct(a: T.StructType, b: T.StructType) -> T.StructType:
    fields = {f.name: f.dataType for f in a.fields}
    order = [f.name for f in a.fields]
    for f in b.fields:
        if f.name in fields:
            fields[f.name] = _widen(fields[f.name], f.dataType)
        else:
            fields[f.name] = f.dataType
            order.append(f.name)
    return T.StructType([T.StructField(n, fields[n]) for n in order])


def _conform(c, have: T.DataType, want: T.DataType):
    """Expression turning a column of type ``have`` into type ``want`` by field name."""
    if have == want:
        return c
    if isinstance(want, T.StructType) and isinstance(have, T.StructType):
        have_fields = {f.name: f.dataType for f in have.fields}
        parts = []
        for f in want.fields:
            if f.name in have_fields:
                parts.append(_conform(c[f.name], have_fields[f.name], f.dataType).alias(f.name))
            else:
                parts.append(F.lit(None).cast(f.dataType).alias(f.name))
        return F.when(c.isNotNull(), F.struct(*parts))
    if isinstance(want, T.ArrayType) and isinstance(have, T.ArrayType):
        return F.transform(c, lambda e: _conform(e, have.elementType, want.elementType))
    return c.cast(want)


def union_drifted(frames: list[DataFrame]) -> DataFrame:
    """Union frames whose (nested) fields differ, matching fields by name.

    The target schema is the union of all fields at every nesting level;
    a field missing from a frame is null there, integer types widen to
    bigint and string/number clashes become string.  Only schemas are
    inspected on the driver; the rows never leave the executors.
    """
    if not frames:
        raise ValueError("union_drifted needs at least one frame")
    target = frames[0].schema
    for f in frames[1:]:
        target = _merge_struct(target, f.schema)
    out = None
    for frame in frames:
        have = {f.name: f.dataType for f in frame.schema.fields}
        cols = []
        for field in target.fields:
            if field.name in have:
                cols.append(_conform(F.col(field.name), have[field.name], field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        conformed = frame.select(*cols)
        out = conformed if out is None else out.unionByName(conformed)
    return out


def list_parquet_tables(root: str) -> list[str]:
    """Names of the ``*.parquet`` tables in a local folder."""
    return sorted(n[: -len(".parquet")] for n in os.listdir(root) if n.endswith(".parquet"))
