"""Writers: Parquet tables and the space-separated exponent text format.

Daily weather files hold one line per day: date as ``yyyyMMdd``, temperature
and rain, each in C ``%.18e`` form (``2.013070100000000000e+07``), separated
by one space.  Java's formatter does not print the exact binary expansion the
way C does, so the numbers are formatted by a small Arrow-batched helper.
"""

import uuid
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ridedemand.shipping import ship_by_value

ship_by_value(__name__)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", partition_by=()) -> None:
    """Write ``df`` as a table; ``fmt`` is any Spark file format."""
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


@pandas_udf(T.StringType())
def _exp18(x: pd.Series) -> pd.Series:
    return x.map(lambda v: "nan" if v is None or pd.isna(v) else "%.18e" % v)


@pandas_udf(T.StringType())
def _exp18_line(rows: pd.Series) -> pd.Series:
    return rows.map(lambda row: " ".join("nan" if pd.isna(v) else "%.18e" % v for v in row))


def exponent_line(values: Column | str) -> Column:
    """An array of doubles as one text line in ``%.18e`` form, separated by spaces; null prints ``nan``."""
    return _exp18_line(F.col(values) if isinstance(values, str) else values)


def write_named_files(df: DataFrame, name: str, order_by, folder: str, suffix: str, fmt: str = "text", **options) -> list[str]:
    """Write one file ``<folder>/<name><suffix>`` for each value of column ``name``; returns the file names.

    Rows of a file are in the order of ``order_by``; these columns and
    ``name`` are not written.  A file is sorted and streamed by one task,
    which spills to disk instead of holding it.  All files are written to a
    staging folder inside ``folder`` first and moved when complete, so readers
    never see half a file; ``_SUCCESS`` follows the last one.  A file that is
    already there is never replaced: the call fails before it moves anything.
    Signs that file names can't hold are percent-encoded; rows with a null
    name are left out.  The driver holds the list of names.
    """
    spark = df.sparkSession
    order_by = list(order_by)
    names = [r[0] for r in df.filter(F.col(name).isNotNull()).select(name).distinct().orderBy(name).collect()]
    files = [quote(str(n), safe=" ") + suffix for n in names]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    taken = [f for f in files if fs.exists(path(folder, f))]
    if taken:
        raise FileExistsError(f"{folder} already has {taken[0]}")
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    numbers = spark.createDataFrame(list(zip(names, range(len(names)))), T.StructType([df.schema[name], T.StructField("_file", T.IntegerType())]))
    # The writer keeps the order of rows that are sorted by a number, not by a text, partition column.
    rows = df.join(F.broadcast(numbers), name).repartition("_file").sortWithinPartitions("_file", *order_by)
    rows.drop(name, *order_by).write.partitionBy("_file").options(**options).format(fmt).save(staging)
    for number, file in enumerate(files):
        parts = [p.getPath() for p in fs.listStatus(path(staging, f"_file={number}")) if p.getPath().getName().startswith("part-")]
        if len(parts) != 1 or not fs.rename(parts[0], path(folder, file)):
            raise OSError(f"{file} could not be moved to {folder}")
    fs.delete(path(staging), True)
    fs.create(path(folder, "_SUCCESS"), True).close()
    return files


def exponent_text(c: Column | str) -> Column:
    """A double printed as ``%.18e``; null prints ``nan``."""
    return _exp18((F.col(c) if isinstance(c, str) else c).cast("double"))


def format_exponent_lines(cols, sep: str = " ") -> Column:
    """One text line of ``cols`` in ``%.18e`` form joined by ``sep``."""
    return F.concat_ws(sep, *[exponent_text(c) for c in cols])
