"""Executor-side file listing, range reads and writes using the session's Hadoop file systems.

Python workers cannot call Hadoop, and Spark has no source for byte ranges and no sink for raw
files. These three functions are therefore Java UDFs. They run in the executor JVMs, where all of
the session's connectors, credential providers and custom schemes are available. They are compiled
on first use with Spark's bundled Janino compiler, so no JDK is needed.
"""

import functools
import io
import zipfile
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrail.storage.folders import Location, get_hadoop_conf
from termtrail.storage.scratch import scratch_path

ENTRIES_TYPE = "array<struct<path: string, size: long, landed_at: timestamp>>"


def list_path_entries(
    spark: SparkSession, folder: Column, path: Column, recursive: bool
) -> Column:
    """List a file or a directory's contents as ``ENTRIES_TYPE``. Directories have no size."""
    return _call_java_udf(spark, "Expand", ENTRIES_TYPE, folder, path, F.lit(recursive))


def read_range(
    spark: SparkSession, file: Column, offset: Column, length: Column
) -> Column:
    """Read ``length`` bytes (under 2 GiB) at ``offset``. Reading past EOF fails the task."""
    return _call_java_udf(spark, "ReadRange", "binary", file, offset, length)


def write_pieces(chunks_df: DataFrame) -> None:
    """Write the sorted file chunks prepared by ``termtrail.sinks.files.write_files``."""
    chunks_df._jdf.foreachPartition(
        _load_java_function(chunks_df.sparkSession, "WritePieces")
    )


def _call_java_udf(
    spark: SparkSession, name: str, return_type: str, *args: Column
) -> Column:
    sql = spark._jvm.org.apache.spark.sql
    udf = sql.functions.udf(
        _load_java_function(spark, name), sql.types.DataType.fromDDL(return_type)
    )
    columns = spark._jvm.PythonUtils.toSeq([arg._jc for arg in args])
    # Mark as nondeterministic so the optimizer cannot repeat the call, e.g. in an inferred filter.
    return Column(udf.asNondeterministic().withName(name).apply(columns))


def _load_java_function(spark: SparkSession, name: str) -> JavaObject:
    function = (
        _get_class_loader(spark)
        .loadClass(f"termtrail.HadoopFiles${name}")
        .newInstance()
    )
    conf = spark._jvm.org.apache.spark.util.SerializableConfiguration(
        get_hadoop_conf(spark)
    )
    function.configure(spark._jsc.broadcast(conf))
    return function


@functools.lru_cache(maxsize=16)
def _get_class_loader(spark: SparkSession) -> JavaObject:
    """Compile the Java functions, ship the JAR to the executors, and return the class loader."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath("HadoopFiles.java").read_text())
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as archive:
        for name, bytecode in sorted(compiler.getBytecodes().items()):
            archive.writestr(
                zipfile.ZipInfo(f"{name.replace('.', '/')}.class"), bytes(bytecode)
            )
    jar_name = "termtrail-files.jar"
    if not any(row[0].endswith(jar_name) for row in spark.sql("LIST JARS").collect()):
        jar = Location(spark, scratch_path(spark, jar_name))
        jar.write_bytes(jar_buffer.getvalue())
        spark.sql(f'ADD JAR "{jar}"')
    return compiler.getClassLoader()
