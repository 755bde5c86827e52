"""Sinks: Parquet, CSV and GeoJSON Feature lines, each committed atomically.

Every output name owns a folder. Each write goes to a new version folder
inside it; Spark's output committer marks a finished version with
``_SUCCESS``, and only then does a small ``_CURRENT`` pointer, replaced by an
atomic rename, make the version visible. A reader therefore sees either the
previous output or the new one, never a half-written or doubled one, and a
stopped job can tell which outputs it already committed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER = "_CURRENT"
# Keeps outer spaces, and null apart from empty text; null is written as \N.
CSV_TEXT = {
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _jvm_path(spark, path).getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder."""
    return [status.getPath().getName() for status in _fs(spark, path).listStatus(_jvm_path(spark, path))]


def read_pointer(spark: SparkSession, folder: str) -> str | None:
    """The one line of text that ``write_pointer`` last wrote for a folder, or None."""
    path = f"{folder}/{POINTER}"
    if not path_exists(spark, path):
        return None
    stream = _fs(spark, path).open(_jvm_path(spark, path))
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine() or ""
    finally:
        stream.close()


def write_pointer(spark: SparkSession, folder: str, text: str) -> None:
    """Replace ``folder/_CURRENT`` by one line of text, written to a temporary file and renamed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    tmp = f"{folder}/.{POINTER}.{uuid.uuid4().hex}"
    fs = _fs(spark, tmp)
    out = fs.create(_jvm_path(spark, tmp), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        _jvm_path(spark, folder).toUri(), conf
    )
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    context.rename(_jvm_path(spark, tmp), _jvm_path(spark, f"{folder}/{POINTER}"), options)


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the committed version of an output folder, or None."""
    version = read_pointer(spark, folder.rstrip("/"))
    path = f"{folder.rstrip('/')}/{version}"
    if not version or not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    return path


def is_committed(spark: SparkSession, folder: str) -> bool:
    return current_version(spark, folder) is not None


def geojson_lines(
    df: DataFrame, geometry: str = "geometry", properties: list[str] | None = None
) -> DataFrame:
    """One GeoJSON Feature per row as a single ``value`` text column.

    The stored geometry text is embedded as it is; the other columns (or the
    listed ones) become the Feature's properties, nulls written as null.
    """
    props = properties if properties is not None else [c for c in df.columns if c != geometry]
    prop_json = F.to_json(F.struct(*[F.col(c) for c in props]), {"ignoreNullFields": "false"})
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.coalesce(F.col(geometry), F.lit("null")),
        F.lit(',"properties":'),
        prop_json,
        F.lit("}"),
    )
    return df.select(feature.alias("value"))


def write_committed(
    df: DataFrame,
    folder: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    geometry: str = "geometry",
    version: str | None = None,
) -> str:
    """Write ``df`` as a new version of ``folder`` and make it current atomically.

    ``fmt`` is ``parquet``, ``csv`` (with a header) or ``geojson`` (one
    Feature per line). Returns the version path. Earlier versions are left in
    place and simply stop being current.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    version = version or f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    path = f"{folder}/{version}"
    if fmt == "geojson":
        geojson_lines(df, geometry).write.mode("error").text(path)
    else:
        writer = df.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if fmt == "parquet":
            writer.parquet(path)
        elif fmt == "csv":
            writer.options(header=True, **CSV_TEXT).csv(path)
        else:
            raise ValueError(f"unsupported format {fmt!r}")
    write_pointer(spark, folder, version)
    return path


def read_committed(
    spark: SparkSession, folder: str, fmt: str = "parquet", schema: T.StructType | None = None
) -> DataFrame:
    """Read the current version of an output folder written by ``write_committed``."""
    path = current_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no committed output in {folder}")
    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if fmt == "csv":
        if schema is None:
            raise ValueError("reading CSV needs a schema")
        return spark.read.schema(schema).options(header=True, multiLine=True, **CSV_TEXT).csv(path)
    if fmt == "geojson":
        return spark.read.text(path)
    raise ValueError(f"unsupported format {fmt!r}")


def feature_properties(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse GeoJSON Feature lines back into their properties and geometry text."""
    value: Column = F.col("value")
    # The geometry text sits verbatim between the Feature header and the
    # properties object, exactly as ``geojson_lines`` wrote it.
    geometry = F.regexp_extract(value, r'^\{"type":"Feature","geometry":(.*?),"properties":\{', 1)
    parsed = lines.select(
        F.from_json(F.get_json_object(value, "$.properties"), schema).alias("p"),
        F.when(geometry != "null", geometry).alias("geometry"),
    )
    return parsed.select("p.*", "geometry")
