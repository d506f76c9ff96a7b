"""File sources and sinks: CSV and Parquet readers and writers, run folders, batch appends."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def table_path(source_dir: str, name: str) -> str:
    """Location of one named Parquet table inside a folder of tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Reads one named Parquet table, with an explicit schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(source_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scans a Parquet file or folder."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_parquet_multi(spark: SparkSession, paths: str | Sequence[str], merge_schema: bool = False,
                       schema: StructType | None = None) -> DataFrame:
    """Scans one path or a list of paths as one table (one scan, files planned together)."""
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


# Text survives a round trip with these: white space stays, null is an empty field and
# empty text a quoted one. The parser hands unquoted empty fields over as ``nullValue``, so
# that is a character which never occurs in text.
_CSV_TEXT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_CSV_READ = {**_CSV_TEXT, "enforceSchema": "true", "nullValue": "\u0000", "emptyValue": ""}
_CSV_WRITE = {**_CSV_TEXT, "nullValue": "", "emptyValue": '""'}


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True,
             buffer_chars: int | None = None) -> DataFrame:
    """Reads headered CSV with a fixed schema, text exactly as written.

    Values may contain line breaks. Where none does, ``multi_line=False`` lets several
    tasks read one file. ``buffer_chars`` is how much text the parser takes in at once; a small
    number makes many small files cheaper to read and changes no value, however long.
    """
    reader = spark.read.schema(schema).options(**_CSV_READ, multiLine=str(multi_line).lower())
    return (reader.option("inputBufferSize", buffer_chars) if buffer_chars else reader).csv(path)


def read_csv_strings(spark: SparkSession, path: str, header_names: Sequence[str] | None = None,
                     multi_line: bool = True) -> DataFrame:
    """Reads headered CSV with every column as text, values exactly as delivered.

    Column names come from the header (``header_names`` can be given to skip reading
    it). No inference; surrounding spaces are kept; an empty field is null, a quoted
    empty one is empty text. ``multi_line`` as in :func:`read_csv`.
    """
    if header_names is None:
        first = spark.read.option("header", "false").csv(path).limit(1).collect()
        header_names = [str(v) for v in first[0]] if first else []
    return read_csv(spark, path, StructType([StructField(n, StringType()) for n in header_names]), multi_line)


def read_csv_typed(spark: SparkSession, path: str, overrides: Mapping[str, str] | None = None,
                   sampling_ratio: float = 1.0, multi_line: bool = True) -> DataFrame:
    """Reads headered CSV with inferred types, then forces some columns to given types.

    Inference runs once on the files (or a sample of them); the inferred schema is
    patched with ``overrides`` and the data is then read with that fixed schema, so
    an overridden column never passes through another type (``0139`` stays text).
    """
    inferred = (spark.read.options(header="true", inferSchema="true", samplingRatio=str(sampling_ratio),
                                   multiLine=str(multi_line).lower(), escape='"')
                .csv(path).schema)
    overrides = dict(overrides or {})
    fields = []
    for f in inferred.fields:
        if f.name in overrides:
            fields.append(StructField(f.name, _parse_type(overrides[f.name]), True))
        else:
            fields.append(f)
    return (spark.read.schema(StructType(fields))
            .options(header="true", multiLine=str(multi_line).lower(), escape='"', enforceSchema="true")
            .csv(path))


def _parse_type(name: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(name)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                  max_records_per_file: int | None = None) -> str:
    """Writes Parquet to a new folder; fails if the target exists (nothing is overwritten).

    To replace a table, publish a new version of it (:func:`publish_parquet`).
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)
    return path


def write_parquet_compact(df: DataFrame, path: str, files: int = 1) -> str:
    """Writes Parquet to a new folder as at most ``files`` data files.

    Uses ``repartition`` rather than ``coalesce`` so the upstream stages keep their
    full parallelism and only the final write is narrowed.
    """
    return write_parquet(df.repartition(max(1, int(files))), path)


def write_parquet_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Writes one folder per value of the partition columns (to a new folder).

    Rows are first clustered by those columns so each task writes few folders; adaptive
    execution splits a value with too many rows for one task.
    """
    clustered = df.hint("rebalance", *partition_by) if partition_by else df
    return write_parquet(clustered, path, partition_by=partition_by)


def publish_parquet(spark: SparkSession, df: DataFrame, path: str, replace: bool = False,
                    files: int | None = None) -> str:
    """Publishes ``df`` as the current version of the table at ``path`` and returns its folder.

    Without ``replace`` this fails when the table already exists; with it, a new
    version becomes current and earlier versions stay in place for their readers.
    ``files`` bounds the number of data files of the version.
    """
    from ledgerframe.sources.versions import publish_version

    def write(folder: str) -> None:
        if files is None:
            write_parquet(df, folder)
        else:
            write_parquet_compact(df, folder, files)

    return publish_version(spark, path, write, replace=replace)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table published with :func:`publish_parquet`."""
    from ledgerframe.sources.versions import current_version

    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no published table at {path}")
    return spark.read.parquet(folder)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Writes CSV with a header line and no index column to a new folder.

    Each value of the ``partition_by`` columns gets a folder of its own. Null is an empty field and empty text a quoted one; :func:`read_csv` gives back the same text.
    """
    df.write.mode("errorifexists").options(**_CSV_WRITE).partitionBy(*partition_by).csv(path)
    return path


def run_id(now: _dt.datetime | None = None) -> str:
    """A label for one run: sorts by time, is unique, and is safe in a path."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def write_run_snapshot(df: DataFrame, base_path: str, run: str | None = None) -> str:
    """Writes one run's result to its own new ``run_<timestamp>`` folder; never overwrites."""
    path = f"{base_path.rstrip('/')}/run_{run or run_id()}"
    return write_parquet(df, path)


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str, schema: StructType,
                   casts: Mapping[str, str] | None = None, renames: Mapping[str, str] | None = None,
                   multi_line: bool = True) -> str:
    """Converts a CSV table to typed Parquet: explicit text schema, safe casts, renames."""
    df = read_csv(spark, csv_path, schema, multi_line)
    if casts:
        df = df.withColumns({c: F.col(c).try_cast(t) for c, t in casts.items()})
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    return write_parquet(df, parquet_path)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Scans a database table over JDBC as ``partitions`` parallel range reads.

    ``partition_column`` may be any numeric SQL expression over the table (for example
    a cast of a text key); the bounds only decide the slice boundaries, every row is
    read exactly once whatever they are.
    """
    return spark.read.jdbc(url=url, table=table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=dict(properties or {}))


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, partitions: int = 4,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """Reads a database table over JDBC in ``partitions`` parallel slices of a numeric key form.

    ``key`` is a column (quoted as the database needs) whose values are numeric text,
    such as zero-padded codes; slices are ranges of its integer value, so the text
    keeps its leading zeros. The key's bounds are fetched first with one small query. The
    database rejects the query if a key is not numeric text; null keys land in the first slice.
    """
    props = dict(properties or {})
    numeric = f"CAST(CAST({key} AS VARCHAR(64)) AS BIGINT)"
    bounds = spark.read.jdbc(url, f"(SELECT MIN({numeric}) AS lo, MAX({numeric}) AS hi FROM {table}) AS b",
                             properties=props).first()
    source = f"(SELECT t.*, {numeric} AS slice_key FROM {table} t) AS s"
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, source, properties=props).drop("slice_key")
    lo, hi = int(bounds[0]), int(bounds[1])
    df = read_jdbc(spark, url, source, "slice_key", lo, hi + 1, max(1, partitions), props)
    return df.drop("slice_key")
