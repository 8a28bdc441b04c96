"""Read and write path-based Parquet tables."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from trialstar.jvm import find_paths, input_file_listing
from trialstar.schemas import TABLE_SCHEMAS

# Maximum input size per micro-batch, which bounds the work lost in a failure.
MAX_BATCH_BYTES = 256 * 2**30

# By default, a stream skips files a week older than its newest, which can miss moved or restored
# files.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the source table ``name``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of the source table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table ``name`` from ``data_dir``."""
    return read_source(spark, name, table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables and return them in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that processes each file once, regardless of age, in bounded batches."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the source table ``name`` as a file stream."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        TABLE_SCHEMAS[name]
    )
    # The file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def reads_from(df: DataFrame, path: str) -> bool:
    """Return whether ``df`` has any input files under the directory ``path``."""
    dir_uris = (urlsplit(uri) for uri in find_paths(df.sparkSession, path))
    return any(
        f"://{uri.netloc}{uri.path}/" in input_file_listing(df) for uri in dir_uris
    )


def resolve_output_path(df: DataFrame, output_dir: str, name: str) -> str:
    """Return ``output_dir/name`` after checking that ``df`` can safely overwrite it.

    Spark clears the output path before evaluating ``df``, so it must not contain the input files.
    """
    path = f"{output_dir}/{name}"
    if reads_from(df, path):
        raise ValueError(f"cannot replace {path} with rows that are read from it")
    return path


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` in ``output_dir``, overwriting any existing table.

    Returns:
        The table read back from the written files.
    """
    path = resolve_output_path(df, output_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
