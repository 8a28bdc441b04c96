"""Read and write the curated condition mapping, a CSV file with a header and two string columns."""

from pyspark.sql import DataFrame, SparkSession

from trialstar.schemas import TABLE_SCHEMAS
from trialstar.sources.tables import resolve_output_path, read_source

# Quotes are escaped by doubling. Leading and trailing whitespace in names is significant.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read the mapping as CSV if ``path`` ends in ``csv``, otherwise as Parquet."""
    if path.rstrip("/").lower().endswith("csv"):
        return read_mapping_csv(spark, path)
    return read_source(spark, "condition_map", path)


def read_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the mapping CSV at ``path``, failing on a header mismatch or a malformed row."""
    return spark.read.csv(
        path,
        schema=TABLE_SCHEMAS["condition_map"],
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def write_mapping_csv(mapping: DataFrame, output_dir: str, name: str) -> str:
    """Write the two mapping columns as CSV to ``output_dir/name`` and return the path."""
    path = resolve_output_path(mapping, output_dir, name)
    pairs = mapping.select("condition_name_raw", "condition_name_normalized")
    pairs.write.csv(path, mode="overwrite", **_CSV_OPTIONS)
    return path
