"""Read and write the CSV interchange format for raw extracts, with one physical line per record.

Every file starts with an unquoted header. Nulls are written as empty fields. All other values are
double-quoted, with embedded quotes doubled. Backslash is not an escape character.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    when,
)

from trialstar.functions.text import remove_newlines_sql
from trialstar.operators.reshape import compute_once
from trialstar.schemas import RAW_COLUMNS, RAW_TYPES, to_ddl
from trialstar.sources.tables import resolve_output_path

HEADER = ",".join(RAW_COLUMNS)

# SQL templates that serialize each data type before quoting.
_FORMAT_EXPRS = {
    "string": """if(contains({0}, '"'), replace({0}, '"', '""'), {0})""",
    "bigint": "CAST({0} AS STRING)",
    "date": "CAST({0} AS STRING)",
    "boolean": "CASE {0} WHEN true THEN 'True' WHEN false THEN 'False' END",
}

# Validation patterns for non-string values. Spark's casts alone are too permissive.
_VALUE_PATTERNS = {
    "bigint": "[+-]?[0-9]++",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "(?i:true|false)",
}
_TEXT_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'

_READ_OPTIONS = {"quote": '"', "escape": '"', "emptyValue": "", "nullValue": ""}

# Spark's CSV parser drops some NUL characters, so encode each as two Unicode noncharacters before
# parsing. The first noncharacter is itself escaped to make the round trip lossless.
_ESCAPE_EXPR = r"replace(replace({0}, '﷐', '﷐﷒'), chr(0), '﷐﷑')"
_UNESCAPE_EXPR = r"replace(replace({0}, '﷐﷑', chr(0)), '﷐﷒', '﷐')"


def format_lines(raw: DataFrame) -> DataFrame:
    """Serialize each raw record to ``line_text``, without a line terminator."""
    fields = (
        f"""coalesce(concat('"', {_FORMAT_EXPRS[dtype].format(name)}, '"'), '')"""
        for name, dtype in RAW_TYPES.items()
    )
    lines = compute_once(raw, joined=F.expr(f"concat_ws(',', {', '.join(fields)})"))
    return lines.selectExpr(f"{remove_newlines_sql('joined')} AS line_text")


def write_csv(raw: DataFrame, output_dir: str, name: str = "raw_trials_csv") -> str:
    """Write raw records as UTF-8 CSV to ``output_dir/name``, overwriting any existing files.

    Returns:
        The output path.
    """
    path = resolve_output_path(raw, output_dir, name)
    # Spark's built-in quoting would also quote the header and nulls. Instead, write preformatted
    # lines as one column named after the header, with a separator that no line contains.
    format_lines(raw).toDF(HEADER).write.csv(
        path,
        mode="overwrite",
        header=True,
        sep="\r",
        lineSep="\n",
        quote="",
        escapeQuotes=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        encoding="UTF-8",
    )
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read physical CSV lines as ``line_id`` (increasing within a split) and ``line_text``."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"), col("value").alias("line_text")
    )


def is_data_line() -> Column:
    """Return false for null, empty and header lines, which can occur anywhere in appended files."""
    return ~coalesce("line_text", lit("")).isin("", HEADER)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each data line separately, so a truncated line cannot corrupt the next.

    ``is_good`` is true if a line has exactly 28 properly quoted fields and every non-string field
    is empty or valid. Valid lines get the 28 typed raw columns; only malformed lines keep their
    ``line_text``.
    """
    line = col("line_text")
    string_schema = to_ddl(dict.fromkeys(RAW_COLUMNS, "string"))
    has_nul = F.expr("contains(line_text, chr(0))")
    escaped = when(has_nul, F.expr(_ESCAPE_EXPR.format("line_text"))).otherwise(line)
    fields = when(
        line.rlike(_line_pattern()), from_csv(escaped, string_schema, _READ_OPTIONS)
    )
    parsed = compute_once(lines.where(is_data_line()), _fields=fields, _has_nul=has_nul)

    unescape_template = f"if(_has_nul, {_UNESCAPE_EXPR}, {{0}})"
    text_exprs = {
        name: unescape_template.format(f"_fields.{name}") for name in RAW_COLUMNS
    }
    casts = {
        name: f"try_cast({text_exprs[name]} AS {dtype})"
        for name, dtype in RAW_TYPES.items()
    }
    all_casts_valid = " AND ".join(
        f"({text_exprs[name]} IS NULL OR {casts[name]} IS NOT NULL)"
        for name, dtype in RAW_TYPES.items()
        if dtype != "string"
    )
    typed = parsed.selectExpr(
        *lines.columns,
        f"_fields IS NOT NULL AND {all_casts_valid} AS is_good",
        *(f"{expr} AS {name}" for name, expr in casts.items()),
    )
    return typed.withColumn("line_text", when(~col("is_good"), line))


def _line_pattern() -> str:
    def build_field_pattern(dtype: str) -> str:
        pattern = _VALUE_PATTERNS.get(dtype)
        return f'(?:"(?:{pattern})?"|{pattern}|)' if pattern else _TEXT_FIELD_PATTERN

    return rf"\A{','.join(map(build_field_pattern, RAW_TYPES.values()))}\z"
