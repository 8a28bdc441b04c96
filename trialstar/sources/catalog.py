"""Register tables and views in the session catalog."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trialstar.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from trialstar.jvm import absolute_path
from trialstar.session import ensure_checkpoint_dir, make_unique_name
from trialstar.sources.tables import resolve_output_path


def parquet_table_identifier(path: str) -> str:
    """Return the SQL identifier for querying Parquet data directly by path."""
    return f"parquet.`{path.replace('`', '``')}`"


@dataclass(frozen=True)
class Schema:
    """A catalog schema whose tables are Parquet directories under ``location``.

    The tables are external, so a later session can open them even without a persistent metastore.
    The library's own tables and columns are registered with their descriptions as comments.
    """

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, location: str) -> "Schema":
        """Create the schema ``name`` if it does not exist and return it."""
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"a schema name holds only letters, digits and '_', not {name!r}"
            )
        # The catalog would resolve a relative path against its warehouse directory.
        location = absolute_path(spark, location)
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{name}` LOCATION {_quote_literal(location)}"
        )
        return cls(spark, name, location)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Schema":
        """Create a uniquely named schema in the shared scratch directory."""
        name = make_unique_name(prefix)
        return cls.create(spark, name, f"{ensure_checkpoint_dir(spark)}/{name}")

    def qualified(self, table: str) -> str:
        """Return the quoted, schema-qualified name of ``table``."""
        return f"`{self.name}`.`{table}`"

    def replace_table(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace ``table`` and return the saved table."""
        commented_cols = {
            name: df[name].alias(name, metadata={"comment": COLUMN_DESCRIPTIONS[name]})
            for name in COLUMN_DESCRIPTIONS.keys() & set(df.columns)
        }
        writer = df.select(
            *(commented_cols.get(name, name) for name in df.columns)
        ).write
        path = resolve_output_path(df, self.location, table)
        writer.saveAsTable(self.qualified(table), "parquet", "overwrite", path=path)
        self._describe(table)
        return self.spark.table(self.qualified(table))

    def replace_view(self, view: str, query: str) -> DataFrame:
        """Create or replace ``view`` and return it."""
        names = self.spark.sql(query).columns
        columns = ", ".join(
            f"`{name}` {_comment_clause(COLUMN_DESCRIPTIONS, name)}" for name in names
        )
        header = f"{self.qualified(view)} ({columns}) {_comment_clause(TABLE_DESCRIPTIONS, view)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {header} AS {query}")
        return self.spark.table(self.qualified(view))

    def open_table(self, table: str) -> DataFrame:
        """Read ``table``, first registering it from its files if it is not in the catalog."""
        name = self.qualified(table)
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(name, f"{self.location}/{table}", "parquet")
            self._describe(table)
        return self.spark.table(name)

    def _describe(self, table: str) -> None:
        if description := TABLE_DESCRIPTIONS.get(table):
            self.spark.sql(
                f"COMMENT ON TABLE {self.qualified(table)} IS {_quote_literal(description)}"
            )


def _comment_clause(descriptions: dict[str, str], name: str) -> str:
    return (
        f"COMMENT {_quote_literal(descriptions[name])}" if name in descriptions else ""
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
