"""Table identifiers and DDL helpers for the session catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyworks.errors import InvalidNameError


def quoted(identifier: str) -> str:
    """Quote a SQL identifier with backticks, escaping any embedded backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableName:
    """A two- or three-part table identifier. The catalog defaults to the session's current catalog."""

    database: str
    table: str
    catalog: str | None = None

    @classmethod
    def parse(cls, qualified_name: str) -> TableName:
        """From `database.table` or `catalog.database.table`."""
        parts = qualified_name.split(".")
        if len(parts) not in (2, 3):
            raise InvalidNameError(
                f"a table name is [catalog.]database.table, not {qualified_name}"
            )
        *catalog, database, table = parts
        return cls(database, table, *catalog)

    def __str__(self) -> str:
        return f"{self._database}.{quoted(self.table)}"

    def create_database(self, spark: SparkSession, location: str | None = None) -> None:
        """Create the database if it does not exist. The location defaults to the session's warehouse directory."""
        location_clause = f"LOCATION {sql_string_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database} {location_clause}")

    def define_view(self, spark: SparkSession, query: str, owner: str) -> None:
        """Create or replace the view in a single statement, recording `owner` in its comment."""
        self.create_database(spark)
        spark.sql(
            f"CREATE OR REPLACE VIEW {self} COMMENT {sql_string_literal(owner)} AS {query}"
        )

    def view_owner(self, spark: SparkSession) -> str | None:
        """Return the owner recorded by `define_view`, or None if the view does not exist."""
        return (
            spark.catalog.getTable(str(self)).description
            if spark.catalog.tableExists(str(self))
            else None
        )

    def drop(self, spark: SparkSession) -> None:
        """Drop the view if it exists. Data files are not affected."""
        spark.sql(f"DROP VIEW IF EXISTS {self}")

    @property
    def _database(self) -> str:
        return ".".join(quoted(part) for part in (self.catalog, self.database) if part)
