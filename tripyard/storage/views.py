"""Named views over stored tables."""

from pyspark.sql import DataFrame

from tripyard.storage.table import Table


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def save_view(name: str, query: str, table: Table) -> DataFrame:
    """Create or replace a view in the session catalog, substituting `{table}` in the query.

    The view stores only its SQL and lists the table's files on every read, so it also includes
    rows that are written later.
    """
    source = f"parquet.{_quote_identifier(table.data_path)}"
    quoted_name = ".".join(_quote_identifier(part) for part in name.split("."))
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_name} AS {query.replace('{table}', source)}"
    )
    return table.spark.table(quoted_name)
