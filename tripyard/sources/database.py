"""Read and write relational database tables over JDBC.

Spark's JDBC writer only supports inserts. To update rows, executors load a staging table in
parallel, and the database applies the changes in a single transaction using standard SQL.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise, starmap

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.frames import union_by_name, with_finite
from tripyard.session import is_local, get_java_class, create_local_dataframe

JDBC_CONF_PREFIX = "spark.tripyard.jdbc"
CHUNK_ROWS = 100_000

_MAX_ATTEMPTS = 3
_HASHED_LENGTH = 4000


@dataclass(frozen=True)
class Database:
    """A JDBC database with its URL, connection properties and per-job connection limit."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def read_table(
        self, spark: SparkSession, table: str, predicates: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table, with one partition per SQL condition in `predicates`."""
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        return spark.read.jdbc(
            self.url, table, predicates=list(predicates) or None, properties=options
        )

    def create_if_absent(self, spark: SparkSession, table: str, schema: str) -> None:
        """Create an empty table if it does not already exist."""
        self._write(create_local_dataframe(spark, [], schema), table, "append")

    def replace_table(
        self, df: DataFrame, table: str, batch_size: int = CHUNK_ROWS
    ) -> None:
        """Recreate a table and insert `df` in batches of `batch_size` rows.

        If an executor is lost just after a task commits, the retried task inserts duplicates. The
        row count is therefore verified after the write, and the table is reloaded on a mismatch.
        """
        expected = df.count()
        for _ in range(_MAX_ATTEMPTS):
            self._write(df, table, "overwrite", batchsize=batch_size)
            if self._row_count(df.sparkSession, table) == expected:
                return
        raise RuntimeError(
            f"{table} does not hold {expected} rows after {_MAX_ATTEMPTS} attempts"
        )

    def upsert(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert `df` into `table`, matching on `keys` with null-safe equality.

        Existing rows whose key is in `withdrawn` but not in `df` are deleted.
        """
        changes = [df.withColumn("is_current", F.lit(1))]
        if withdrawn is not None:
            changes.append(withdrawn.select(*keys))
        staging = self._stage(union_by_name(changes), table, df.columns)
        columns = ", ".join(map(_quote, df.columns))
        with self._transaction(df.sparkSession) as statement:
            for key_condition in _build_key_conditions(
                staging, table, df.select(*keys).dtypes
            ):
                match_query = f"SELECT 1 FROM {staging} WHERE {key_condition}"
                statement.execute(f"DELETE FROM {table} WHERE EXISTS ({match_query})")
            current_rows_query = (
                f'SELECT {columns} FROM {staging} WHERE "is_current" = 1'
            )
            statement.execute(f"INSERT INTO {table} ({columns}) {current_rows_query}")

    def append_once(self, df: DataFrame, table: str, batch_id: str) -> None:
        """Append a batch idempotently, skipping it if already recorded in `<table>_batches`."""
        spark = df.sparkSession
        batch_log = f"{table}_batches"
        staging = self._stage(df, table, df.columns)
        empty_df = create_local_dataframe(spark, [], "batch string")
        self._write(
            empty_df, batch_log, "append", createTableColumnTypes="batch VARCHAR(255)"
        )
        columns = ", ".join(map(_quote, df.columns))
        quoted_id = _quote(batch_id, "'")
        with self._transaction(spark) as statement:
            if not statement.executeQuery(
                f'SELECT 1 FROM {batch_log} WHERE "batch" = {quoted_id}'
            ).next():
                statement.execute(
                    f"INSERT INTO {table} ({columns}) SELECT * FROM {staging}"
                )
                statement.execute(f"INSERT INTO {batch_log} VALUES ({quoted_id})")

    def _stage(self, changes: DataFrame, table: str, columns: Sequence[str]) -> str:
        """Create `table` if needed, load its staging table, and return the staging table name."""
        staging = f"{table}_staging"
        self._write(changes.select(*columns).limit(0), table, "append")
        self.replace_table(changes, staging)
        return staging

    def _write(
        self, df: DataFrame, table: str, mode: str, **options: str | int
    ) -> None:
        # Most databases do not support NaN or infinity.
        finite_df = with_finite(
            df, *(name for name, dtype in df.dtypes if dtype == "double")
        )
        writer = finite_df.write.options(
            batchsize=CHUNK_ROWS, numPartitions=self.max_connections
        )
        writer.options(**options).jdbc(self.url, table, mode, dict(self.properties))

    def _row_count(self, spark: SparkSession, table: str) -> int:
        with self._transaction(spark) as statement:
            result = statement.executeQuery(f"SELECT count(*) FROM {table}")
            result.next()
            return result.getLong(1)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction. Commit on success and roll back on error."""
        properties = get_java_class(spark, "java.util.Properties")()
        properties.update(self.properties)
        connect = get_java_class(spark, "java.sql.DriverManager").getConnection
        with closing(connect(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _quote(text: str, quote: str = '"') -> str:
    return quote + text.replace(quote, quote * 2) + quote


def _build_key_conditions(
    left: str, right: str, keys: Sequence[tuple[str, str]]
) -> list[str]:
    """Build two SQL conditions that together cover a null-safe match on the (name, type) `keys`.

    A null first key gets its own condition, so the other can use a hash join or an index on a
    plain equality.
    """

    def build_column_conditions(name: str, dtype: str) -> tuple[str, str]:
        a, b = (f"{table}.{_quote(name)}" for table in (left, right))
        both_null = f"{a} IS NULL AND {b} IS NULL"
        if dtype != "string":
            return f"{a} = {b}", both_null
        # Some databases store strings in a type that does not support equality. A VARCHAR prefix
        # can still be hashed, and two strings are equal if each starts with the other.
        prefix_match = " = ".join(
            f"CAST({side} AS VARCHAR({_HASHED_LENGTH}))" for side in (a, b)
        )
        full_match = f"{{fn LOCATE({a}, {b})}} = 1 AND {{fn LOCATE({b}, {a})}} = 1"
        return f"{prefix_match} AND {full_match}", both_null

    first_conditions, *other_conditions = starmap(build_column_conditions, keys)
    suffix = "".join(
        f" AND ({equal} OR {both_null})" for equal, both_null in other_conditions
    )
    return [condition + suffix for condition in first_conditions]


def build_time_predicates(column: str, bounds: Sequence[datetime]) -> list[str]:
    """Build SQL predicates that partition a table at `bounds`, so each row matches exactly one."""
    bound_literals = [f"{{ts '{bound}'}}" for bound in sorted(set(bounds))]
    if not bound_literals:
        return []
    name = _quote(column)
    return [
        f"{name} < {bound_literals[0]} OR {name} IS NULL",
        *(
            f"{name} >= {lower} AND {name} < {upper}"
            for lower, upper in pairwise(bound_literals)
        ),
        f"{name} >= {bound_literals[-1]}",
    ]


def get_session_database(spark: SparkSession) -> Database:
    """The database that the settings `spark.tripyard.jdbc.url`, `.user` and `.password` name.

    Without them, a local session gets the in-memory Derby database that ships with Spark. Only the
    application's own JVM can see that one, so a cluster has to name a real database.
    """
    if url := spark.conf.get(f"{JDBC_CONF_PREFIX}.url", None):
        credentials = {
            key: spark.conf.get(f"{JDBC_CONF_PREFIX}.{key}", "")
            for key in ("user", "password")
        }
        return Database(
            url, {key: value for key, value in credentials.items() if value}
        )
    if not is_local(spark):
        raise RuntimeError(
            f"set {JDBC_CONF_PREFIX}.url to a database that every executor can reach"
        )
    # Derby would otherwise leave a log file in the current directory.
    get_java_class(spark, "java.lang.System").setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database("jdbc:derby:memory:tripyard;create=true")
