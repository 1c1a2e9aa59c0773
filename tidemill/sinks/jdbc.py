"""A JDBC sink that writes each trigger's rows exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tidemill.operators.frames import create_small_df

# Local property holding the streaming query ID, which is stable for the life of the checkpoint.
_STREAM_ID = "sql.streaming.queryId"
_MAX_STAGING_ATTEMPTS = 4
_COLUMN_TYPES = "createTableColumnTypes"


class JdbcTable:
    """Appends to a database table, which is created if it does not exist.

    The executors bulk insert a trigger's rows into ``<table>_staging`` in parallel. A single
    transaction then copies them to the target and records the epoch in ``<table>_epochs``, so
    replayed triggers are skipped and the target needs no extra column. ``options`` are passed to
    both Spark's JDBC source and the connection; use them to supply the user and password.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        options: Mapping[str, str] | None = None,
        num_connections: int = 8,
    ) -> None:
        self.spark = spark
        self.url = url
        self.table = table
        self.options = dict(options or {})
        self.connections = num_connections
        self._ledger = f"{table}_epochs"
        self._staging = f"{table}_staging"
        self._target_columns: dict[str, str] = {}

    def write(self, df: DataFrame, epoch: int) -> None:
        query_id = uuid.UUID(self.spark.sparkContext.getLocalProperty(_STREAM_ID))
        if not self._target_columns:
            self._create_tables(df)
        with _connect(self.spark, self.url, self.options) as database:
            quote = database.quote
            ledger_clause = f"{self._ledger} WHERE {quote('stream')} = '{query_id}'"
            if database.count(f"{ledger_clause} AND {quote('epoch')} >= {epoch}"):
                return
            source_columns = ", ".join(map(quote, df.columns))
            target_columns = ", ".join(
                quote(self._target_columns[name.lower()]) for name in df.columns
            )
            load_clause = self._stage_once(df, query_id, database)
            staging_clause = (
                f"{self._staging} WHERE {quote('staged_by')} = '{query_id}'"
            )
            with database.transaction():
                database.execute(
                    f"INSERT INTO {self.table}({target_columns}) SELECT {source_columns} FROM {load_clause}"
                )
                database.execute(f"DELETE FROM {staging_clause}")
                database.execute(f"DELETE FROM {ledger_clause}")
                database.execute(
                    f"INSERT INTO {self._ledger} VALUES ('{query_id}', {epoch})"
                )

    def read(self) -> DataFrame:
        """Read the target table. Set Spark's partitioning options to read large ones in parallel."""
        return self.spark.read.jdbc(self.url, self.table, properties=self.options)

    def _create_tables(self, df: DataFrame) -> None:
        def create_table(
            table: str,
            template_df: DataFrame,
            custom_types: str | None,
            *id_columns: str,
        ) -> None:
            column_types = ", ".join(
                filter(
                    None,
                    [custom_types, *(f"{name} VARCHAR(36)" for name in id_columns)],
                )
            )
            options = (
                {**self.options, _COLUMN_TYPES: column_types}
                if column_types
                else self.options
            )
            empty_df = template_df.limit(0).withColumns(
                dict.fromkeys(id_columns, lit(""))
            )
            empty_df.write.jdbc(self.url, table, "ignore", options)

        ledger_df = create_small_df(self.spark, [], "stream string, epoch bigint")
        create_table(self.table, df, self.options.get(_COLUMN_TYPES))
        create_table(
            self._staging, df, self.options.get(_COLUMN_TYPES), "staged_by", "staged_in"
        )
        create_table(self._ledger, ledger_df, None, "stream")
        self._target_columns = {name.lower(): name for name in self.read().columns}

    def _stage_once(
        self, df: DataFrame, query_id: uuid.UUID, database: _Database
    ) -> str:
        """Stage rows under a new load ID and return the table and WHERE clause that select them.

        A task can commit its rows and fail before reporting success, causing Spark to retry it.
        The resulting duplicates are detected by row count, and the load is retried with a new ID.
        """
        for _ in range(_MAX_STAGING_ATTEMPTS):
            load_id = str(uuid.uuid4())
            tagged_df = df.withColumns(
                {"staged_by": lit(str(query_id)), "staged_in": lit(load_id)}
            )
            load_clause = (
                f"{self._staging} WHERE {database.quote('staged_in')} = '{load_id}'"
            )
            if self._insert(tagged_df, self._staging) == database.count(load_clause):
                return load_clause
        raise RuntimeError(
            f"retried tasks doubled rows {_MAX_STAGING_ATTEMPTS} times running"
        )

    def _insert(self, df: DataFrame, table: str) -> int:
        """Insert rows from the executors and return the number written by successful tasks."""
        observation = Observation()
        observed_df = df.repartition(self.connections).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.jdbc(
            self.url, table, "append", {"batchsize": "10000", **self.options}
        )
        return observation.get["rows"]


class _Database:
    """A JDBC connection wrapper for statements that Spark's JDBC source cannot run."""

    def __init__(self, connection) -> None:
        self._connection = connection
        self._statement = connection.createStatement()

    def quote(self, identifier: str) -> str:
        quote_char = self._connection.getMetaData().getIdentifierQuoteString()
        return quote_char + identifier.replace(quote_char, 2 * quote_char) + quote_char

    def execute(self, sql: str) -> None:
        self._statement.executeLargeUpdate(sql)

    def count(self, from_clause: str) -> int:
        with closing(
            self._statement.executeQuery(f"SELECT count(*) FROM {from_clause}")
        ) as result_set:
            result_set.next()
            return result_set.getLong(1)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        finally:
            self._connection.rollback()
            self._connection.setAutoCommit(True)


@contextmanager
def _connect(
    spark: SparkSession, url: str, options: Mapping[str, str]
) -> Iterator[_Database]:
    properties = spark._jvm.java.util.Properties()
    for key, value in options.items():
        properties.setProperty(key, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, properties)
    try:
        yield _Database(connection)
    finally:
        connection.close()
