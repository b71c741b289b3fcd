"""Helpers that use ``java.sql`` to run statements Spark's JDBC source doesn't support."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# SQLSTATE prefixes that databases use to report an unknown table or schema.
_UNKNOWN_OBJECT_SQLSTATES = ("42", "S0002")


class JdbcTable:
    """A database table on an open JDBC connection. A missing table is treated as empty."""

    def __init__(self, connection, name: str):
        self._connection = connection
        self._name = name
        self._metadata = connection.getMetaData()
        self._quote = self._metadata.getIdentifierQuoteString().strip()

    def exists(self) -> bool:
        """Return whether the table exists."""
        if self._name.isidentifier() and not self._is_in_any_schema():
            return False
        try:
            self._prepare(
                f"SELECT 1 FROM {self._name} WHERE 1 = 0"
            ).executeQuery().close()
        except Py4JJavaError as error:
            if (error.java_exception.getSQLState() or "").startswith(
                _UNKNOWN_OBJECT_SQLSTATES
            ):
                return False
            raise
        return True

    def create_unless_present(self, column_types: Mapping[str, str]) -> None:
        """Create the table if it doesn't exist, from a mapping of column names to SQL types."""
        if not self.exists():
            columns = [
                f"{self._quoted(name)} {sql_type}"
                for name, sql_type in column_types.items()
            ]
            self._prepare(
                f"CREATE TABLE {self._name} ({', '.join(columns)})"
            ).executeUpdate()

    def insert(self, row: Mapping[str, str]) -> None:
        """Insert one row of string values."""
        columns = ", ".join(map(self._quoted, row))
        placeholders = ", ".join("?" * len(row))
        statement = f"INSERT INTO {self._name} ({columns}) VALUES ({placeholders})"
        self._prepare(statement, row.values()).executeUpdate()

    def count(self, filters: Mapping[str, str]) -> int:
        """Count the rows matching the equality ``filters``."""
        return sum(map(int, self._select("COUNT(*)", filters)))

    def values(self, column: str, filters: Mapping[str, str]) -> list[str]:
        """Return ``column`` as strings for the rows matching the equality ``filters``."""
        return self._select(self._quoted(column), filters)

    def delete(self, filters: Mapping[str, str]) -> None:
        """Delete the rows matching the equality ``filters``."""
        if self.count(filters):
            self._matching("DELETE", filters).executeUpdate()

    def _is_in_any_schema(self) -> bool:
        """Return whether the JDBC metadata lists the table in any schema.

        Checking this first avoids most failed statements, whose errors are slow to reach Python.
        """
        name = self._name
        if self._metadata.storesUpperCaseIdentifiers():
            name = name.upper()
        elif self._metadata.storesLowerCaseIdentifiers():
            name = name.lower()
        with closing(self._metadata.getTables(None, None, name, None)) as tables:
            return tables.next()

    def _select(self, expression: str, filters: Mapping[str, str]) -> list[str]:
        if not self.exists():
            return []
        with closing(
            self._matching(f"SELECT {expression}", filters).executeQuery()
        ) as result_set:
            return [result_set.getString(1) for _ in iter(result_set.next, False)]

    def _quoted(self, column: str) -> str:
        return f"{self._quote}{column}{self._quote}"

    def _matching(self, sql_prefix: str, filters: Mapping[str, str]):
        condition = " AND ".join(f"{self._quoted(name)} = ?" for name in filters)
        return self._prepare(
            f"{sql_prefix} FROM {self._name} WHERE {condition}", filters.values()
        )

    def _prepare(self, sql: str, values: Iterable[str] = ()):
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(values, start=1):
            statement.setString(position, value)
        return statement


def _connect(spark: SparkSession, options: Mapping[str, str]):
    def get_java_class(name: str):
        return getattr(spark._jvm, f"java.{name}")

    properties = get_java_class("util.Properties")()
    for key in options.keys() - {"url", "driver"}:
        properties.setProperty(key, options[key])
    if "driver" not in options:
        return get_java_class("sql.DriverManager").getConnection(
            options["url"], properties
        )
    # A JDBC driver added with --jars is visible only to the application's class loader.
    loader = get_java_class("lang.Thread").currentThread().getContextClassLoader()
    return (
        loader.loadClass(options["driver"])
        .newInstance()
        .connect(options["url"], properties)
    )


@contextmanager
def open_table(
    spark: SparkSession, options: Mapping[str, str], name: str
) -> Iterator[JdbcTable]:
    """Connect with Spark JDBC ``options`` and yield the table, closing the connection on exit."""
    with closing(_connect(spark, options)) as connection:
        yield JdbcTable(connection, name)
