"""Table storage in a relational database, accessed through JDBC.

The caller supplies the URL and any additional JDBC options, such as user and password; none are
stored in this module. The JDBC driver jar can be supplied with ``--jars`` or ``--packages``.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from datetime import datetime
from functools import partial
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import encode, octet_length
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampNTZType

from wicketflow.runtime import counted_and_cached
from wicketflow.schemas import MAX_NAME_LENGTH, RATE_TYPE, TABLE_KEYS, Discipline

_DEFAULT_OPTIONS = {
    "batchsize": "1000",
    "fetchsize": "10000",
    "numPartitions": "8",
    "preferTimestampNTZ": "true",
    "truncate": "true",
}
_LOAD_ATTEMPTS = 3
_ROWS_PER_CONNECTION = 10_000

# Derby compares strings only up to this many UTF-16 code units and ignores trailing spaces. To
# distinguish names that differ only in trailing spaces, Derby window tables include the name length
# in the primary key, as a column that is dropped on read.
_MAX_VARCHAR_LENGTH = 32_672
_NAME_LENGTH = "name_length"


class DatabaseStore:
    """A JDBC-backed table store. ``numPartitions`` limits the connections that a job opens."""

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.options = {**_DEFAULT_OPTIONS, **(options or {})}
        self.connections = int(self.options["numPartitions"])
        # Spark maps strings to CLOBs on Derby, which can neither compare them nor store them as VARCHAR.
        self.texts_are_clobs = url.startswith("jdbc:derby:")
        if self.texts_are_clobs:
            self.options["pushDownPredicate"] = "false"

    def table(self, name: str) -> "DatabaseTable":
        return DatabaseTable(self, name, TABLE_KEYS.get(name, ()))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def create_window_table(self, discipline: Discipline) -> None:
        """Create a discipline's window table with its primary key and column limits, if missing."""
        if self.table(discipline.stats).exists():
            return
        key_columns = [f'"{column}"' for column in discipline.window_key]
        varchar_length = MAX_NAME_LENGTH * (2 if self.texts_are_clobs else 1)
        key_types = ["timestamp", "timestamp", f"varchar({varchar_length})"]
        if self.texts_are_clobs:
            key_types.append(f"integer GENERATED ALWAYS AS (LENGTH({key_columns[-1]}))")
            key_columns.append(f'"{_NAME_LENGTH}"')
        definitions = [
            *[
                f"{column} {sql_type} NOT NULL"
                for column, sql_type in zip(key_columns, key_types)
            ],
            *[f'"{column}" integer' for column in discipline.window_figures],
            f'"{discipline.window_rate}" {RATE_TYPE}',
            f"PRIMARY KEY ({', '.join(key_columns)})",
        ]
        self.execute(f"CREATE TABLE {discipline.stats} ({', '.join(definitions)})")

    @contextmanager
    def transaction(self) -> Iterator[JavaObject]:
        """Yield a ``java.sql.Connection``, committing on success and rolling back on error."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _connect(self) -> JavaObject:
        """Connect through Spark's connection factory, which finds drivers submitted with the job."""
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        scala_options = jvm.PythonUtils.toScalaMap(self.options)
        jdbc_options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_options
        )
        return (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(jdbc_options)
            .apply(-1)
        )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements on the database in a single transaction."""
        with self.transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def value(self, query: str) -> str | None:
        """Execute a scalar query on the database and return the result as a string."""
        with self.transaction() as connection:
            result = connection.createStatement().executeQuery(query)
            return result.getString(1) if result.next() else None


def _modulo_predicates(column: str, count: int) -> list[str]:
    """Build partition predicates on an integer column. Each row matches exactly one."""
    return [f"ABS(MOD(COALESCE({column}, 0), {count})) = {i}" for i in range(count)]


def _as_varchar(clob: str) -> str:
    return f"CAST({clob} AS VARCHAR({_MAX_VARCHAR_LENGTH}))"


def _validate_key_length(df: DataFrame, key: str) -> None:
    utf16_length = octet_length(encode(key, "UTF-16BE")) / 2
    if not df.where(utf16_length > _MAX_VARCHAR_LENGTH).isEmpty():
        raise ValueError(f"A value of {key} is too long for the database to compare.")


class DatabaseTable:
    """A table in a :class:`DatabaseStore`. Writes are idempotent, so labels are unused."""

    def __init__(self, store: DatabaseStore, name: str, key: Sequence[str] = ()):
        self.store = store
        self.name = name
        self.path = f"{store.url}/{name}"
        self.stage = f"{name}_stage"
        self.key = list(key)

    def exists(self) -> bool:
        with self.store.transaction() as connection:
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def read(self) -> DataFrame:
        """Read the table, partitioned by a timestamp column or else an integer column, if any."""
        store = self.store
        num_partitions = self.store.connections
        read_jdbc = partial(
            store.spark.read.jdbc, store.url, self.name, properties=store.options
        )
        unpartitioned_df = read_jdbc().drop(_NAME_LENGTH)
        for data_type, build_predicates in (
            (TimestampNTZType, self._time_ranges),
            (IntegralType, _modulo_predicates),
        ):
            for field in unpartitioned_df.schema:
                if isinstance(field.dataType, data_type):
                    return read_jdbc(
                        predicates=build_predicates(f'"{field.name}"', num_partitions)
                    ).drop(_NAME_LENGTH)
        return unpartitioned_df

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``.

        An existing table keeps its column types, key and indexes, and its rows are replaced atomically.
        """
        if self.exists():
            self._merge(df, outdated=["1 = 1"])
        else:
            self._create(df)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert ``df``, replacing all existing rows with the same key. Key matching is null-safe."""
        if not self.key:
            raise ValueError(f"{self.name} has no key to upsert by.")
        if not self.exists():
            self._create(df.limit(0))
        self._merge(df, self._having_keys(df, self.stage))

    def delete(self, df: DataFrame) -> None:
        """Delete the rows whose keys appear in ``df``."""
        keys_df = df.select(self.key)
        staging_table = f"{self.name}_keys"
        predicates = self._having_keys(keys_df, staging_table)
        self._load(keys_df, staging_table)
        self.store.execute(
            *[f"DELETE FROM {self.name} WHERE {predicate}" for predicate in predicates]
        )

    def _having_keys(self, df: DataFrame, staging_table: str) -> list[str]:
        """Build predicates that together match the target rows whose keys are staged from ``df``."""
        key_pairs = []
        for field in (df.schema[column] for column in self.key):
            pair = [
                f'{table_name}."{field.name}"'
                for table_name in (self.name, staging_table)
            ]
            if self._is_clob(field):
                _validate_key_length(df, field.name)
                key_pairs += [
                    list(map(_as_varchar, pair)),
                    [f"LENGTH({expr})" for expr in pair],
                ]
            else:
                key_pairs.append(pair)
        keys_equal = " AND ".join(
            f"{target} = {source}" for target, source in key_pairs
        )
        # Null-safe comparison cannot use an index, so restrict it to the few rows with null keys.
        has_null = " OR ".join(f"{source} IS NULL" for _, source in key_pairs)
        null_safe_equal = " AND ".join(
            f"({a} = {b} OR {a} IS NULL AND {b} IS NULL)" for a, b in key_pairs
        )
        template = f"EXISTS (SELECT 1 FROM {staging_table} WHERE {{}})"
        return [
            template.format(keys_equal),
            template.format(f"({has_null}) AND {null_safe_equal}"),
        ]

    def _create(self, df: DataFrame) -> None:
        """Create the table from ``df`` and index its non-CLOB key columns for upserts."""
        self._load(df, self.name)
        index_columns = [
            f'"{key}"' for key in self.key if not self._is_clob(df.schema[key])
        ]
        if index_columns:
            columns = ", ".join(index_columns)
            self.store.execute(
                f"CREATE INDEX {self.name}_key ON {self.name} ({columns})"
            )

    def _merge(self, df: DataFrame, outdated: Sequence[str]) -> None:
        """Delete the rows matching any ``outdated`` predicate, then insert ``df``.

        Executors load a staging table in parallel; the delete and insert run in one transaction.
        """
        self._load(df, self.stage)
        columns = ", ".join(f'"{column}"' for column in df.columns)
        values = ", ".join(map(self._stored_value, df.schema))
        self.store.execute(
            *[f"DELETE FROM {self.name} WHERE {predicate}" for predicate in outdated],
            f"INSERT INTO {self.name} ({columns}) SELECT {values} FROM {self.stage}",
        )

    def _time_ranges(self, column: str, count: int) -> list[str]:
        """Build time-range partition predicates. Each row matches exactly one.

        Spark cannot partition JDBC reads on TIMESTAMP_NTZ columns by itself.
        """
        queries = [f"SELECT {agg}({column}) FROM {self.name}" for agg in ("MIN", "MAX")]
        bounds = [self.store.value(query) for query in queries]
        if None in bounds or count == 1:
            return ["1 = 1"]
        min_ts, max_ts = map(datetime.fromisoformat, bounds)
        splits = [
            f"'{min_ts + (max_ts - min_ts) * i / count:%F %T}'" for i in range(1, count)
        ]
        ranges = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(splits)
        ]
        return [
            f"{column} IS NULL OR {column} < {splits[0]}",
            *ranges,
            f"{column} >= {splits[-1]}",
        ]

    def _is_clob(self, field: StructField) -> bool:
        return self.store.texts_are_clobs and isinstance(field.dataType, StringType)

    def _stored_value(self, field: StructField) -> str:
        """Return a staged column's SELECT expression, casting CLOBs only for VARCHAR targets."""
        column = f'"{field.name}"'
        if not self._is_clob(field):
            return column
        with self.store.transaction() as connection:
            metadata = connection.prepareStatement(
                f"SELECT {column} FROM {self.name}"
            ).getMetaData()
            return (
                column
                if metadata.getColumnTypeName(1) == "CLOB"
                else _as_varchar(column)
            )

    def _load(self, df: DataFrame, table_name: str) -> None:
        """Overwrite a table with ``df`` and verify the row count.

        If an executor is lost just after committing, its task is retried and inserts duplicates.
        The row count check detects this, and the load is retried from an empty table.
        """
        store = self.store
        with counted_and_cached(df) as expected_count:
            num_partitions = min(
                store.connections, expected_count // _ROWS_PER_CONNECTION + 1
            )
            for _ in range(_LOAD_ATTEMPTS):
                df.repartition(num_partitions).write.jdbc(
                    store.url, table_name, "overwrite", store.options
                )
                if (
                    int(store.value(f"SELECT COUNT(*) FROM {table_name}"))
                    == expected_count
                ):
                    return
        raise RuntimeError(
            f"{table_name} does not hold the {expected_count} rows that were written to it."
        )
