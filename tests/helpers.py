"""Helpers for building test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kithgraph import settings
from kithgraph.sources.tables import SCHEMAS

LOW_THRESHOLD_CONF = {
    settings.SMALL_INPUT_BYTES.key: -1,
    settings.HOT_KEY_ROWS.key: 20,
    settings.LIST_CHUNK_SIZE.key: 8,
    settings.POPULAR_FRIEND_COUNT.key: 4,
    settings.PROBES_PER_TILE.key: 50,
    settings.SET_BLOCK_SIZE.key: 40,
    settings.LARGE_LISTS_BYTES.key: 0,
    settings.FEW_SENDERS.key: 10,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}


@contextmanager
def session_settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def make_arrow_table(schema_ddl: str, rows) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema_ddl.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, schema: str, rows):
    """Create a DataFrame from rows; `schema` is a DDL string or a table name in `SCHEMAS`."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(folder: Path, base: Path | None = None, **rows_by_table) -> str:
    """Write each table to `folder` as Parquet, appending the given rows to those from `base`, if provided."""
    folder.mkdir(exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        table = make_arrow_table(schema_ddl, rows_by_table.get(name, []))
        if base:
            table = pa.concat_tables(
                [pq.read_table(base / f"{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(data_dir, name: str) -> list[tuple]:
    return _to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_row_counts(df) -> Counter:
    return Counter(_to_tuples(df.toArrow()))


def collect_by_key(df) -> dict:
    """Collect a dict mapping the first column, which must be unique, to the remaining columns."""
    rows = _to_tuples(df.toArrow())
    values_by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query run against `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert [(f.name, str(f.type)[:9]) for f in actual.schema] == [
        (f.name, str(f.type)[:9]) for f in expected.schema
    ]

    def sort_rows(table):
        return sorted(
            _to_tuples(table),
            key=lambda row: [
                str(value) for value in row if not isinstance(value, float)
            ],
        )

    def with_float_tolerance(row):
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == with_float_tolerance(expected_row)


def read_text_output(folder) -> str:
    """Concatenate the part files of a text output in filename order."""
    return "".join(path.read_text() for path in sorted(Path(folder).glob("part-*")))
