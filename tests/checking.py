"""Test helpers for comparing results and computing expected values without Spark."""

import gzip
import json
import re
from collections.abc import Collection

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tillhouse import plain_sql
from tillhouse.extract import TABLES


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple):
        return [
            (value is not None, round(value, 3) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a float tolerance for differences in summation order."""
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-6) if isinstance(v, float) else v
                for v in expected_row
            )


class DuckDBReference:
    """An extract loaded into DuckDB for computing reference results."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.database = duckdb.connect()
        for table_name in TABLES:
            self.database.execute(
                f"CREATE TABLE {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )

    def rows(self, sql: str) -> list[tuple]:
        return self.database.execute(sql).fetchall()

    def result(
        self, query_name: str, given: Collection[str] = ()
    ) -> tuple[list[str], list[tuple]]:
        """Run the named query from its SQL file and return the column names and rows."""
        cursor = self.database.execute(plain_sql.statement(query_name, given))
        return [column[0] for column in cursor.description], cursor.fetchall()

    def store(
        self, query_name: str, *, table: str | None = None, given: Collection[str] = ()
    ) -> None:
        """Materialize the named query as a table."""
        self.database.execute(
            f"CREATE OR REPLACE TABLE {table or query_name} AS {plain_sql.statement(query_name, given)}"
        )

    def landed_records(self) -> dict[str, list[str]]:
        """Return the non-blank lines of each archived landing file."""
        return {
            file["source_file"]: [
                line
                for line in re.split(
                    "\r\n|\n|\r",
                    gzip.decompress(file["gzip_bytes"]).decode(errors="replace"),
                )
                if line.strip(" \t")
            ]
            for file in pq.read_table(
                f"{self.data_dir}/landing_files.parquet"
            ).to_pylist()
        }

    def loadable_records(self) -> list[tuple[str, int, str]]:
        """Return (source file, row number, text) for each record, skipping files that contain invalid JSON."""
        return [
            (source_file, row_number, record)
            for source_file, records in self.landed_records().items()
            if all(map(is_json, records))
            for row_number, record in enumerate(records, 1)
        ]


def is_json(text: str | None) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return False
    return True


def get_json_text(value, *path: str) -> str | None:
    """Extract the field at ``path`` from parsed JSON as text, matching the staging layer."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def get_final_plan(rows: DataFrame, capsys) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    rows.collect()
    rows.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]
