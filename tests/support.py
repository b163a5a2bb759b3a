"""Helpers for building small inputs and comparing results."""

import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def add_parquet_file(directory, table):
    """Write `table` to a new Parquet file in `directory` and return the directory as a string."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, f"{directory}/{uuid.uuid4().hex}.parquet")
    return str(directory)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_tuples(df):
    """Collect a DataFrame as tuples sorted by value, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def _to_comparable_rows(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]

    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def assert_same_rows(result_df, expected):
    """Assert that a DataFrame equals an Arrow table, ignoring row order and rounding errors."""
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    tolerances = [
        1e-6 if dtype == pa.float32() else 1e-9 for dtype in actual.schema.types
    ]
    for actual_row, expected_row in zip(
        _to_comparable_rows(actual), _to_comparable_rows(expected)
    ):
        for value, expected_value, tolerance in zip(
            actual_row, expected_row, tolerances
        ):
            if isinstance(value, float) and expected_value is not None:
                assert math.isclose(
                    value, expected_value, rel_tol=tolerance, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert value == expected_value, (actual_row, expected_row)


def assert_plausible_count(count, trials, probability):
    """Assert that `count` is within five standard deviations of the binomial mean."""
    tolerance = 5 * math.sqrt(trials * probability * (1 - probability))
    assert abs(count - trials * probability) <= tolerance, (count, trials, probability)
