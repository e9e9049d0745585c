"""Test helpers for building small tables and comparing results."""

import math
import re
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starmart.functions.labels import MONTHS, WEEKDAYS
from starmart.model import CALENDAR, EXPORT_LINES, MART_TABLES, MONEY, RAW_TABLES, Table
from starmart.plans.load.upkeep import OLD_CALENDAR
from starmart.sql_definitions import SqlDefinitions

OLDER_CALENDAR = Table(OLD_CALENDAR, dict(list(CALENDAR.types.items())[:-2]))
ALL_TABLES = (*MART_TABLES, *RAW_TABLES, EXPORT_LINES, OLDER_CALENDAR)
DEFINITIONS = SqlDefinitions()

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    MONEY: pa.decimal128(15, 2),
}


def write_table(path, table, rows):
    """Write tuples or dicts to a single Parquet file, filling omitted values with null."""
    schema = pa.schema({column: ARROW_TYPES[t] for column, t in table.types.items()})
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, rows_by_table):
    """Write every table to ``folder``; tables missing from ``rows_by_table`` are empty."""
    for table in ALL_TABLES:
        write_table(
            Path(folder) / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(folder)


def day_key(day):
    return day.year * 10000 + day.month * 100 + day.day


def calendar_row(day):
    quarter = (day.month + 2) // 3
    parts = (day_key(day), day, day.year, day.month, day.day, quarter)
    names = (WEEKDAYS[day.weekday()], MONTHS[day.month - 1])
    return (*parts, *names, f"{(quarter + 1) // 2}º Semestre", f"{quarter}º Trimestre")


def days_from(start_date, count):
    return [start_date + timedelta(offset) for offset in range(count)]


def make_fact(
    key,
    customer=1,
    product=1,
    store=1,
    day=date(2021, 1, 4),
    sold=1,
    returned=0,
    price=10,
    cost=6,
):
    """Build a fact table row with internally consistent measures."""
    price = Decimal(price)
    cost = Decimal(cost)
    net_qty = sold - returned
    keys = (key, customer, product, store, day and day_key(day))
    amounts = (
        sold * price,
        returned * price,
        net_qty * price,
        net_qty * cost,
        net_qty * (price - cost),
    )
    return (*keys, sold, returned, net_qty, price, cost, *amounts)


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(folder) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')")
    return connection


def query_duckdb(folder, sql):
    return connect_duckdb(folder).sql(sql).fetchall()


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted by their non-float values."""
    return in_order(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_as_strings(df, *columns):
    """Collect rows as space-separated strings, preserving the DataFrame's order."""
    return [" ".join(map(str, row)) for row in df.select(*columns or "*").collect()]


def in_order(rows):
    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, folder, sql, ordered=False):
    """Assert that ``df`` matches the schema and rows of ``sql`` run on the tables in ``folder``."""
    expected = connect_duckdb(folder).sql(sql)
    duckdb_to_spark_types = {"varchar": "string", "integer": "int"}
    types = [
        duckdb_to_spark_types.get(name := str(t).lower(), name) for t in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    normalize = list if ordered else in_order
    assert_same_rows(
        normalize(map(tuple, df.collect())), normalize(expected.fetchall())
    )


def assert_matches_definition(df, folder, name):
    assert_matches_sql(df, folder, DEFINITIONS.statement(name))


def file_listing(folder):
    """Map each file under ``folder`` to its size and modification time."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def capture_query_plans(spark, action):
    """Run ``action`` and return the final plan of each query as a list of node descriptions."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            query.executionId()
            for query in _iter_scala_seq(status_store.executionsList())
        }

    prior_ids = get_execution_ids()
    action()
    graphs = (
        status_store.planGraph(exec_id)
        for exec_id in sorted(get_execution_ids() - prior_ids)
    )
    return [
        [node.desc() for node in _iter_scala_seq(graph.allNodes())] for graph in graphs
    ]


def count_plan_nodes(plans, pattern):
    return sum(bool(re.match(pattern, node)) for plan in plans for node in plan)


def _iter_scala_seq(sequence):
    return (sequence.apply(index) for index in range(sequence.size()))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
