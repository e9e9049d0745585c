"""A view of a mart filtered to a report's date range."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import CALENDAR, FACTS, Table, TableSource
from starmart.operators.lookup import lookup
from starmart.sources.snapshots import Snapshot, open_snapshot


class DateRange:
    """A table source limiting the calendar and facts to ``since`` through ``until``, inclusive.

    Partitions for other years are pruned without being listed or opened. Within a year, and for
    facts that are not partitioned by year, data skipping relies on Parquet statistics.
    """

    def __init__(self, mart: Snapshot, since: date | None, until: date | None):
        self._days = mart.read(CALENDAR).filter(
            f"data BETWEEN DATE '{since or date.min}' AND DATE '{until or date.max}'"
        )
        key_bounds = (
            F.zeroifnull(agg_func(CALENDAR.key)) for agg_func in (F.min, F.max)
        )
        self._first, self._last = self._days.agg(*key_bounds).first()
        years = {
            None,
            *map(str, range(self._first // 10_000, self._last // 10_000 + 1)),
        }
        self._mart = mart.keeping(
            FACTS, lambda partition: partition.get("ano") in years
        )

    def read(self, table: Table) -> DataFrame:
        if table is CALENDAR:
            return self._days
        if table is not FACTS:
            return self._mart.read(table)
        facts = self._mart.read(FACTS).filter(
            F.col(CALENDAR.key).between(self._first, self._last)
        )
        matched_facts = lookup(
            facts, self._days, CALENDAR.key, spread_by=FACTS.key, how="semi"
        )
        return matched_facts.select(FACTS.columns)


def open_date_range(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    until: date | None = None,
) -> TableSource:
    """Open the latest mart snapshot at ``location``, filtered by date if either bound is given."""
    mart = open_snapshot(spark, location)
    return DateRange(mart, since, until) if since or until else mart
