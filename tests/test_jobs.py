"""The ELT and snapshot jobs on small hand-built sources."""

import datetime as dt

import pytest

from starmart.jobs.elt import QualityCheckFailed, elt_job
from starmart.plans.schemas import SOURCE_SCHEMAS
from starmart.session import fresh_dir
from starmart.sources.tables import TableStore

RUN_DATE = dt.date(2025, 1, 11)
RUN_TS = dt.datetime(2025, 1, 10, 21, 0)


class DictSource:
    """A source of named DataFrames."""

    def __init__(self, tables):
        self.tables = tables

    def list_tables(self):
        return sorted(self.tables)

    def read(self, name):
        return self.tables[name]


def _source(spark, clean: bool):
    # Made-up travel rows; the unclean variant departs after the run date, outside the calendar.
    rows = {
        "aircrafts": [("Jet", "J1", "JJ1", "0737")],
        "airlines": [(1, "Air", "ID", "AI", "AIR", None)],
        "airports": [(1, "Hub", "City", 1.0, 1.0), (2, "Spoke", "Town", 2.0, 2.0)],
        "customers": [(7, " Ann ", "0012", "f", dt.date(1990, 1, 1), "Indonesia", 62)],
        "hotel": [(10, "Inn", "Road 1", "City", "ID", 7.5)],
        "flight_bookings": [(100, 7, "AI1", 1, "0737", 1, 2, "10:00:00", dt.date(2024, 5, 1) if clean else dt.date(2030, 1, 1),
                             "2h", "economy", "1A", 500)],
        "hotel_bookings": [(100, 7, 10, dt.date(2024, 5, 1), dt.date(2024, 5, 3), 900, True)],
    }
    return DictSource({t: spark.createDataFrame(rows[t], SOURCE_SCHEMAS[t]) for t in rows})


def test_failed_check_raises_after_the_report_is_written(spark):
    root = fresh_dir(spark, "elt-test")
    with pytest.raises(QualityCheckFailed, match="fact_flight_bookings.departure_date foreign_key"):
        elt_job(spark, _source(spark, False), RUN_DATE, RUN_TS, root)
    assert TableStore(spark, f"{root}/mart").read("quality_report").count() == 47
