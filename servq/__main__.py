"""``python -m servq EXPORTS STORE [DATE]``: the daily service report of one run date, stored and printed."""

from __future__ import annotations

import argparse
import datetime as _dt

from pyspark.sql import SparkSession

from .plans.daily import ReportStore, daily_service_report
from .sources.tables import Tables, default_run_date


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="servq", description="Compute and store the daily service report.")
    parser.add_argument("exports", help="folder of the daily exports")
    parser.add_argument("store", help="folder that keeps the reports and the metric log")
    parser.add_argument("date", nargs="?", type=_dt.date.fromisoformat, help="run date; the day after the newest export by default")
    given = parser.parse_args(arguments)
    tables = Tables(SparkSession.builder.appName("servq").getOrCreate(), given.exports)
    values = daily_service_report(tables, given.date or default_run_date(tables), ReportStore(given.store))
    for row in values.orderBy("report", "field").collect():  # 90 values
        print(row.stat_date, row.report, row.field, row.value, sep="\t")


if __name__ == "__main__":
    main()
