import os

from helpers import assert_same_rows, duck
from sightline.plans import reports

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "sightline", "operators")


def sql(name):
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def test_interval_stats_matches_sql(spark, sf001):
    got = reports.interval_stats_job(spark, sf001)
    assert got.columns == ["bucket", "name", "environment", "avg_rssi", "min_rssi", "max_rssi", "count"]
    assert_same_rows(got, duck(sf001, sql("interval_stats")), ordered=True)
