"""Times are wall-clock times: the session's time zone changes no result."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulecast.plans import profile_audits, store_jobs
from rulecast.streaming import arrivals

from .compare import spark_rows

ZONES = ("UTC", "America/Los_Angeles", "Asia/Kolkata")


@pytest.mark.parametrize("query", [store_jobs.late_publications, profile_audits.stale_records, profile_audits.source_freshness,
                                   profile_audits.changed_entity_profiles, arrivals.link_arrivals_hourly])
def test_same_rows_in_every_zone(spark, sf001, query):
    results = []
    try:
        for zone in ZONES:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = query(spark, sf001)
            results.append(spark_rows(df.select(*[
                F.col(f.name).cast("string") if isinstance(f.dataType, T.TimestampType) else f.name for f in df.schema])))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
