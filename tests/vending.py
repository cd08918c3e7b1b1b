"""A small park of vending machines, made up for the tests: machines, their repair orders
and counter readings, and three rules with results worked out by hand."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rulecast.model import Rule, Source

MACHINES, REPAIRS, READINGS = "machine", "repair_order", "counter_reading"
SOURCES = {REPAIRS: Source(REPAIRS), READINGS: Source(READINGS)}
DECLARED = (MACHINES, REPAIRS, READINGS)

MACHINE_ROWS = [("m1", "north hall", 2019, "20260301"), ("m2", "library", 2024, "20260301"), ("m3", "north hall", 2021, "20260301")]
REPAIR_ROWS = [("r-10", "coin slot", 240), ("r-11", "NULL", 35), ("r-12", "cooling", None)]
READING_ROWS = [("c1", 900, "full"), ("c2", 40, "low"), ("c3", 310, None)]
LINKS = [("m1", REPAIRS, "r-10"), ("m1", READINGS, "c1"), ("m2", REPAIRS, "r-11"), ("m2", READINGS, "c2"), ("m3", READINGS, "c3")]

RULES = [
    Rule("wear", "CASE WHEN repair_order_cost >= 200 THEN 'worn' WHEN repair_order_part IS NOT NULL THEN 'used' ELSE 'fresh' END", DECLARED),
    Rule("action", "CASE WHEN wear = 'worn' AND counter_reading_sales > 500 THEN 'replace' WHEN counter_reading_stock = 'low' THEN 'refill' ELSE 'none' END", DECLARED),
    Rule("age", "2026 - machine_built", (MACHINES,)),
]
NAMES = [r.name for r in RULES]
EXPECTED = {"m1": ("worn", "replace", 7), "m2": ("used", "refill", 2), "m3": ("fresh", "none", 5)}


def tables(spark: SparkSession, machines=MACHINE_ROWS, repairs=REPAIR_ROWS, readings=READING_ROWS, links=LINKS):
    return (spark.createDataFrame(machines, "entity_id string, place string, built int, dt string"),
            spark.createDataFrame(links, "entity_id string, source string, raw_id string"),
            {REPAIRS: spark.createDataFrame(repairs, "raw_id string, part string, cost int"),
             READINGS: spark.createDataFrame(readings, "raw_id string, sales int, stock string")})
