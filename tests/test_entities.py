"""Enrichment of another entity type: customers, with their orders and events
as raw sources and numeric ids, checked against a DuckDB statement."""

from pyspark.sql import functions as F

from rulecast.model import Entity, Rule, Source
from rulecast.plans.entities import enrich
from rulecast.sources.tables import Catalog

from .compare import assert_same

RULES = (
    Rule("tier", "CASE WHEN orders_o_orderpriority IN ('1-URGENT', '2-HIGH') OR orders_o_orderstatus = 'O' "
                 "THEN 'Expedite' WHEN orders_o_orderpriority RLIKE '(?i)(medium)|(low)' THEN 'Standard' "
                 "ELSE 'Other' END", ("customer", "orders")),
    Rule("attention", "CASE WHEN tier = 'Expedite' THEN 'High' WHEN tier = 'Standard' THEN 'Medium' "
                      "ELSE 'Undefined' END", ()),
    Rule("signal", "coalesce(events_event_type, 'none')", ("customer", "events")),
    Rule("spend_band", "CAST(floor(customer_c_acctbal / 1000) AS INT)", ("customer",)),
)

EXPECTED = """
WITH links AS (
  SELECT DISTINCT o_custkey AS entity_id, 'orders' AS source, o_orderkey AS raw_id FROM orders WHERE o_custkey IS NOT NULL
  UNION SELECT DISTINCT user_id, 'events', event_id FROM events WHERE user_id IS NOT NULL
), ev AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts DESC) = 1),
j AS (
  SELECT l.entity_id, l.raw_id, o.o_orderpriority AS p, o.o_orderstatus AS s, e.event_type AS t
  FROM links l
  LEFT JOIN orders o ON l.source = 'orders' AND l.raw_id = o.o_orderkey
  LEFT JOIN ev e ON l.source = 'events' AND l.raw_id = e.event_id
), m AS (
  SELECT entity_id,
         arg_min(p, raw_id) FILTER (WHERE p IS NOT NULL) AS p,
         arg_min(s, raw_id) FILTER (WHERE s IS NOT NULL) AS s,
         arg_min(t, raw_id) FILTER (WHERE t IS NOT NULL) AS t
  FROM j GROUP BY entity_id
), w AS (
  SELECT c.c_custkey AS entity_id,
         CASE WHEN p IN ('1-URGENT', '2-HIGH') OR s = 'O' THEN 'Expedite'
              WHEN regexp_matches(p, '(?i)(medium)|(low)') THEN 'Standard' ELSE 'Other' END AS tier,
         coalesce(t, 'none') AS signal,
         CAST(floor(c.c_acctbal / 1000) AS INT) AS spend_band
  FROM customer c JOIN m ON c.c_custkey = m.entity_id
)
SELECT entity_id, tier,
       CASE WHEN tier = 'Expedite' THEN 'High' WHEN tier = 'Standard' THEN 'Medium' ELSE 'Undefined' END AS attention,
       signal, spend_band
FROM w
"""


def test_customer_enrichment(spark, sf001, duck):
    catalog = Catalog(spark, sf001)
    orders, events = catalog("orders"), catalog("events")
    links = (orders.where("o_custkey IS NOT NULL").selectExpr("o_custkey AS entity_id", "'orders' AS source", "o_orderkey AS raw_id")
             .unionByName(events.where("user_id IS NOT NULL").selectExpr("user_id AS entity_id", "'events' AS source", "event_id AS raw_id"))
             .distinct())
    sources = {"orders": Source("orders", id_column="o_orderkey"),
               "events": Source("events", id_column="event_id", version_column="ts")}
    entity = Entity("customer", "customer", RULES, id_column="c_custkey")
    result = enrich(catalog, entity, links, sources)
    assert_same(result.wide.select("entity_id", "tier", "attention", "signal", "spend_band"), duck(sf001), EXPECTED)
    assert result.key_values.count() == result.wide.count() * len(RULES)
    assert result.consumer.columns[:2] == ["entity_id", "c_name"]


def test_repeated_inventory_ids(spark, sf001):
    catalog = Catalog(spark, sf001)
    customers = catalog("customer")
    # a second, older snapshot of every customer with another balance (made up for the test)
    two = customers.withColumn("snap", F.lit(2)).unionByName(
        customers.withColumn("snap", F.lit(1)).withColumn("c_acctbal", F.lit(-5000000.0)))
    catalog = catalog.with_table("customer", two)
    orders = catalog("orders")
    links = orders.selectExpr("o_custkey AS entity_id", "'orders' AS source", "o_orderkey AS raw_id").distinct()
    entity = Entity("customer", "customer", RULES[:2] + RULES[3:], sources=("customer", "orders"), id_column="c_custkey")
    sources = {"orders": Source("orders", id_column="o_orderkey")}
    result = enrich(catalog, entity, links, sources, inventory_order="snap")
    n_linked = result.wide.count()
    assert result.wide.select("entity_id").distinct().count() == n_linked      # rules once per entity
    assert result.consumer.count() == 2 * n_linked                              # attributes on every row
    assert result.wide.where(F.col("spend_band") <= -5000).count() == 0         # newest snapshot's balance
