"""rulecast: rule-driven entity enrichment on Spark.

Merge raw records linked to inventory entities into one deterministic profile
per entity, derive business attributes from it with ordered SQL rules, store the
attributes as key-value rows, and publish the inventory with them attached.
"""

from .model import Entity, Rule, RuleSetError, Source

__all__ = ["Entity", "Rule", "RuleSetError", "Source"]
