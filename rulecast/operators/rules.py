"""Ordered SQL rules: loading, validation and evaluation.

Rules are trusted configuration: each one is a Spark SQL expression evaluated on
one profile row, and may read the results of earlier rules of its entity type.
They are applied one projection per rule, in position order, so a rule that
overwrites a column is seen by every later rule. Catalyst collapses the chain
into one projection when it runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import Rule, RuleSetError

OK = "ok"
DUPLICATE = "duplicate_name"
RESERVED = "reserved_name"
UNRESOLVED = "unresolved"
NOT_SCALAR = "not_scalar"


def load_rule_sets(rules_df: DataFrame) -> dict[str, list[Rule]]:
    """Entity type -> its rules in position order.

    The rule table is configuration of fixed, small size (a handful of rows per
    entity type); it is collected to build the plan, never data rows.
    """
    rows = (
        rules_df.dropDuplicates(["entity_type", "position"])
        .select("entity_type", "position", "name", "rule", "sources")
        .orderBy("entity_type", "position")
        .collect()
    )
    out: dict[str, list[Rule]] = {}
    for r in rows:
        out.setdefault(r["entity_type"], []).append(
            Rule(r["name"], r["rule"], tuple(r["sources"] or ()))
        )
    return out


def load_rules(rules_df: DataFrame, entity_type: str) -> list[Rule]:
    return load_rule_sets(rules_df.where(F.col("entity_type") == entity_type)).get(entity_type, [])


def required_sources(rules: Iterable[Rule]) -> list[str]:
    """Distinct declared tables in first-mention order; the first is the inventory."""
    seen: list[str] = []
    for r in rules:
        for s in r.sources:
            if s not in seen:
                seen.append(s)
    return seen


def _is_not_scalar(df: DataFrame, expression: str) -> bool:
    """True when the expression is a generator or an aggregate.

    A projection accepts both, silently multiplying or collapsing rows, but a
    filter rejects them with distinct error conditions. Window expressions are
    rejected by filters for another reason and count as scalar.
    """
    try:
        df.where(F.expr(f"(({expression}) IS NULL) OR TRUE")).schema
    except AnalysisException as e:
        cond = e.getCondition() or ""
        return cond.startswith("UNSUPPORTED_GENERATOR") or cond == "INVALID_WHERE_CONDITION"
    return False


def check_rules(
    profile: DataFrame, rules: Sequence[Rule], reserved: Iterable[str] = ()
) -> list[str]:
    """Status of each rule, first failure wins: duplicate name, reserved name,
    unresolved text (including forward references), not scalar, else ok.

    Only analysis runs here; no Spark job is started.
    """
    names = [r.name for r in rules]
    taken = set(reserved) | set(profile.columns)
    statuses = []
    df = profile
    for r in rules:
        if names.count(r.name) > 1:
            statuses.append(DUPLICATE)
        elif r.name in taken:
            statuses.append(RESERVED)
        else:
            try:
                df.select(F.expr(r.expression).alias(r.name)).schema
            except (AnalysisException, ParseException):
                statuses.append(UNRESOLVED)
            else:
                statuses.append(NOT_SCALAR if _is_not_scalar(df, r.expression) else OK)
        # later rules may reference this name whatever its status
        try:
            df = df.withColumn(r.name, F.expr(r.expression))
        except (AnalysisException, ParseException):
            df = df.withColumn(r.name, F.lit(None))
    return statuses


def validate_rules(profile: DataFrame, rules: Sequence[Rule], reserved: Iterable[str] = ()) -> None:
    """Raise RuleSetError naming the first rule that is not ok."""
    for rule, status in zip(rules, check_rules(profile, rules, reserved)):
        if status != OK:
            raise RuleSetError(f"rule {rule.name!r} rejected: {status}")


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one column per rule, in order; each rule sees all earlier results."""
    for r in rules:
        try:
            df = df.withColumn(r.name, F.expr(r.expression))
        except (AnalysisException, ParseException) as e:
            raise RuleSetError(f"rule {r.name!r} does not resolve: {e}") from e
    return df
