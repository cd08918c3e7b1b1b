"""Reading rules the way Spark does: which columns an expression names, and the branches of a CASE.

Both come from Spark's own parser, so quoted text, nested expressions and unusual spelling are
understood as they are when the rule runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

from ..model import Rule


def _parsed(spark: SparkSession, expression: str):
    return spark._jsparkSession.sessionState().sqlParser().parseExpression(expression)


def _each(items) -> Iterator:
    return map(items.apply, range(items.size()))


def _names(node, own: frozenset[str] = frozenset()) -> Iterator[str]:
    """First parts of the names in an expression, in lower case, but for the arguments (``own``) of its lambda functions."""
    if node.nodeName() == "LambdaFunction":
        arguments = frozenset(a.nameParts().apply(0).lower() for a in _each(node.arguments()))
        yield from _names(node.function(), own | arguments)
    elif node.nodeName() in ("UnresolvedAttribute", "UnresolvedNamedLambdaVariable"):
        name = node.nameParts().apply(0).lower()
        if name not in own:
            yield name
    else:
        for child in _each(node.children()):
            yield from _names(child, own)


def named_columns(spark: SparkSession, expression: str, columns: Sequence[str]) -> list[str]:
    """Those of ``columns`` that ``expression`` names, in any case, in their own order."""
    named = set(_names(_parsed(spark, expression)))
    return [c for c in columns if c.lower() in named]


def rule_inputs(spark: SparkSession, rules: Sequence[Rule], columns: Sequence[str]) -> dict[str, list[str]]:
    """Per rule, the profile ``columns`` that it depends on, by itself or through earlier rules."""
    inputs: dict[str, list[str]] = {}
    for rule in rules:
        named = {x for c in named_columns(spark, rule.expression, [*columns, *inputs]) for x in inputs.get(c, [c])}
        inputs[rule.name] = [c for c in columns if c in named]
    return inputs


def case_conditions(spark: SparkSession, expression: str) -> list[str]:
    """The conditions of the outermost CASE, in text order; none if the expression isn't a CASE.

    ``CASE x WHEN 1`` gives the condition that x equals 1.
    """
    parsed = _parsed(spark, expression)
    if parsed.nodeName() != "CaseWhen":
        return []
    return [branch._1().sql() for branch in _each(parsed.branches())]
