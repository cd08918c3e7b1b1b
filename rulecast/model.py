"""Plain descriptions of an enrichment job: rules, raw sources and entity types."""

from __future__ import annotations

from dataclasses import dataclass, field


class RuleSetError(ValueError):
    """A rule set that cannot be used; the message names the offending rule."""


@dataclass(frozen=True)
class Rule:
    """One derived attribute: ``name`` is the output column, ``expression`` Spark SQL
    over profile columns and earlier rule names, ``sources`` the tables it needs."""

    name: str
    expression: str
    sources: tuple[str, ...] = ()


@dataclass(frozen=True)
class Source:
    """A raw source table joined to entities through links.

    ``version_column``: when set, only the newest version of every id counts.
    ``order_by``: columns deciding which linked record wins a profile column;
    the id column is always the last tie-breaker.
    """

    table: str
    id_column: str = "raw_id"
    version_column: str | None = None
    order_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Entity:
    """An entity type: its inventory table, the sources its rules declare and the rules."""

    name: str
    inventory: str
    rules: tuple[Rule, ...]
    sources: tuple[str, ...] = field(default=())
    id_column: str = "entity_id"
