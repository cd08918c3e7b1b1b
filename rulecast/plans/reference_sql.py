"""DuckDB statements stating what the enrichment queries return.

They run over the input tables registered as views under their own names and
serve as independent checks of the Spark plans. Shared parts (the records
merged per entity, the device profile, the consumer view) are separate
statements bound as common table expressions by ``compose``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
# Statements live beside the code of their query: batch plans here, streaming jobs in ../streaming.
_FOLDERS = (_HERE, _HERE.parent / "streaming")

PROFILE = (("merged", "linked_records"), ("profile", "device_profile"))
CONSUMER = PROFILE + (("cv", "consumer_view"),)
CONTEXT = CONSUMER + (("bc", "business_context"),)


@cache
def statement(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(f"no statement {name}.sql")


def compose(bindings, name: str) -> str:
    """``name``.sql with each (alias, statement) binding in scope, in order. A
    statement starting with a comma continues the list of bindings."""
    ctes = ",\n".join(f"{alias} AS (\n{statement(s)}\n)" for alias, s in bindings)
    tail = statement(name).lstrip()
    while tail.startswith("--"):
        tail = tail.split("\n", 1)[1].lstrip()
    return f"WITH {ctes}\n{tail}"


def on_profile(name: str) -> str:
    """``name``.sql evaluated with ``profile`` bound to the device profile."""
    return compose(PROFILE, name)
