"""Reference SQL, in the DuckDB dialect, for the building-step queries and the backfills.

Same conventions as ``dailypulse.operators.sql``: views named after the tables, ``$as_of`` for
the run date.
"""

from __future__ import annotations

import datetime as dt

from dailypulse.operators.sql import SqlFolder

_FOLDER = SqlFolder(__name__)


def names() -> list[str]:
    """Every building step or job with a reference query."""
    return _FOLDER.names()


def load(name: str, as_of: dt.date | str | None = None) -> str:
    """The reference query ``name`` with the run date filled in."""
    return _FOLDER.load(name, as_of)
