"""Reference SQL for the operators, in the DuckDB dialect.

Each file states, independently of the DataFrame code, what one query returns over the tables
registered as views under their own names (``feed_actions``, ``message_actions``,
``report_requests``, ``report_archive``). The tests run both and compare the rows. ``$as_of``
stands for the run date and is filled in by ``load``.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources
from string import Template


class SqlFolder:
    """The ``.sql`` files of one package."""

    def __init__(self, package: str):
        self.package = package

    def names(self) -> list[str]:
        return sorted(
            p.name[: -len(".sql")]
            for p in resources.files(self.package).iterdir()
            if p.name.endswith(".sql")
        )

    def load(self, name: str, as_of: dt.date | str | None = None) -> str:
        text = resources.files(self.package).joinpath(f"{name}.sql").read_text()
        return Template(text).safe_substitute(as_of=str(as_of) if as_of is not None else "")


_FOLDER = SqlFolder(__name__)


def names() -> list[str]:
    """Every operator with a reference query."""
    return _FOLDER.names()


def load(name: str, as_of: dt.date | str | None = None) -> str:
    """The reference query ``name`` with the run date filled in."""
    return _FOLDER.load(name, as_of)
