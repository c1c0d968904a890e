"""DuckDB reference queries for validating plan results on small datasets."""

from __future__ import annotations

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"


def defined_plans() -> list[str]:
    """List the plans that have a reference query."""
    names = (file.name for file in _SQL_FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def sql_definition(name: str) -> str:
    """Return a plan's reference query, expanding each ``{{part}}`` from ``parts/<part>.sql``."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: sql_definition(f"parts/{match[1]}"), template
    )
