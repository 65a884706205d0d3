"""Reference SQL of the jobs whose result SQL can state, for checking them on another engine.

Each ``<name>.sql`` file in ``sql/`` computes what the job of the same name returns, over views
named after the input tables.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("churnwise.plans.sql").iterdir()
                  if p.name.endswith(".sql"))


def sql_text(name: str) -> str:
    return resources.files("churnwise.plans.sql").joinpath(f"{name}.sql").read_text()
