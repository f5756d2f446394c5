"""Reference SQL (DuckDB dialect) for the named jobs, used to test them.

``sql/layers.sql`` restates the pipeline layers as common table expressions
over views named like the source tables; ``sql/<job>.sql`` is the final query
of one job. The reference text is written from the jobs' definitions, not
generated from the Spark code, so agreement between the two is evidence.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "legwise.plans.sql"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(name).read_text(encoding="utf-8")


def reference_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(_PACKAGE).iterdir() if p.name.endswith(".sql") and p.name != "layers.sql"
    )


def with_layers(final: str) -> str:
    """A final query over the reference layers as one DuckDB statement."""
    final = final.lstrip()
    if final[:4].upper() == "WITH":
        final = ",\n" + final[4:].lstrip()
    return "WITH\n" + _read("layers.sql").rstrip() + "\n" + final


def reference_sql(name: str) -> str:
    """Full DuckDB statement computing job ``name``."""
    return with_layers(_read(f"{name}.sql"))


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in reference_names()}
