"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each ``<name>.sql`` file reads the input tables as views named after them
(reviews, review_pages, sentiment, ...). The SQL is an independent
formulation used by the tests to check the Spark jobs; it is not executed
by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources

_PARTS_DIR = "parts"


def _part(name: str) -> str:
    return resources.files(__name__).joinpath(_PARTS_DIR, f"{name}.sql").read_text()


def expand(text: str) -> str:
    """Expand the shared CTE parts (``{{counted_pages}}``, ...) in a SQL text."""
    for part in ("counted_pages", "fetched_records", "review_day", "obt"):
        text = text.replace(f"{{{{{part}}}}}", _part(part))
    return text


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``, with shared CTE parts expanded."""
    return expand(resources.files(__name__).joinpath(f"{name}.sql").read_text())


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
