"""End-to-end jobs over a folder of named tables.

Some jobs come with a ``<query>.sql`` file beside their code: DuckDB SQL over
the same tables (registered as views under their table names) that states the
expected result. The tests compare the jobs with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The expected-result SQL stored beside the jobs as ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    """Every expected-result SQL of the jobs, keyed by query name."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text(encoding="utf-8")
    return out
