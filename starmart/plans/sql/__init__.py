"""DuckDB SQL stating what the jobs return, over the raw tables as views.

``chain.sql`` holds the bronze, silver and gold steps as common table
expressions; each ``<job>.sql`` file is the final query of one job and is
appended to the chain. Tests run these statements with DuckDB and compare
their rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_CHAIN = "chain"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def job_names() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != _CHAIN)


def statement(job: str) -> str:
    """Complete DuckDB statement for ``job``: the shared chain followed by its final query."""
    return _read(_CHAIN).rstrip().rstrip(",") + "\n" + _read(job)


def keyed_statement(name: str) -> str:
    """Statement of a keyless view of a job whose own output carries open surrogate keys.

    ``named/fact_by_name.sql`` is the fact with natural keys in place of
    surrogate keys; ``named/dimension_members.sql`` lists every dimension's
    members.
    """
    text = resources.files(__name__).joinpath("named", f"{name}.sql").read_text(encoding="utf-8")
    return _read(_CHAIN).rstrip().rstrip(",") + "\n" + text


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in job_names()}
