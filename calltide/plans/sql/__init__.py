"""What the plans return, stated a second time in plain DuckDB SQL so that the two can be compared.

Each file is one query over the input tables. A line ``-- needs: a, b`` lets it read the results of
other files as tables of those names. The statements aim to be obvious, not fast.
"""

from __future__ import annotations

from importlib import resources

_DEPENDENCY_PREFIX = "-- needs:"


def has_query(name: str) -> bool:
    """Whether there is a query of that name. Plans that draw at random or estimate have none."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def resolve_steps(name: str) -> dict[str, str]:
    """The query of that name, preceded by all that it builds on, in an order in which they can run."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ordered: dict[str, str] = {}
    for line in text.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for needed in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                ordered |= resolve_steps(needed.strip())
    return ordered | {name: text}


def build_statement(name: str) -> str:
    """The query of that name as a single, self-contained statement."""
    parts = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text})"
        for step, text in resolve_steps(name).items()
    )
    return f"WITH {parts}\nSELECT * FROM {name}"
