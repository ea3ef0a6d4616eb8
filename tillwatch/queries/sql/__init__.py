"""Reference implementations of the queries in plain DuckDB SQL.

The statements are written for clarity, not for scale, and share no code with the Spark plans.
The tests compare their results. Each file is a single SELECT over a data directory's tables.
A ``-- uses: a, b`` line declares dependencies on other files, which are referenced as tables.
"""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses: "


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build a standalone SQL statement with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(", "):
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
