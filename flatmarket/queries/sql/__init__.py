"""Brute-force reference implementations of the queries, written in DuckDB SQL over the input tables.

Each file contains one SELECT and is named after its result. An optional first line, ``-- uses: a, b``, declares
its dependencies: the other files that it references as tables.
"""

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    return sorted(
        file.name[:-4]
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the SQL statement for the named query, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = (
            resources.files(__name__)
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
