"""DuckDB reference queries that compute the jobs' expected outputs from the input tables.

Each file is named after the table it computes. A ``-- uses: a, b`` line declares dependencies on
other files, which are included as CTEs. The tests compare job outputs against these queries.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the tables that have a reference query."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained query for the named table, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)", query, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, query)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
