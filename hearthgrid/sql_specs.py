"""Reference DuckDB SQL that defines the expected result of each query for the tests.

Each spec is a .sql file next to its query. Specs favor clarity over scalability, using cross joins, unpartitioned
windows and recursion. A line `-- uses: a, b` makes the results of other files available as CTEs.
"""

import re
from pathlib import Path


def load_sql_specs() -> dict[str, str]:
    """Return a self-contained statement per .sql file, keyed by name. Input tables must be registered by name."""
    specs = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = re.findall(
            r"\w+", "".join(re.findall(r"^-- uses:(.*)$", specs[name], re.MULTILINE))
        )
        return list(
            dict.fromkeys(
                spec_name
                for dep in direct_deps
                for spec_name in [*resolve_dependencies(dep), dep]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS MATERIALIZED (\n{specs[dep]})"
            for dep in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{specs[name]})" if ctes else specs[name]

    return {name: build_statement(name) for name in specs}
