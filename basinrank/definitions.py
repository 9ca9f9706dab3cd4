"""Independent reference implementations of the jobs, as DuckDB SQL over the input tables with default settings.

Each ``sql/<name>.sql`` file contains one SELECT. A ``-- uses: a, b`` line declares the other queries it depends
on. The queries document each job's semantics, and the tests compare job output against them.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


def sql_definitions() -> dict[str, str]:
    """Return each query by name, with its transitive dependencies inlined as CTEs."""
    queries = {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        lines = [
            line.removeprefix(_USES_PREFIX)
            for line in queries[name].splitlines()
            if line.startswith(_USES_PREFIX)
        ]
        direct_deps = [dep.strip() for line in lines for dep in line.split(",")]
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in [*resolve_dependencies(dep), dep]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{queries[cte]}\n)"
            for cte in [*resolve_dependencies(name), name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in queries}
