"""Reference DuckDB SQL for cross-checking the results of the built-in queries.

The statements favour readability over performance: they join raw rows, use unpartitioned windows
and share no code with the operators. A file can select from another by using its name as a table.
"""

from __future__ import annotations

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load the SQL files here and in ``extra_folders``, keyed by name, with dependencies as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.glob("*.sql")
    }

    def resolve_cte_order(name: str) -> list[str]:
        deps = [
            source
            for source in _TABLE_REFERENCE_PATTERN.findall(sql_by_name[name])
            if source in sql_by_name
        ]
        upstream_ctes = [cte for dep in deps for cte in resolve_cte_order(dep)]
        return list(dict.fromkeys([*upstream_ctes, name]))

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_cte_order(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
