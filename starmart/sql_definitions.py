"""DuckDB SQL reference queries that give a readable, testable definition of each job's result.

Each job with a deterministic result has a ``sql/<job>.sql`` file next to its code. A file declares
dependencies with a line such as ``-- uses: typed_sales, raw_lojas = exported_stores``, which exposes
each dependency under its own name, or under the alias before the ``=``.
"""

import re
from pathlib import Path


class SqlDefinitions:
    """Registry of the SQL definitions in this package and in any ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._files = {
            file.stem: file
            for directory in search_dirs
            for file in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a self-contained query that includes all of its dependencies as CTEs."""
        queries = self._with_uses(name, name, {})
        main_query = queries.pop(name)
        if not queries:
            return main_query
        ctes = ",\n".join(
            f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in queries.items()
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{main_query})"

    def _with_uses(
        self, alias: str, name: str, queries: dict[str, str]
    ) -> dict[str, str]:
        if alias not in queries:
            sql = self._files[name].read_text(encoding="utf-8")
            for directive in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
                for dep_alias, dep_name in re.findall(r"(?:(\w+) = )?(\w+)", directive):
                    self._with_uses(dep_alias or dep_name, dep_name, queries)
            queries[alias] = sql
        return queries
