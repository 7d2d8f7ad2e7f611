"""Reference implementations of the jobs in plain DuckDB SQL over the same tables.

The queries favour readability over performance. They document the jobs, and tests compare the results. Each
query is stored next to its job and named after it; this directory holds shared CTEs. A file can reference
another as a table by declaring it as a dependency on a line that starts with ``-- uses:``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlLibrary:
    """Registry of the ``.sql`` files for all jobs and any additional directories, keyed by file stem."""

    def __init__(self, *extra_dirs: Path):
        roots = Path(__file__).parents[1], *extra_dirs
        self.files = {path.stem: path for root in roots for path in root.rglob("*.sql")}

    def __contains__(self, name: str) -> bool:
        return name in self.files

    def statement(self, name: str) -> str:
        """Build a self-contained statement with all of the file's dependencies as common table expressions."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in self._steps(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> dict[str, str]:
        sql = self.files[name].read_text(encoding="utf-8")
        dependencies = (
            dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
        )
        return {
            cte_name: cte_sql
            for dep in dependencies
            for cte_name, cte_sql in self._steps(dep).items()
        } | {name: sql}
