"""Reference SQL queries that define the expected output of the jobs. The tests run them on DuckDB.

Each query is stored in the ``sql`` directory of its job's package, in a file named after its result. A
``-- uses: a, b`` directive makes the queries ``a`` and ``b`` available to it as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    """Map each query name to its SQL file, searching the package and ``extra_roots``."""
    return {
        file.stem: file
        for root in (_PACKAGE_DIR, *extra_roots)
        for file in root.glob("*/sql/*.sql")
    }


def build_expected_sql(name: str, *extra_roots: Path) -> str:
    """Return the query ``name`` as self-contained SQL over the operational tables, with its dependencies as CTEs."""
    files = find_sql_files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
