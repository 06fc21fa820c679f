"""Reference SQL definitions of the queries, used to verify their results in DuckDB.

Each definition is a `<function name>.sql` file next to the query's code. It specifies the expected result as
simply as possible and is not optimized for scale. `{{other}}` expands to the definition named `other`.
"""

import re
from functools import cache
from pathlib import Path


def load_definition(name: str, *more_folders: Path) -> str:
    """Load the SQL for `name` from this package or `more_folders`, expanding references to other definitions."""
    sql = _find_sql_files(more_folders)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_definition(match[1], *more_folders)})",
        sql,
    )


def list_definition_names(*more_folders: Path) -> set[str]:
    """Return the names of all available SQL definitions."""
    return set(_find_sql_files(more_folders))


@cache
def _find_sql_files(more_folders: tuple[Path, ...]) -> dict[str, Path]:
    return {
        file.stem: file
        for folder in (Path(__file__).parent, *more_folders)
        for file in folder.rglob("*.sql")
    }
