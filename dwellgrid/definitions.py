"""Reference SQL definitions of job results.

Most jobs have an adjacent ``.sql`` file that defines their result in DuckDB SQL, written for
clarity rather than scale. A header line such as ``-- uses: valid_pings`` declares the other
definitions that it references as tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definition_files() -> dict[str, Path]:
    """Return the paths of all SQL definitions in the package, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def get_direct_dependencies(statement: str) -> list[str]:
    """Return the definition names listed in a statement's ``-- uses:`` header."""
    header = re.match(r"-- uses: (.*)", statement)
    return header.group(1).split(", ") if header else []


def prepend_dependencies(statement: str) -> str:
    """Prepend all transitive dependencies as CTEs so the statement reads only input layers."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in get_direct_dependencies(sql):
            if name not in dependencies:
                dependency_sql = definition_files()[name].read_text()
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def build_definition_sql(name: str) -> str:
    """Build the full SQL for a definition, to run against views named after the input layers."""
    return prepend_dependencies(definition_files()[name].read_text())
