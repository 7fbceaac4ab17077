"""Reference DuckDB SQL that defines each query's expected result independently of Spark.

Each file is named after its query and stored in the adjacent ``sql`` directory. A ``$name``
placeholder expands to another statement, so shared logic such as message decoding is defined once.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and models have no SQL equivalent."""
    return name in _find_sql_files()


def expected_sql(name: str) -> str:
    """Return the fully expanded reference SQL, which reads views named after the input tables."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{expected_sql(ref)})" for ref in template.get_identifiers()}
    )
