"""Reference SQL for the jobs' results, in DuckDB's dialect, over views named after the input tables.

Each statement is in the ``sql`` directory next to its job. They favour clarity over scalability, and the tests
validate the Spark jobs against them.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement 'PACKAGE/NAME', recursively expanding any ``${PACKAGE/NAME}`` references."""
    package, stem = name.split("/")
    sql = (
        files(f"kerbline.{package}")
        .joinpath("sql", f"{stem}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{([\w/]+)\}", lambda match: f"\n{load_statement(match[1])}", sql)
