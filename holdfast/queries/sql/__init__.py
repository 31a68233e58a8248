"""DuckDB reference SQL that defines each query's expected result for the default run.

Tests compare the queries against these statements, which favour clarity over performance.
A `{name}` placeholder expands to the statement of that name as a subquery.
"""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Load and expand the statement `name`, which reads views named after the input tables."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{statement(match[1])})", template
    )


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()
