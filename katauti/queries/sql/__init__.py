"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify the Spark results.

The statements favour readability over performance and expect the input tables to be registered as views. The
placeholder ``$name`` expands to the statement in ``name.sql``, and ``$SPACE`` to the whitespace characters.
"""

import re
from functools import cache
from importlib.resources import files

from katauti.functions.text import WHITE_SPACE

WHITESPACE_SQL = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)


@cache
def definitions() -> dict[str, str]:
    sql_files = (
        resource
        for resource in files(__name__).iterdir()
        if resource.name.endswith(".sql")
    )
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text("utf-8")
        for sql_file in sql_files
    }


def build_statement(name: str) -> str:
    """Return the named SQL statement with all placeholders expanded recursively."""
    return re.sub(
        r"\$(\w+)",
        lambda match: f"({WHITESPACE_SQL if match[1] == 'SPACE' else build_statement(match[1])})",
        definitions()[name],
    )
