"""Reference DuckDB SQL for the jobs, written against views named after the input tables.

The queries document what each job computes and allow its output to be verified with a second
engine. A file can include another with ``{{name}}``.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the SQL file ``name`` and recursively expand its includes."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), sql)
