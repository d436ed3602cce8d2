"""Reference queries in plain DuckDB SQL. The tests compare each job's output with its query's.

Each statement reads a data folder's tables as views of the same names. ``${name}`` is a
placeholder for the subquery in ``shared/name.sql``.
"""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Load ``name.sql`` and expand its shared subquery placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{statement('shared/' + match[1])})", template
    )
