"""What the ready-made jobs return, stated plainly in DuckDB SQL over the same tables.

The statements share no code with the jobs and make no attempt to scale. The tests compare the two.
Common table expressions that several statements need lie in ``steps/``, and ``@name`` stands for one.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def list_sql_queries() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """The complete SQL for a job."""
    return expand_sql_references(
        _SQL_FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8").rstrip()
    )


def expand_sql_references(text: str) -> str:
    """SQL with each ``@name`` replaced by that step."""
    return re.sub(r"@(\w+)", lambda step: "\n" + load_sql(f"steps/{step[1]}"), text)
