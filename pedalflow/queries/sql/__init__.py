"""DuckDB SQL reference implementations of the exact queries. The tests compare the Spark results against these.

Each file is named after its query function and references the input tables by name. A `$name` placeholder is
expanded to a subquery containing the SQL file of that name.
"""

import re
from pathlib import Path

FOLDER = Path(__file__).parent


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Load the named SQL file with its placeholders expanded. `extra_dirs` are searched after this package."""
    path = next(
        path
        for folder in (FOLDER, *extra_dirs)
        if (path := folder / f"{name}.sql").exists()
    )
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{load_statement(match[1], *extra_dirs)})",
        path.read_text("utf-8"),
    )
