"""DuckDB SQL stating the results of jobs whose rules SQL can express.

Each file is self-contained and reads the landed tables as views named after
them. Tests run the job and the SQL over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
