"""DuckDB reference SQL for the exact-match columns of some corpus queries. Tests validate the Spark jobs against it."""

from pathlib import Path

SQL_DIR = Path(__file__).parent
