"""Reference SQL, one file per query, stating what each query returns.

Each file is plain SQL over the tables registered as views under their own
names (``packets``, ``city_blocks`` and so on). Tests run it on DuckDB and
compare the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text of ``{name}.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
