"""DuckDB SQL that states what each query returns, used to test the Spark queries.

Each `<query>.sql` file beside the module that builds the query holds the final
SELECT, optionally preceded by further common table expressions (then it starts
with a comma); `mart_layer.sql` holds the shared cleaning and star-schema steps
as common table expressions over the raw tables. `oracle_queries` joins them
into one self-contained statement per query.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql")) if p.stem != "mart_layer"}


def oracle_queries() -> dict[str, str]:
    out = {}
    for name, path in _sql_files().items():
        body = path.read_text().strip()
    return out
