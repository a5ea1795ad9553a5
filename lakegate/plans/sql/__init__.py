"""Reference SQL (DuckDB dialect) stating the expected rows of the lake's queries.

Each ``<query>.sql`` file is one SELECT over the input tables registered as views
(``extortion_reports``, ``report_files``, ``quality_rules``).  Shared common table
expressions live in files starting with '_' and are spliced in where a file says
``{silver}``, ``{cleaned_rows}`` or ``{dated}`` (silver with its incident date); ``{query:name}`` stands for another query's rows.  Tests run the SQL in DuckDB and compare it
with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def _fragment(name: str) -> str:
    return (HERE / f"_{name}.sql").read_text().strip()


def reference_sql(query: str) -> str:
    """The reference SQL of ``query`` with its shared fragments spliced in."""
    text = (HERE / f"{query}.sql").read_text()
    for name in ("silver", "cleaned_rows", "dated", "rule_report"):
        text = text.replace("{" + name + "}", _fragment(name))
    return re.sub(r"\{query:(\w+)\}", lambda found: f"({reference_sql(found[1])})", text)


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
