"""DuckDB statements that state what the churn tables contain, used to test them.

Each statement runs over the export tables registered as views under their
names (`churners`, `metrics`, `cancel_funnel`, `promo_codes`, `theme_codes`).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "prelude")


def statement(name: str) -> str:
    """The full DuckDB statement for one table: the shared prelude plus its body."""
    body = (_HERE / f"{name}.sql").read_text()
    prelude = (_HERE / "prelude.sql").read_text()
    return f"{prelude}\n{body}"
