"""Reference SQL (DuckDB dialect) stating what a query returns, for checking the Spark plans.

One file per query in ``sql/``, named after the query, over views named after the landing tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text.

    A file may use another query's result as ``{{name}}``; it is replaced by that query's SQL in
    parentheses.
    """
    raw = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
    out = {}
    for name, text in raw.items():
        for _ in range(5):
            if "{{" not in text:
                break
            for other, body in raw.items():
                text = text.replace("{{" + other + "}}", "(" + _body(body) + ")")
        out[name] = text
    return out
