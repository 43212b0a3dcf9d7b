"""Reference SQL for the queries that have an exact answer.

Each ``sql/<query>.sql`` states in plain SQL what the query of that name
returns, over the raw tables registered under their own names. The tests
run it in DuckDB, an engine independent of Spark, and compare results.
``sql/_normalised.sql`` holds the shared normalisation (trimmed, upper-case
codes; the default warehouse) as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _find(name: str, dirs) -> Path:
    for d in dirs:
        p = Path(d) / f"{name}.sql"
        if p.exists():
            return p
    raise FileNotFoundError(name)


def _body(name: str, dirs=(SQL_DIR,)) -> str:
    """The statement of one query; ``{{other}}`` embeds another query's
    statement as a subquery."""
    text = _strip_comments(_find(name, dirs).read_text())
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        text = text[:start] + "(" + _body(text[start + 2 : end].strip(), dirs) + ")" + text[end + 2 :]
    return text


def reference_sql(name: str, extra_dirs=()) -> str:
    """The complete, self-contained reference statement for query ``name``;
    ``extra_dirs`` are searched first for statements kept elsewhere."""
    common = _strip_comments((SQL_DIR / "_normalised.sql").read_text())
    body = _body(name, (*extra_dirs, SQL_DIR))
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {common},\n{body[14:].lstrip()}"
    if body[:4].upper() == "WITH":
        return f"WITH {common},\n{body[4:].lstrip()}"
    return f"WITH {common}\n{body}"


def reference_queries(directory=SQL_DIR) -> list[str]:
    return sorted(p.stem for p in Path(directory).glob("*.sql") if not p.stem.startswith("_"))
