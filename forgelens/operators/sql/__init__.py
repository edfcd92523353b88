"""Oracle SQL (DuckDB dialect) stating what each query returns.

Each file computes one query over the tables registered as views under their
own names. A file may start other queries' results as CTEs with a line
``-- uses: name1, name2``; ``load_sql`` prepends those as ``WITH`` clauses.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def load_sql(name: str) -> str:
    """The SQL of one query with the queries it uses inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_raw(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _raw(name)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_strip(_raw(dep))}\n)" for dep in order)
    main = _strip(body)
    if main[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{main[5:]}"
    return f"WITH {ctes}\n{main}"


def _strip(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
