"""Reference SQL for DuckDB, used by the test-suite as an independent statement of each query.

Each ``<query>.sql`` file beside this module holds one query over the raw
tables registered as views under their own names.  The clean tables are
common table expressions defined in ``clean_tables.sql`` (the same rules as
``operators.quality``); :func:`reference_sql` prepends the ones a query uses.
Input order is the row order of each single Parquet file, which DuckDB's
``row_number() OVER ()`` follows for one-row-group files.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

HERE = Path(__file__).parent


@lru_cache(maxsize=None)
def _prelude() -> dict[str, str]:
    text = (HERE / "clean_tables.sql").read_text()
    parts = re.split(r"^-- cte: (\w+)\s*$", text, flags=re.M)
    return {parts[i]: parts[i + 1].strip() for i in range(1, len(parts), 2)}


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "clean_tables")


def _expand_rha(sql: str) -> str:
    """Expand ``rha(x, d)`` (round half away from zero) into plain SQL.

    ``sign(x) * floor(abs(x) * 10^d + 0.5 + 1e-7) / 10^d``, the same arithmetic as
    ``functions.exprs.round_half_away``.
    """
    out, i = [], 0
    while True:
        j = sql.find("rha(", i)
        if j < 0 or (j > 0 and (sql[j - 1].isalnum() or sql[j - 1] == "_")):
            if j < 0:
                out.append(sql[i:])
                return "".join(out)
            out.append(sql[i:j + 4])
            i = j + 4
            continue
        depth, k, comma = 1, j + 4, None
        while depth:
            ch = sql[k]
            if ch == "(":
                depth += 1
            elif ch == ")":
                depth -= 1
            elif ch == "," and depth == 1:
                comma = k
            k += 1
        arg = _expand_rha(sql[j + 4:comma])
        digits = int(sql[comma + 1:k - 1].strip())
        m = f"{10 ** digits}.0"
        out.append(sql[i:j])
        out.append(f"(sign(({arg})) * floor(abs(({arg})) * {m} + 0.5000001) / {m})")
        i = k


def reference_sql(name: str) -> str:
    """Full DuckDB SQL of query ``name`` with the clean-table CTEs it needs."""
    body = _expand_rha((HERE / f"{name}.sql").read_text().strip().rstrip(";"))
    ctes = [f"{cte} AS (\n{sql}\n)" for cte, sql in _prelude().items() if re.search(rf"\b{cte}\b", body)]
    if not ctes:
        return body
    if re.match(r"(?is)^\s*with\b", body):
        return "WITH " + ",\n".join(ctes) + ",\n" + re.sub(r"(?is)^\s*with\b", "", body, count=1)
    return "WITH " + ",\n".join(ctes) + "\n" + body
