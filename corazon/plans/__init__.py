"""Subject pipelines (deaths, population, discharges) and the reports and indicators built on them.

Every plan is a function of DataFrames returning a DataFrame; nothing runs until a job writes or
collects the result, so Catalyst sees and optimises the whole chain.
"""

import re
from pathlib import Path


SQL_DIR = Path(__file__).parent


def compose_sql(name: str, folders: list[Path]) -> str:
    """The SQL file ``name`` from the first folder holding it, with its dependencies in front.

    A file may start with ``-- uses: a, b``: the SQL of ``a`` and ``b`` (looked up the same way) is
    then placed in front as common table expressions of those names.
    """
    path = next((f / f"{name}.sql" for f in folders if (f / f"{name}.sql").exists()), None)
    if path is None:
        raise FileNotFoundError(f"no SQL named {name!r}")
    text = path.read_text()
    uses = [d.strip() for line in re.findall(r"^-- uses: (.+)$", text, re.M) for d in line.split(",")]
    if not uses:
        return text
    ctes = ",\n".join(f"{dep} AS (\n{compose_sql(dep, folders)}\n)" for dep in uses)
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n{body.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what query ``name`` returns, over the raw tables as views."""
    return compose_sql(name, [SQL_DIR])


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in Path(__file__).parent.glob("*.sql"))
