"""Reference SQL statements (DuckDB dialect) of the report's steps.

Each ``<name>.sql`` file beside this module states what one query returns, as
an independent check of the DataFrame code.  They run over views named after
the stored tables (``transfer_rows``, ``revised_rows``) and share the CTEs of
``sale_chain.sql`` and ``level_stats.sql``.
"""

from __future__ import annotations

from importlib import resources

_STRICT = {"strict_monthly_report", "priced_sales_strict"}
# Queries whose steps read the transfer rows after the re-issue.
_AFTER_RELEASE = {"report_after_release"}
# Queries over the regional register.
_REGISTER = {"merged_municipality_prices"}
_RELEASE_ROWS = """release_rows AS (
    SELECT * FROM transfer_rows
    WHERE source_year NOT IN (SELECT DISTINCT source_year FROM revised_rows)
    UNION ALL
    SELECT * FROM revised_rows
),
"""


def _read(file_name: str) -> str:
    return resources.files(__package__).joinpath(file_name).read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the queries that have a reference SQL statement."""
    skip = {"sale_chain.sql", "level_stats.sql"}
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name not in skip)


def reference_sql(name: str) -> str:
    """The full reference SQL statement of query ``name``."""
    priced = "priced_strict" if name in _STRICT else "priced"
    chain = _read("sale_chain.sql").rstrip()
    stats = _read("level_stats.sql").replace("{priced}", priced).rstrip()
    body = _read(f"{name}.sql").replace("{priced}", priced)
    if name in _AFTER_RELEASE:
        chain = _RELEASE_ROWS + chain.replace("FROM transfer_rows", "FROM release_rows")
    if name in _REGISTER:
        chain, body = (text.replace("FROM transfer_rows", "FROM register_rows") for text in (chain, body))
    return f"WITH\n{chain},\n{stats}\n{body}"
