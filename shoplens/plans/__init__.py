"""Jobs and queries over a folder of stored tables: each function takes a session and
the folder, reads the tables it needs and returns its result as a DataFrame.

``sql/<query>.sql`` states in DuckDB SQL what a query returns, over the stored tables
registered as views under their own names; the tests compare each query with it.
"""

from __future__ import annotations

from importlib import resources

TABLES = ("user_visit_action", "user_info", "product_info", "city_info", "ad_click_log", "action_delivery")


def expected_sql(name: str) -> str:
    """The DuckDB statement of what query ``name`` returns."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    """Queries that have a DuckDB statement."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
