"""Writers for results: warehouse tables and relational tables."""
from shoplens.sinks.warehouse import replace_days, save_table

__all__ = [ "replace_days", "save_table"]
