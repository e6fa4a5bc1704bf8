"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from shoplens.functions.ids import split_ids
from shoplens.functions.labels import compose_key, pairs_to_json, permille_text, share_percent, share_permille
from shoplens.functions.times import event_day, event_minute, minute_start, parse_utc_wall_time

__all__ = [
    "compose_key",
    "event_day",
    "event_minute",
    "minute_start",
    "pairs_to_json",
    "parse_utc_wall_time",
    "permille_text",
    "share_percent",
    "share_permille",
    "split_ids",
]
