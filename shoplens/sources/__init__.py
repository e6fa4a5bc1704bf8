"""Readers for the shop's warehouse tables and the ad-click topic."""

from shoplens.sources.ad_log import ad_batch, parse_ad_log, read_ad_records, read_ad_stream, reject_ad_records
from shoplens.sources.tables import (
    action_rejects,
    read_actions,
    read_cities,
    read_products,
    read_raw_actions,
    read_table,
    read_users,
    table_path,
    type_actions,
)

__all__ = [
    "action_rejects",
    "ad_batch",
    "parse_ad_log",
    "read_actions",
    "read_ad_records",
    "read_ad_stream",
    "read_cities",
    "read_products",
    "read_raw_actions",
    "read_table",
    "read_users",
    "reject_ad_records",
    "table_path",
    "type_actions",
]
