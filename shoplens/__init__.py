"""shoplens: clickstream and ad-click analytics for a web shop, on Spark DataFrames.

Batch jobs rank product categories and their busiest sessions, measure page-to-page
conversion along a target flow, and find each sales area's top products with a city
breakdown. The real-time job ingests the ad-click topic, bans users who click one ad
abusively, and keeps daily totals, top ads and a recent per-minute trend.

Every operator is a plain ``DataFrame -> DataFrame`` function (or a ``Column``
expression), so Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
