"""Small raw tables written as Parquet under a fresh folder, so jobs can read them."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from funnelcast.sources.tables import RAW_TABLES, SCHEMAS, table_path


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


def write_root(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each given table (missing ones empty) under a new folder; returns the folder."""
    root = tempfile.mkdtemp(prefix="funnelcast-fixture-")
    for name in RAW_TABLES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(root, name))
    assert all(os.path.isdir(table_path(root, n)) for n in RAW_TABLES)
    return root


def funnel_tables(home=range(1, 9), search=(1, 2, 3, 4, 99), payment=(1, 2, 5), confirmation=(1,)):
    """Home 1-8; search 1-4 and 99 (never home); payment 1, 2, 5 (5 skipped search); confirmation 1."""
    def step(ids, page):
        return [(i, page) for i in ids]
    profiles = [(1, None, "Desktop", "Male"), (2, None, "Desktop", "Male"), (3, None, "Desktop", "Female"),
                (7, None, "Desktop", "Female"), (4, None, "Mobile", "Female"), (6, None, "Mobile", "Female"),
                (5, None, "Mobile", "Male")]
    return {"home_page_visits": step(home, "home_page"), "search_page_visits": step(search, "search_page"),
            "payment_page_visits": step(payment, "payment_page"),
            "confirmation_page_visits": step(confirmation, "payment_confirmation_page"),
            "user_profiles": profiles}


EXPOSURES = [
    (1, ts("2017-01-02 13:00:00"), "control", "old_page", 0),     # kept, US
    (2, ts("2017-01-03 09:00:00"), "treatment", "new_page", 1),   # kept, UK
    (3, ts("2017-01-04 09:00:00"), "control", "new_page", 1),     # wrong page
    (4, ts("2017-01-05 09:00:00"), "control", "old_page", 0),     # contaminated
    (4, ts("2017-01-06 09:00:00"), "treatment", "new_page", 1),   # contaminated
    (5, ts("2017-01-07 09:00:00"), "treatment", "new_page", 0),   # kept, CA
    (5, ts("2017-01-08 09:00:00"), "treatment", "new_page", 1),   # later exposure, conversion lost
    (6, ts("2017-01-09 09:00:00"), "treatment", "old_page", 0),   # wrong page, does not contaminate
    (6, ts("2017-01-10 09:00:00"), "control", "old_page", 1),     # kept, no country
    (7, ts("2017-01-24 12:00:00"), "treatment", "old_page", 0),   # wrong page, still ends the window
]
COUNTRIES = [(1, "US"), (2, "UK"), (4, "US"), (5, "CA")]
