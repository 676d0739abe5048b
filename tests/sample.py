"""A small workflow made up for the tests: one user per role, one request for
each status that a request can rest in, and their logged changes.

Names, emails and texts are placeholders. Times are given at offset +03:00
and stored as UTC instants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from passflow.model import (
    APP_USER,
    PASS_REQUEST,
    PASS_TYPE,
    REQUEST_STATUS_HISTORY,
    SEED_PASS_TYPES,
    SEED_ROLES,
    SEED_STATUSES,
    STATUS,
    TRANSITION_RULE,
    USER_ROLE,
)
from passflow.sources.tables import Tables

PLUS3 = dt.timezone(dt.timedelta(hours=3))


def at(month: int, day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, month, day, hour, minute, tzinfo=PLUS3)


RULES = [
    (1, None, 1, 1),
    (2, 1, 2, 2),
    (3, 2, 3, 2),
    (4, 2, 4, 2),
    (5, 3, 5, 3),
    (6, 1, 6, 1),
    (7, 2, 6, 1),
    (8, 3, 6, 1),
]

USERS = [(n, f"User {n}", f"user{n}@example.com", n, True, at(1, 1, 0)) for n in range(1, 5)]

REQUESTS = [
    (1, "REQ-2025-0000000731", 1, 1, 1, "Visitor 1", "Doc 1", dt.date(2025, 2, 20), "Note 1", None, at(2, 10, 14), at(2, 10, 14)),
    (2, "REQ-2025-0000000732", 3, 1, 3, "Visitor 2", "Doc 2", dt.date(2025, 2, 21), "Note 2", None, at(2, 10, 15, 10), at(2, 11, 9, 25)),
    (3, "REQ-2025-0000000733", 2, 1, 4, "Visitor 3", None, dt.date(2025, 2, 24), "Note 3", "Unreadable form", at(2, 12, 8, 5), at(2, 12, 8, 50)),
    (4, "REQ-2025-0000000734", 1, 1, 5, "Visitor 4", "Doc 4", dt.date(2025, 2, 13), "Note 4", None, at(2, 9, 11), at(2, 13, 17, 30)),
    (5, "REQ-2025-0000000735", 2, 1, 6, "Visitor 5", "Doc 5", dt.date(2025, 2, 28), "Note 5", None, at(2, 12, 8, 50), at(2, 12, 10, 30)),
]

HISTORY = [
    (1, 4, None, 1, 1, "Filed", at(2, 9, 11)),
    (2, 1, None, 1, 1, "Filed", at(2, 10, 14)),
    (3, 2, None, 1, 1, "Filed", at(2, 10, 15, 10)),
    (4, 4, 1, 2, 2, "Taken up", at(2, 10, 16)),
    (5, 2, 1, 2, 2, "Taken up", at(2, 10, 16, 40)),
    (6, 2, 2, 3, 2, "Granted", at(2, 11, 9, 25)),
    (7, 4, 2, 3, 2, "Granted", at(2, 11, 9, 30)),
    (8, 3, None, 1, 1, "Filed", at(2, 12, 8, 5)),
    (9, 3, 1, 2, 2, "Taken up", at(2, 12, 8, 20)),
    (10, 3, 2, 4, 2, "Refused", at(2, 12, 8, 50)),
    (11, 5, None, 1, 1, "Filed", at(2, 12, 8, 50)),
    (12, 5, 1, 6, 1, "Withdrawn", at(2, 12, 10, 30)),
    (13, 4, 3, 5, 3, "Handed out", at(2, 13, 17, 30)),
]


def sample_tables(spark: SparkSession, **overrides) -> Tables:
    rows = {
        "user_role": (SEED_ROLES, USER_ROLE),
        "pass_type": (SEED_PASS_TYPES, PASS_TYPE),
        "status": (SEED_STATUSES, STATUS),
        "transition_rule": (RULES, TRANSITION_RULE),
        "app_user": (USERS, APP_USER),
        "pass_request": (REQUESTS, PASS_REQUEST),
        "request_status_history": (HISTORY, REQUEST_STATUS_HISTORY),
    }
    frames = {}
    for name, (data, spec) in rows.items():
        data = overrides.get(name, data)
        frames[name] = spark.createDataFrame(data, spec.schema)
    return Tables(spark, frames)
