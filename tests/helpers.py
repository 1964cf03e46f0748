import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["plays", "late_plays", "listeners", "profile_updates"]
UTC = dt.timezone.utc
BASE = dt.datetime(2021, 3, 1, tzinfo=UTC)


def at(seconds):
    """A UTC instant ``seconds`` after a fixed base (None stays None)."""
    return None if seconds is None else BASE + dt.timedelta(seconds=seconds)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()
