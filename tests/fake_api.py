"""A file-backed stand-in for the request API, importable on executors.

Serves invented requests from the JSON file named by ``config``: a map of "YYYY-MM"
to a list of objects, or to an HTTP status that every page of that month gets.  The
first ``busy`` requests of each scan are answered with 429.
"""

from __future__ import annotations

import json


def connect(config: str | None = None):
    with open(config) as fh:
        data = json.load(fh)
    busy = [data.get("busy", 0)]

    def get(url: str, params: dict, headers: dict, timeout: float) -> tuple[int, str]:
        if busy[0] > 0:
            busy[0] -= 1
            return 429, "slow down"
        where = params["$where"]
        lo, hi = where.split("'")[1], where.split("'")[3]
        rows = data.get(lo[:7], [])
        if isinstance(rows, int):
            return rows, "error"
        rows = [o for o in rows if lo <= o.get("created_date", "") < hi]
        rows = sorted(rows, key=lambda o: (o.get("created_date", ""), o.get("unique_key", "")))
        if "unique_key >" in where:
            after = (where.split("'")[5], where.split("'")[9])
            rows = [o for o in rows if (o.get("created_date", ""), o.get("unique_key", "")) > after]
        offset, limit = int(params["$offset"]), int(params["$limit"])
        return 200, json.dumps(rows[offset : offset + limit])

    return get
