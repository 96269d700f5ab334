"""Small made-up inputs for operator tests."""

from __future__ import annotations

import datetime as dt

from cargowatch.model import SCHEMAS

T0 = dt.datetime(2025, 12, 30, 0, 0, 0)


def request(rid, body, method="POST", endpoint="/api/devices/gps/submit", device="D1", key="k", user=None,
            at=None):
    return dict(request_id=rid, received_at=at or T0 + dt.timedelta(seconds=rid), method=method, endpoint=endpoint,
                esp_device_id=device, api_key=key, user_id=user, ip_address=None, user_agent=None, body=body)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["api_requests"])


def empty(spark, name):
    return spark.createDataFrame([], SCHEMAS[name])


def rows_of(spark, name, rows):
    fields = [f.name for f in spark.createDataFrame([], SCHEMAS[name]).schema.fields]
    full = [{f: r.get(f) for f in fields} for r in rows]
    return spark.createDataFrame(full, SCHEMAS[name])
