"""Selecting requests from the raw API request log.

The log holds every request as received: copies of a request share its
``request_id``, and rows can arrive late.  Every selector keeps one row per
``request_id`` and leaves ordering to the operator, which always orders by
``(received_at, request_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargowatch.sources import payloads as P

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (rows with the same id are copies); a log from :func:`prepared` has no more than that."""
    return requests if P.BODY in requests.columns else requests.dropDuplicates(["request_id"])


def prepared(requests: DataFrame) -> DataFrame:
    """Distinct requests with their parsed bodies.

    Stored once, they spare every operator that reads the log from looking for copies and parsing the bodies again.
    """
    return P.with_body(distinct_requests(requests))


def requests_to(requests: DataFrame, method: str, endpoints) -> DataFrame:
    """Distinct requests with ``method`` to any of the exact ``endpoints``."""
    if isinstance(endpoints, str):
        endpoints = [endpoints]
    return distinct_requests(
        requests.filter((F.col("method") == method) & F.col("endpoint").isin(list(endpoints)))
    )


def requests_matching(requests: DataFrame, method: str, pattern: str, id_column: str) -> DataFrame:
    """Distinct requests whose endpoint matches ``pattern``; its first group becomes ``id_column``.

    Example pattern: ``^/api/shipments/([^/]+)$``.
    """
    picked = requests.filter((F.col("method") == method) & F.col("endpoint").rlike(pattern))
    return distinct_requests(picked).withColumn(id_column, F.regexp_extract("endpoint", pattern, 1))


def path_id(pattern: str) -> Column:
    return F.regexp_extract("endpoint", pattern, 1)
