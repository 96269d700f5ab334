"""Positions, routes and geofences from the GPS ping table.

The ping table is the largest fact table and one truck can send a large
share of it.  Every operator here reduces pings with partially aggregated
functions (``max_by``, ``min``, ``max``, ``count``) before joining, and no
operator puts all pings of one key in one task unless its output row must
hold them (the route array of a shipment).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargowatch.functions import as_of_literal, micros_between
from cargowatch.model import ACTIVE_STATUSES, Tables


def latest_ping(pings: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Newest ping per ``key``: greatest non-NULL timestamp, ties to the greatest ping id.

    Returns ``key`` and a struct column ``latest`` holding ``fields``.
    ``max_by`` is aggregated partially before the shuffle, so a hot key costs
    one row per map task, not one row per ping.
    """
    return (
        pings.filter(F.col("timestamp").isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*fields), F.struct("timestamp", "id")).alias("latest"))
    )


def active_shipments_with_location(t: Tables) -> DataFrame:
    """Shipments under way with company, truck and the shipment's latest position."""
    latest = latest_ping(t.gps_tracking, "shipment_id", ["latitude", "longitude", "speed", "timestamp"])
    ships = t.shipments.filter(F.col("status").isin(list(ACTIVE_STATUSES))).select(
        "id", "shipment_number", "company_id", "truck_id", "status", "origin_location", "destination_location",
        "started_at", "estimated_arrival",
    )
    out = (
        ships.join(t.companies.select(F.col("id").alias("company_id"), "company_name"), "company_id")
        .join(
            t.trucks.select(
                F.col("id").alias("truck_id"), "registration_number", F.col("user_assigned_name").alias("truck_name")
            ),
            "truck_id",
        )
        .join(latest.withColumnRenamed("shipment_id", "id"), "id", "left")
    )
    return out.select(
        "id", "shipment_number", "company_id", "company_name", "truck_id", "registration_number", "truck_name",
        "status", "origin_location", "destination_location", "started_at", "estimated_arrival",
        F.col("latest.latitude").alias("current_latitude"),
        F.col("latest.longitude").alias("current_longitude"),
        F.col("latest.speed").alias("current_speed"),
        F.col("latest.timestamp").alias("last_updated"),
    )


ROUTE_POINT_FIELDS = ["latitude", "longitude", "speed", "heading", "timestamp", "altitude"]


def route_statistics(t: Tables) -> DataFrame:
    """Per pinged shipment: start, end, duration, point count and speeds, without the points."""
    return _routes(t, with_points=False)


def shipment_routes(t: Tables) -> DataFrame:
    """Per pinged shipment: its time-ordered points plus start, end, duration and speeds.

    The points of one shipment form one output row by definition; use
    :func:`route_statistics` when only the figures are needed.
    """
    return _routes(t, with_points=True)


def _routes(t: Tables, with_points: bool) -> DataFrame:
    ships = t.shipments.select(F.col("id").alias("shipment_id"), "shipment_number")
    pings = t.gps_tracking.join(ships, "shipment_id")
    aggs = [
        F.min("timestamp").alias("journey_start"),
        F.max("timestamp").alias("journey_end"),
        F.count(F.lit(1)).alias("total_gps_points"),
        F.avg(F.col("speed").cast("double")).alias("avg_speed_kmh"),
        F.max("speed").alias("max_speed_kmh"),
    ]
    if with_points:
        point = F.struct(
            F.col("timestamp").isNull().alias("_no_time"), F.col("timestamp").alias("_time"), F.col("id").alias("_id"),
            *[F.col(c) for c in ROUTE_POINT_FIELDS],
        )
        aggs.insert(0, F.array_sort(F.collect_list(point)).alias("_points"))
    g = pings.groupBy("shipment_id", "shipment_number").agg(*aggs)
    duration = micros_between(F.col("journey_end"), F.col("journey_start")) / F.lit(3.6e9)
    cols = ["shipment_id", "shipment_number"]
    if with_points:
        cols.append(
            F.transform("_points", lambda p: F.struct(*[p[c].alias(c) for c in ROUTE_POINT_FIELDS])).alias(
                "route_points"
            )
        )
    cols += [
        "journey_start", "journey_end", duration.cast("double").alias("duration_hours"), "total_gps_points",
        "avg_speed_kmh", "max_speed_kmh",
    ]
    return g.select(*cols)


def current_truck_positions(t: Tables, as_of) -> DataFrame:
    """Per active truck: newest ping across its active shipments, with a tracking status.

    Pings are first reduced to one latest ping per shipment, then the active
    shipments of each truck compete on (has ping, ping time, ping id,
    shipment id), so a truck without pings still reports its newest shipment.
    """
    latest = latest_ping(
        t.gps_tracking, "shipment_id",
        ["id", "latitude", "longitude", "speed", "heading", "timestamp", "battery_level", "signal_strength"],
    )
    cand = (
        t.shipments.filter(F.col("status").isin(list(ACTIVE_STATUSES)))
        .select(
            F.col("id").alias("shipment_id"), "truck_id", "shipment_number",
            F.col("status").alias("shipment_status"), "destination_location", "company_id",
        )
        .join(latest, "shipment_id", "left")
    )
    rank = F.struct(
        F.col("latest").isNotNull().alias("has_ping"), F.col("latest.timestamp").alias("ts"),
        F.col("latest.id").alias("ping_id"), F.col("shipment_id"),
    )
    chosen = cand.groupBy("truck_id").agg(
        F.max_by(
            F.struct("shipment_id", "shipment_number", "shipment_status", "destination_location", "company_id", "latest"),
            rank,
        ).alias("pick")
    )
    trucks = t.trucks.filter(F.col("is_active") == F.lit(True)).select(
        F.col("id").alias("truck_id"), "registration_number", F.col("user_assigned_name").alias("truck_name"),
        "driver_name",
    )
    out = (
        trucks.join(chosen, "truck_id", "left")
        .withColumn("company_id", F.col("pick.company_id"))
        .join(t.companies.select(F.col("id").alias("company_id"), "company_name"), "company_id", "left")
    )
    minutes = micros_between(as_of_literal(as_of), F.col("pick.latest.timestamp")) / F.lit(6.0e7)
    status = F.when(F.col("minutes_since_update") < 5, "Active").when(
        F.col("minutes_since_update") < 30, "Delayed"
    ).otherwise("Offline")
    return out.select(
        "truck_id", "registration_number", "truck_name", "driver_name",
        F.col("pick.shipment_id").alias("shipment_id"),
        F.col("pick.shipment_number").alias("shipment_number"),
        F.col("pick.shipment_status").alias("shipment_status"),
        F.col("pick.destination_location").alias("destination_location"),
        "company_name",
        F.col("pick.latest.latitude").alias("current_latitude"),
        F.col("pick.latest.longitude").alias("current_longitude"),
        F.col("pick.latest.speed").alias("current_speed"),
        F.col("pick.latest.heading").alias("current_heading"),
        F.col("pick.latest.timestamp").alias("last_updated"),
        F.col("pick.latest.battery_level").alias("battery_level"),
        F.col("pick.latest.signal_strength").alias("signal_strength"),
        minutes.cast("double").alias("minutes_since_update"),
    ).withColumn("tracking_status", status)


def devices_by_key(t: Tables) -> DataFrame:
    """One registry row per ``esp_device_id`` (the greatest device id when an id repeats)."""
    d = t.esp_devices
    w_cols = [c for c in d.columns if c != "esp_device_id"]
    return (
        d.groupBy("esp_device_id")
        .agg(F.max_by(F.struct(*w_cols), F.col("id")).alias("d"))
        .select("esp_device_id", "d.*")
    )


def geofence_violations(t: Tables) -> DataFrame:
    """Per ping: whether it lies strictly outside its device's allowed box.

    Edge points, pings without a device, devices without permissions and boxes
    with any NULL bound are not violations.  Boxes never wrap the antimeridian.
    """
    boxes = devices_by_key(t).select(
        "esp_device_id",
        F.col("permissions.allowed_latitude_min").alias("lat_min"),
        F.col("permissions.allowed_latitude_max").alias("lat_max"),
        F.col("permissions.allowed_longitude_min").alias("lon_min"),
        F.col("permissions.allowed_longitude_max").alias("lon_max"),
    )
    p = t.gps_tracking.select(F.col("id").alias("ping_id"), "esp_device_id", "latitude", "longitude")
    j = p.join(boxes, "esp_device_id", "left")
    bounded = (
        F.col("lat_min").isNotNull() & F.col("lat_max").isNotNull()
        & F.col("lon_min").isNotNull() & F.col("lon_max").isNotNull()
    )
    outside = (
        (F.col("latitude") < F.col("lat_min")) | (F.col("latitude") > F.col("lat_max"))
        | (F.col("longitude") < F.col("lon_min")) | (F.col("longitude") > F.col("lon_max"))
    )
    return j.select(
        "ping_id", "esp_device_id",
        F.coalesce(F.when(bounded, outside), F.lit(False)).alias("outside"),
    )


def latest_positions(pings: DataFrame) -> DataFrame:
    """Latest position per shipment (batch form of the streaming operator)."""
    latest = latest_ping(pings, "shipment_id", ["id", "latitude", "longitude", "speed", "timestamp"])
    return latest.select(
        "shipment_id", F.col("latest.id").alias("ping_id"), F.col("latest.latitude").alias("latitude"),
        F.col("latest.longitude").alias("longitude"), F.col("latest.speed").alias("speed"),
        F.col("latest.timestamp").alias("timestamp"),
    )


def ping_buckets(pings: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """First and last ping time per shipment and time bucket as long as the gap; NULL times are ignored."""
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(int(gap_minutes * 60_000_000)))
    return pings.filter(F.col("timestamp").isNotNull()).groupBy("shipment_id", bucket.alias("bucket")).agg(
        F.min("timestamp").alias("first_ping"), F.max("timestamp").alias("last_ping")
    )


def gaps_between(buckets: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Silences longer than the gap, from the buckets of :func:`ping_buckets`, in any order and split in any way.

    Two pings of one bucket are never further apart than the gap, so every
    silence lies between neighbouring buckets, or after the last one: then
    ``silent_until`` is NULL and the newest ping of the whole input ends it.
    """
    whole = buckets.groupBy("shipment_id", "bucket").agg(F.min("first_ping").alias("first_ping"), F.max("last_ping").alias("last_ping"))
    end = buckets.agg(F.max("last_ping").alias("_end"))
    following = F.lead("first_ping").over(Window.partitionBy("shipment_id").orderBy("bucket"))
    spans = whole.withColumn("silent_until", following).withColumn("_one", F.lit(1))
    spans = spans.join(F.broadcast(end.withColumn("_one", F.lit(1))), "_one")
    silence = micros_between(F.coalesce("silent_until", "_end"), F.col("last_ping"))
    return spans.filter(silence > int(gap_minutes * 60_000_000)).select(
        "shipment_id", F.col("last_ping").alias("silent_from"), "silent_until", (silence / F.lit(6.0e7)).alias("gap_minutes")
    )


def silence_gaps(pings: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Silences longer than the gap between consecutive pings of each shipment, plus trailing ones."""
    return gaps_between(ping_buckets(pings, gap_minutes), gap_minutes)


EARTH_RADIUS_KM = 6371.0


def fleet_mileage(pings: DataFrame) -> DataFrame:
    """Distance, time and pings per truck and UTC date.

    A journey is one truck's pings for one shipment in order of time, then id.
    Each step between two of its pings counts for the date of the later one.
    Pings without a time are ignored.
    """
    journey = Window.partitionBy("truck_id", "shipment_id").orderBy("timestamp", "id")
    p = pings.filter(F.col("timestamp").isNotNull()).select(
        "truck_id", "shipment_id", "timestamp", "id",
        F.radians(F.col("latitude").cast("double")).alias("lat"), F.radians(F.col("longitude").cast("double")).alias("lon"),
    )
    before = F.lag(F.struct("lat", "lon", "timestamp")).over(journey)
    p = p.withColumn("before", before)
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    chord = half("lat", "before.lat") + F.cos("lat") * F.cos("before.lat") * half("lon", "before.lon")
    km = F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord))))
    hours = micros_between(F.col("timestamp"), F.col("before.timestamp")) / F.lit(3.6e9)
    return p.groupBy("truck_id", F.to_date("timestamp").alias("date")).agg(
        F.coalesce(F.sum(km), F.lit(0.0)).alias("distance_km"), F.coalesce(F.sum(hours), F.lit(0.0)).alias("hours"),
        F.count_distinct("shipment_id").alias("shipments"), F.count("*").alias("pings"),
    )
