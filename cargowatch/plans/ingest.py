"""Device ingest as one batch: authenticate, permit, validate, then attribute or match.

``gps_ingest`` and ``scan_ingest`` are the batch twins of the streaming
ingest jobs.  The outcome of a request is its first failing stage:
missing credentials, authentication, permission, validation, then the
attribution (pings) or matching (scans) outcome computed over the accepted
requests only.
"""

from __future__ import annotations

from collections import namedtuple
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargowatch.model import GPS_ENDPOINT, RFID_ENDPOINT, Tables
from cargowatch.operators import shipments as S
from cargowatch.operators.auth import authenticate
from cargowatch.operators.devices import permitted_requests
from cargowatch.operators.tracking import devices_by_key
from cargowatch.operators.validation import validate_gps, validate_scans
from cargowatch.session import keep
from cargowatch.sources import payloads as P
from cargowatch.sources.requests import prepared, requests_matching, requests_to

IngestRun = namedtuple("IngestRun", ["outcomes", "new_rows", "auth", "data_log", "started"])


def _stages(requests: DataFrame, t: Tables, endpoint: str, checked: DataFrame, auth=None):
    auth = auth if auth is not None else authenticate(requests, t)
    reqs = requests_to(requests, "POST", endpoint).select(
        "request_id", "received_at", "esp_device_id", "ip_address", "body"
    )
    perm = permitted_requests(requests, t).select("request_id", "permitted")
    staged = (
        reqs.join(auth.results.select("request_id", "auth_result"), "request_id", "left")
        .join(perm, "request_id", "left")
        .join(checked.select("request_id", "is_valid", "errors"), "request_id", "left")
    )
    stage = (
        F.when(F.col("auth_result") == "missing_credentials", "missing_credentials")
        .when(F.col("auth_result") != "success", F.col("auth_result"))
        .when(~F.coalesce("permitted", F.lit(False)), "forbidden")
        .when(~F.coalesce("is_valid", F.lit(False)), "invalid")
    )
    # The staged requests feed both the accepted set and the outcome rows; keep them once.
    staged = keep(staged.withColumn("_stage", stage))
    accepted = staged.filter(F.col("_stage").isNull()).select("request_id")
    return auth, staged, accepted


def _data_log(outcomes: DataFrame, staged: DataFrame, t: Tables, data_type: str, done: str) -> DataFrame:
    devices = devices_by_key(t).select("esp_device_id", "company_id", "device_type")
    j = outcomes.join(staged.select("request_id", "ip_address", "body", "received_at"), "request_id").join(
        devices, "esp_device_id", "left"
    )
    ok = F.col("outcome") == done
    return j.select(
        "esp_device_id", "company_id", "device_type", F.lit(data_type).alias("data_type"),
        F.length("body").alias("payload_size"),
        F.when(ok, "processed").otherwise("rejected").alias("processing_status"),
        F.when(~ok, F.col("outcome")).alias("error_message"), "ip_address", F.col("received_at").alias("timestamp"),
        "request_id",
    )


def gps_stages(requests: DataFrame, t: Tables, auth=None):
    """GPS submissions up to attribution: the authentication run, every submission with the stage it fails, the accepted ones."""
    return _stages(requests, t, GPS_ENDPOINT, validate_gps(requests), auth)


def gps_ingest(requests: DataFrame, t: Tables, auth=None, bindings=None, active=None, stages=None) -> IngestRun:
    """All GPS submissions through authentication, permission, validation and attribution.

    ``auth`` may carry an authentication run over the same requests, so a plan
    that ingests pings and scans decides every device request once.
    ``bindings`` and ``active`` are those of :func:`~cargowatch.operators.shipments.attribute_pings`;
    ``stages`` may carry what :func:`gps_stages` found for the same requests.
    """
    auth, staged, accepted = stages or gps_stages(requests, t, auth)
    att = S.attribute_pings(requests.join(accepted, "request_id", "left_semi"), t, bindings, active)
    j = staged.join(att.outcomes.select("request_id", F.col("outcome").alias("_att"), "shipment_id"), "request_id", "left")
    outcome = F.coalesce(F.col("_stage"), F.col("_att"))
    outcomes = j.select(
        "request_id",
        F.when(F.col("auth_result") != "missing_credentials", F.col("auth_result")).alias("auth_result"),
        outcome.alias("outcome"),
        F.when(outcome == "recorded", F.col("shipment_id")).alias("shipment_id"),
        "esp_device_id",
    )
    log = _data_log(outcomes, staged, t, "gps_location", "recorded")
    return IngestRun(outcomes.drop("esp_device_id"), att.pings, auth, log, att.started)


def scan_ingest(requests: DataFrame, t: Tables, matched_elsewhere: DataFrame | None = None, auth=None,
                bindings=None, inbound=None) -> IngestRun:
    """All RFID scan submissions through authentication, permission, validation and matching.

    ``matched_elsewhere`` names lines already matched by scans that are not in
    ``t.rfid_scans`` yet (earlier micro-batches of a stream).  ``bindings`` and
    ``inbound`` are those of :func:`~cargowatch.operators.shipments.match_scans`.
    """
    auth, staged, accepted = _stages(requests, t, RFID_ENDPOINT, validate_scans(requests), auth)
    scans = S.scan_submissions(requests.join(accepted, "request_id", "left_semi"))
    m = S.match_scans(scans, t, matched_elsewhere, bindings, inbound)
    j = staged.join(m.outcomes.withColumnRenamed("outcome", "_match"), "request_id", "left")
    outcome = F.coalesce(F.col("_stage"), F.col("_match"))
    rec = outcome == "recorded"
    outcomes = j.select(
        "request_id",
        F.when(F.col("auth_result") != "missing_credentials", F.col("auth_result")).alias("auth_result"),
        outcome.alias("outcome"),
        *[F.when(rec, F.col(c)).alias(c) for c in ("shipment_id", "shipment_item_id", "is_expected", "is_matched")],
        "esp_device_id",
    )
    log = _data_log(outcomes, staged, t, "rfid_scan", "recorded")
    return IngestRun(outcomes.drop("esp_device_id"), m.scans, auth, log, None)


def data_log(requests: DataFrame, t: Tables) -> DataFrame:
    """The device data log of all GPS and scan submissions, each device request being authenticated once."""
    auth = authenticate(requests, t)
    return gps_ingest(requests, t, auth).data_log.unionByName(scan_ingest(requests, t, auth=auth).data_log)


Reconciliation = namedtuple("Reconciliation", ["matched", "verified"])


def reconcile_deliveries(requests: DataFrame, t: Tables, as_of) -> Reconciliation:
    """Match the day's scan requests, then verify the shipments named in completion requests.

    Verification sees the stored scans plus the newly matched ones.  Returns
    both runs, with the scans, verdicts, lines and losses to store.
    """
    matched = S.match_scans(S.scan_submissions(requests), t)
    with_scans = t.replace(rfid_scans=t.rfid_scans.unionByName(matched.scans))
    return Reconciliation(matched, S.verify_deliveries(S.completion_targets(requests), with_scans, as_of))


Replay = namedtuple("Replay", ["outcomes", "tables"])


def _replace_rows(table: DataFrame, changed: DataFrame) -> DataFrame:
    """``table`` with the rows of ``changed`` (matched by id) swapped in."""
    return table.join(changed.select("id"), "id", "left_anti").unionByName(changed)


def replay_requests(requests: DataFrame, t: Tables, as_of) -> Replay:
    """Apply the whole request log to all tables; one outcome per request and the resulting tables.

    A device request meets its device as registered, approved, bound,
    blacklisted and keyed when it arrives, and every ping, scan, status
    change, completion and deletion the shipments as the requests before it
    left them.  Catalog changes (creation, patches, deletion) follow, each
    family in arrival order over the tables that the one before left.
    """
    from cargowatch.operators import admin, lifetimes, products
    from cargowatch.operators.auth import apply_device_state
    from cargowatch.session import materialize

    def cut(df: DataFrame) -> DataFrame:
        # Each family reads the previous family's tables several times; writing
        # them to the shared folder keeps the plans from compounding and lets a
        # lost executor resume from the last family.
        return materialize(df, "replay")

    requests = cut(prepared(requests))
    registered = admin.register_devices(requests, t)
    # Device ids change only at registration, so the later steps look devices
    # up in the registered table and patch the previous step's result.
    t_reg = t.replace(esp_devices=cut(registered.devices))
    approved = admin.approve_devices(requests, t_reg)
    bound = admin.bind_devices(requests, t_reg, base=approved.devices)
    blacklisted = admin.blacklist_devices(requests, t_reg, base=bound.devices)
    rotated = admin.rotate_device_keys(requests, t_reg, base=blacklisted.devices)
    steps = cut(reduce(DataFrame.unionByName, [
        run.steps for run in (registered, approved, bound, blacklisted, rotated)
    ]))
    created = S.create_shipments(requests, t)
    created = created._replace(shipments=cut(created.shipments), items=cut(created.items))

    auth = authenticate(requests, t_reg, steps=steps)
    auth = auth._replace(results=cut(auth.results))
    bindings = S.bindings_over_time(t_reg, steps)
    stages = gps_stages(requests, t_reg, auth)
    pings = S.join_held(stages[1].filter(F.col("_stage").isNull()), bindings, "esp_device_id").filter("bound_to_id is not null")
    followed = cut(lifetimes.follow_trucks(
        requests, t.shipments, created.shipments, pings.select(F.col("bound_to_id").alias("key"), "received_at", "request_id")
    ))
    all_items = t.shipment_items.unionByName(created.items)
    gps = gps_ingest(requests, t_reg, bindings=bindings, active=cut(lifetimes.newest_of_trucks(followed)), stages=stages)
    inbound = lifetimes.newest_of_sites(followed, t.shipments, created.shipments, all_items)
    scans = scan_ingest(requests, t_reg, auth=auth, bindings=bindings, inbound=tuple(map(cut, inbound)))
    gps_out, scan_out = cut(gps.outcomes), cut(scans.outcomes)
    t2 = t.replace(
        gps_tracking=t.gps_tracking.unionByName(cut(gps.new_rows)),
        rfid_scans=t.rfid_scans.unionByName(cut(scans.new_rows)),
        shipments=cut(t.shipments.unionByName(created.shipments)),
        shipment_items=cut(all_items),
        esp_devices=cut(apply_device_state(rotated.devices, auth.device_state)),
        esp_auth_log=t.esp_auth_log.unionByName(auth.auth_log),
    )

    def effective(outcome: str) -> DataFrame:
        # Requests that changed their shipment; no two of one kind do so to the same shipment.
        return requests.join(followed.filter(F.col("outcome") == outcome).select("request_id"), "request_id", "left_semi")

    updated, ended, removed_by = effective("updated"), effective("ended"), effective("deleted")
    started = followed.filter(F.col("outcome") == "started").select(
        F.col("newest_shipment").alias("shipment_id"), F.col("received_at").alias("started_at")
    )
    t3 = t2.replace(shipments=cut(S.apply_started(S.transition_shipments(updated, t2).shipments, started)))
    verified = S.verify_deliveries(S.completion_targets(ended), t3, as_of)
    t4 = t3.replace(
        shipments=cut(verified.shipments),
        shipment_items=cut(_replace_rows(t3.shipment_items, verified.items)),
        missing_products_log=cut(t3.missing_products_log.unionByName(verified.losses)),
    )
    t6 = t4.replace(**S.delete_pending_shipments(removed_by, t4).tables)
    made = products.create_products(requests, t6)
    patched = products.update_products(requests, t6.replace(products=cut(made.products)))
    removed = products.delete_products(requests, t6.replace(products=patched.products))
    t7 = t6.replace(products=cut(removed.products))

    def tag(df: DataFrame, family: str) -> DataFrame:
        return df.select("request_id", F.lit(family).alias("family"), F.col("outcome"))

    def per_request(method: str, pattern: str, key: str, outcomes: DataFrame, family: str, missing: str):
        return requests_matching(requests, method, pattern, key).join(outcomes, key, "left").select(
            "request_id", F.lit(family).alias("family"), F.coalesce(F.col("outcome"), F.lit(missing)).alias("outcome")
        )

    def per_change(method: str, pattern: str, family: str, missing: str):
        found = followed.filter("event not in ('known', 'ping')").select("request_id", "outcome", "shipment_id")
        return requests.filter((F.col("method") == method) & F.col("endpoint").rlike(pattern)).join(
            found, "request_id", "left"
        ).select("request_id", F.lit(family).alias("family"), F.coalesce("outcome", F.lit(missing)).alias("outcome"), "shipment_id")

    body_status = P.as_string(P.field("status"))
    valid = P.with_body(requests).filter(body_status.isin("in_transit", "cancelled")).select("request_id", F.lit(True).alias("_valid"))
    status_out = per_change("PUT", S.SHIPMENT_PATH, "shipment_status", "not_updatable").join(valid, "request_id", "left").select(
        "request_id", "family", F.when(F.col("_valid"), F.col("outcome")).otherwise("invalid_status").alias("outcome")
    )
    deletion = per_change("DELETE", S.SHIPMENT_PATH, "shipment_delete", "not_found").drop("shipment_id")
    completion = per_change("POST", S.COMPLETE_PATH, "completion", "not_eligible").join(
        verified.verdicts.select("shipment_id", "verification_status"), "shipment_id", "left"
    ).select("request_id", "family", F.when(F.col("outcome") == "ended", F.col("verification_status")).otherwise(F.col("outcome")).alias("outcome"))
    patched_out = per_request(
        "PUT", products.PRODUCT_PATH, "id", patched.outcomes.select("id", F.lit("updated").alias("outcome")),
        "product_update", "unchanged",
    )
    deleted_out = per_request(
        "DELETE", products.PRODUCT_PATH, "product_id", removed.outcomes, "product_delete", "not_found",
    )
    parts = [
        tag(gps_out, "gps"), tag(scan_out, "scan"), tag(created.outcomes, "shipment_create"),
        status_out, completion, deletion,
        tag(registered.outcomes, "device_register"), tag(approved.outcomes, "device_approve"),
        tag(bound.outcomes, "device_bind"), tag(blacklisted.outcomes, "device_blacklist"),
        tag(rotated.outcomes, "device_rotate_key"), tag(made.outcomes, "product_create"), patched_out, deleted_out,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    tables = {name: t7.table(name) for name in (
        "shipments", "shipment_items", "gps_tracking", "rfid_scans", "missing_products_log", "esp_devices",
        "esp_auth_log", "products",
    )}
    return Replay(out, tables)


def publish_tables(tables: dict[str, DataFrame], out_root: str) -> dict[str, str]:
    """Publish each table as a new snapshot version under ``out_root``; returns the versions."""
    from cargowatch.sources.sinks import publish_snapshot

    return {name: publish_snapshot(df, out_root, name) for name, df in tables.items()}
