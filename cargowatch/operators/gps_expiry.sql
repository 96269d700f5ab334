-- Pings older than two days before 2026-01-01 UTC are removed.
SELECT count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2025-12-30 00:00:00+00') AS removed,
       count(*) FILTER (WHERE "timestamp" IS NULL OR "timestamp" >= TIMESTAMPTZ '2025-12-30 00:00:00+00') AS kept
FROM gps_tracking
