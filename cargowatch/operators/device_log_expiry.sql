-- Auth log rows older than ninety days before 2026-01-01 UTC are removed.
SELECT count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2025-10-03 00:00:00+00') AS auth_logs_removed,
       count(*) FILTER (WHERE "timestamp" IS NULL OR "timestamp" >= TIMESTAMPTZ '2025-10-03 00:00:00+00') AS auth_logs_kept
FROM esp_auth_log
