-- A day early enough to catch up from any mark and to fill any gap.
-- uses: refresh_plan, snapshot_rows
SELECT least(DATE '2026-01-01', (SELECT min(mark) FROM refresh_plan), (SELECT min(fecha) FROM snapshot_rows)) AS day
