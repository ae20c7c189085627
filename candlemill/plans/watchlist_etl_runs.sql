WITH bars AS (SELECT *, run_id AS scope FROM ($run_bars))
SELECT scope AS run_id, * EXCLUDE (scope) FROM ($bar_metrics)
