WITH history AS ($company_bars),
bars AS (SELECT *, 0 AS scope FROM history WHERE date > (SELECT max(date) - INTERVAL 20 YEAR FROM history))
SELECT * EXCLUDE (scope) FROM ($bar_metrics)
