-- The metric table of all listed companies over their whole history.
WITH bars AS (SELECT *, 0 AS scope FROM ($company_bars))
SELECT * EXCLUDE (scope) FROM ($bar_metrics)
