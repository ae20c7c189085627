WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
    FROM ($watchlist_pair_correlations)
    WHERE correlation >= 0.5
), reach (symbol, here) AS (
    SELECT DISTINCT symbol, symbol FROM ($symbol_bars)
    UNION
    SELECT symbol, there FROM reach JOIN links USING (here)
)
SELECT symbol, min(here) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
