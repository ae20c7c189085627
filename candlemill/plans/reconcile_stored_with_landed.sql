SELECT company,
       count(*) FILTER (action = 'unchanged') AS matching,
       count(*) FILTER (action = 'updated') AS differing,
       count(*) FILTER (action = 'inserted') AS missing_in_store,
       count(*) FILTER (action = 'kept') AS only_in_store,
       min(date) FILTER (action <> 'unchanged') AS first_mismatch
FROM ($upsert_revised_bars)
GROUP BY company
