-- with: staged_versions, kept_drugs, kept_reactions
SELECT
    unnest(['silver.int_events', 'gold.fact_event']) AS table_name,
    count(*) AS row_count,
    count(DISTINCT id) AS reports
FROM staged_versions
UNION ALL
SELECT
    unnest(['silver.int_event_drugs', 'gold.fact_event_drug']),
    count(*),
    count(DISTINCT event_id)
FROM kept_drugs WHERE scope = 'staged'
UNION ALL
SELECT
    unnest(['silver.int_event_reactions', 'gold.fact_event_reaction']),
    count(*),
    count(DISTINCT event_id)
FROM kept_reactions WHERE scope = 'staged'
UNION ALL
SELECT 'gold.dim_drug_ingredient', count(DISTINCT (medicinal_product, active_substance)), NULL
FROM kept_drugs WHERE scope = 'staged'
