WITH profiles AS (
    SELECT 'history_events' AS table_name, * FROM (
        UNPIVOT (
            SELECT [
                count(*),
                count(COLUMNS(*)),
                count(CASE WHEN COLUMNS(*)::VARCHAR IN ('unknown', '') THEN 1 END),
                count(DISTINCT COLUMNS(*))
            ] AS '\0'
            FROM history_events
        ) ON COLUMNS(*) INTO NAME column_name VALUE counts
    )
    UNION ALL
    SELECT 'history_drugs' AS table_name, * FROM (
        UNPIVOT (
            SELECT [
                count(*),
                count(COLUMNS(*)),
                count(CASE WHEN COLUMNS(*)::VARCHAR IN ('unknown', '') THEN 1 END),
                count(DISTINCT COLUMNS(*))
            ] AS '\0'
            FROM history_drugs
        ) ON COLUMNS(*) INTO NAME column_name VALUE counts
    )
    UNION ALL
    SELECT 'history_reactions' AS table_name, * FROM (
        UNPIVOT (
            SELECT [
                count(*),
                count(COLUMNS(*)),
                count(CASE WHEN COLUMNS(*)::VARCHAR IN ('unknown', '') THEN 1 END),
                count(DISTINCT COLUMNS(*))
            ] AS '\0'
            FROM history_reactions
        ) ON COLUMNS(*) INTO NAME column_name VALUE counts
    )
    UNION ALL
    SELECT 'drug_ingredients' AS table_name, * FROM (
        UNPIVOT (
            SELECT [
                count(*),
                count(COLUMNS(*)),
                count(CASE WHEN COLUMNS(*)::VARCHAR IN ('unknown', '') THEN 1 END),
                count(DISTINCT COLUMNS(*))
            ] AS '\0'
            FROM drug_ingredients
        ) ON COLUMNS(*) INTO NAME column_name VALUE counts
    )
)
SELECT
    table_name,
    column_name,
    counts[1] AS row_count,
    counts[1] - counts[2] AS null_rows,
    counts[3] AS unknown_rows,
    counts[4] AS distinct_values
FROM profiles
