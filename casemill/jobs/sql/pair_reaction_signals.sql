-- with: known_mentions, report_reactions
WITH pairs AS (
    SELECT a.event_id, a.active_substance AS drug_a, b.active_substance AS drug_b
    FROM known_mentions a
    JOIN known_mentions b ON a.event_id = b.event_id AND a.active_substance < b.active_substance
),
triples AS (
    SELECT drug_a, drug_b, reaction_name, count(*) AS n
    FROM pairs JOIN report_reactions USING (event_id)
    GROUP BY ALL
    HAVING n >= 3
),
pair_totals AS (SELECT drug_a, drug_b, count(*) AS pair_reports FROM pairs GROUP BY ALL),
totals AS (SELECT active_substance, count(*) AS total FROM known_mentions GROUP BY ALL),
singles AS (
    SELECT active_substance, reaction_name, total, count(*) AS n
    FROM known_mentions
    JOIN report_reactions USING (event_id)
    JOIN totals USING (active_substance)
    GROUP BY ALL
)
SELECT
    drug_a,
    drug_b,
    t.reaction_name,
    t.n AS reports,
    pair_reports,
    t.n / pair_reports AS pair_rate,
    (a.n - t.n) / nullif(a.total - pair_reports, 0) AS rate_a,
    (b.n - t.n) / nullif(b.total - pair_reports, 0) AS rate_b
FROM triples t
JOIN pair_totals USING (drug_a, drug_b)
JOIN singles a ON a.active_substance = drug_a AND a.reaction_name = t.reaction_name
JOIN singles b ON b.active_substance = drug_b AND b.reaction_name = t.reaction_name
