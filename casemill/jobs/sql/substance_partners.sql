-- with: mentions
WITH partners AS (
    SELECT a.active_substance, b.active_substance AS partner, count(*) AS co_reported_events
    FROM mentions a
    JOIN mentions b ON a.event_id = b.event_id AND a.active_substance <> b.active_substance
    WHERE a.serious
    GROUP BY ALL
),
totals AS (
    SELECT active_substance, count(*) AS serious_reports FROM mentions WHERE serious GROUP BY ALL
)
SELECT
    active_substance,
    partner,
    row_number() OVER (
        PARTITION BY active_substance ORDER BY co_reported_events DESC, partner
    )::INT AS partner_rank,
    co_reported_events,
    serious_reports
FROM partners
JOIN totals USING (active_substance)
QUALIFY partner_rank <= 20
