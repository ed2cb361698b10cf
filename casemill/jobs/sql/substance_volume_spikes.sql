-- with: substance_months
SELECT m.active_substance, m.month, m.report_count, coalesce(sum(p.report_count), 0) / 6 AS baseline
FROM substance_months m
LEFT JOIN substance_months p
    ON p.active_substance = m.active_substance
    AND date_diff('month', p.month, m.month) BETWEEN 1 AND 6
WHERE m.report_count >= 5
    AND date_diff('month', (SELECT min(transmission_date) FROM history_events), m.month) >= 6
GROUP BY ALL
HAVING 6 * m.report_count >= 3 * coalesce(sum(p.report_count), 0)
