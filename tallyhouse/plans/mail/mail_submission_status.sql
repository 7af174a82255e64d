-- uses: mail_outlet_attribution, weekly_order_intake, listed_outlets
WITH expected AS (
    SELECT unnest((SELECT list(DISTINCT intake_start) FROM mail_outlet_attribution)) AS intake_start,
           outlet_code
    FROM (SELECT DISTINCT code AS outlet_code FROM listed_outlets)
), counted AS (
    SELECT intake_start, outlet_code, count(a.message_id) AS message_count,
           count(DISTINCT p.message_id) AS picked,
           count(DISTINCT sender_key) FILTER (p.message_id IS NULL) AS skipped
    FROM expected
    LEFT JOIN mail_outlet_attribution a USING (intake_start, outlet_code)
    LEFT JOIN weekly_order_intake p USING (intake_start, outlet_code, sender_key)
    GROUP BY ALL
)
SELECT intake_start, true AS is_outlet, outlet_code AS sender,
       CASE WHEN picked > 0 THEN 'submitted' WHEN message_count > 0 THEN 'no_form' ELSE 'silent' END
           AS status,
       message_count, picked, skipped
FROM counted
UNION ALL
SELECT intake_start, false, coalesce(lower(trim(sender_email, :space)), '') AS sender,
       'unknown_sender', count(*), 0, 0
FROM mail_outlet_attribution JOIN mail_messages USING (message_id)
WHERE outlet_code IS NULL
GROUP BY intake_start, sender
