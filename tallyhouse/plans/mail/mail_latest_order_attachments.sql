-- uses: listed_outlets, mail_attachments
WITH orders AS (
    SELECT message_id, received, coalesce(lower(trim(sender_email, :space)), '') AS sent_from,
           lower(trim(sender_name, :space)) AS sent_as
    FROM mail_messages
    WHERE regexp_matches(lower(subject), 'weekly|order')
), matched AS (
    SELECT *,
           (SELECT arg_max(code, row_id) FROM listed_outlets
            WHERE nullif(lower(trim(email, :space)), '') = sent_from) AS by_email,
           (SELECT arg_min(code, row_id) FROM listed_outlets
            WHERE contains(sent_as, nullif(lower(trim(full_name, :space)), ''))) AS by_name
    FROM orders
), newest AS (
    SELECT run_week, message_id, coalesce(by_email, by_name, 'UNKNOWN') AS outlet_code
    FROM (SELECT *, received::DATE + unnest(range(-6, 3))::INT AS run_week FROM matched)
    WHERE isodow(run_week) = 1
    QUALIFY row_number() OVER (
        PARTITION BY run_week, if(by_email IS NULL AND by_name IS NOT NULL, by_name, sent_from)
        ORDER BY received DESC, message_id DESC
    ) = 1
)
SELECT run_week, message_id, attachment_pos, outlet_code,
       outlet_code || '_weekly_order_week' || week(run_week) || '_' || attachment_name AS saved_name
FROM newest JOIN mail_attachments USING (message_id)
WHERE attachment_name IS NOT NULL
