-- uses: listed_outlets
WITH senders AS (
    SELECT message_id, received::DATE - ((isodow(received) + 2) % 7)::INT AS intake_start,
           nullif(lower(trim(sender_email, :space)), '') AS sent_from,
           nullif(lower(trim(sender_name, :space)), '') AS sent_as
    FROM mail_messages
    WHERE received IS NOT NULL
), matched AS (
    SELECT *,
           (SELECT arg_max(code, row_id) FROM listed_outlets
            WHERE lower(trim(email, :space)) = sent_from) AS by_email,
           (SELECT arg_max(code, row_id) FROM listed_outlets
            WHERE lower(trim(name_in_email, :space)) = sent_as) AS by_name
    FROM senders
)
SELECT message_id, intake_start,
       CASE WHEN by_email IS NOT NULL THEN 'email' WHEN by_name IS NOT NULL THEN 'name' ELSE 'none' END
           AS matched_by,
       CASE matched_by WHEN 'email' THEN sent_from WHEN 'name' THEN sent_as END AS sender_key,
       coalesce(by_email, by_name) AS outlet_code
FROM matched
