-- uses: mail_submissions
SELECT intake_start, sender_key, outlet_code, message_id, received, attachment_name, content_id,
       outlet_code || '_WeeklyOrder_' || week(intake_start + 6) || '.xlsx' AS saved_name
FROM mail_submissions
WHERE submission = 'order'
QUALIFY row_number() OVER (
    PARTITION BY intake_start, sender_key ORDER BY received DESC, message_id DESC
) = 1
