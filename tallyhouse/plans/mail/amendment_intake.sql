-- uses: mail_submissions
SELECT intake_start, sender_key, outlet_code, message_id, received, found_by, attachment_name,
       content_id, outlet_code || '_Amendment_' || week(intake_start + 6) || '.xlsx' AS saved_name
FROM mail_submissions
WHERE submission = 'amendment'
QUALIFY row_number() OVER (
    PARTITION BY intake_start, sender_key ORDER BY received DESC, message_id DESC
) = 1
