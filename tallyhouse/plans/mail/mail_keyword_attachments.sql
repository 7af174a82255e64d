-- uses: mail_outlet_attribution, mail_attachments
SELECT message_id, attachment_pos, intake_start, outlet_code, attachment_name,
       outlet_code || '_WeeklyOrder-Week' || week(intake_start + 6)
           || regexp_extract(attachment_name, '\.[^.]*$') AS saved_name
FROM mail_outlet_attribution JOIN mail_attachments USING (message_id)
WHERE matched_by = 'email' AND attachment_name IS NOT NULL AND (
    regexp_matches(lower(subject), 'weekly order|order form|ordering')
    OR regexp_matches(lower(attachment_name), 'weekly order|order form|ordering')
)
