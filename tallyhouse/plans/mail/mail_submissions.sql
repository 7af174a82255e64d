-- The order and the amendment that each outlet message submits.
-- uses: mail_outlet_attribution, mail_attachments
WITH sheets AS (
    SELECT *, regexp_matches(lower(attachment_name), 'amend|adment') AS name_amends,
           regexp_matches(lower(subject), 'amend|adment') AS subject_amends
    FROM mail_outlet_attribution JOIN mail_attachments USING (message_id)
    WHERE outlet_code IS NOT NULL AND regexp_matches(lower(attachment_name), '\.xlsx?$')
)
SELECT *, 'order' AS submission, NULL AS found_by FROM sheets
WHERE NOT name_amends AND NOT subject_amends
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY attachment_pos) = 1
UNION ALL
SELECT *, 'amendment', if(name_amends, 'name', 'subject') FROM sheets
WHERE name_amends OR subject_amends
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY name_amends DESC, attachment_pos) = 1
