-- One row per attachment, with its position from 1.
SELECT message_id, received, coalesce(subject, '') AS subject,
       generate_subscripts(attachments, 1)::INT AS attachment_pos,
       unnest(attachments).name AS attachment_name, unnest(attachments).content_id AS content_id
FROM mail_messages
