-- uses: mail_outlet_attribution
SELECT intake_start, sender_key, outlet_code, message_id, subject,
       coalesce(nullif(trim(regexp_replace(
           regexp_replace(body, '\r\n?', chr(10), 'g'),
           '(?is)[^\n]*(regards|thanks|thank you|cheers|sincerely|此致|敬礼|祝好|謝謝|感謝|致敬|敬上'
               || '|顺祝商祺|顺颂时祺|顺颂商祺|顺致敬意|敬請|順頌).*',
           ''
       ), :space), ''), '(无正文)') AS clean_body
FROM mail_outlet_attribution JOIN mail_messages USING (message_id)
WHERE sender_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY intake_start, sender_key ORDER BY received DESC, message_id DESC
) = 1
