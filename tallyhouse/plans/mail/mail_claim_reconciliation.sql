-- uses: mail_latest_bodies, order_checklist
WITH body_lines AS (
    SELECT *, trim(unnest(string_split(clean_body, chr(10))), :space) AS line,
           generate_subscripts(string_split(clean_body, chr(10)), 1) AS line_no
    FROM mail_latest_bodies
), claims AS (
    SELECT message_id, (row_number() OVER (PARTITION BY message_id ORDER BY line_no))::INT AS claim_no,
           intake_start + 10 AS week_start, outlet_code,
           trim(regexp_replace(line, '^\d+\.', ''), :space) AS claim
    FROM body_lines
    WHERE regexp_matches(line, '^\d+\..')
), cores AS (
    SELECT name, nullif(upper(regexp_replace(regexp_replace(regexp_replace(
        name, '\(.*?\)', '', 'gs'), 'update', '', 'gi'), '[^A-Za-z0-9]', '', 'g'
    )), '') AS core
    FROM (SELECT claim AS name FROM claims UNION SELECT supplier FROM order_checklist)
), covered AS (
    SELECT * FROM order_checklist JOIN cores ON name = supplier WHERE status = 'covered'
)
SELECT c.*, count(supplier) > 0 AS integrated, min(supplier) AS matched_supplier
FROM claims c
JOIN cores own ON own.name = claim
LEFT JOIN covered s ON s.week_start = c.week_start AND s.outlet = c.outlet_code AND (
    contains(own.core, s.core) OR contains(s.core, own.core)
    OR contains(own.core, s.core[:4]) OR contains(s.core, own.core[:4])
)
GROUP BY ALL
