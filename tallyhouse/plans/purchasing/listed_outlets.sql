-- The outlet rows that have a code.
SELECT *, upper(trim(outlet_code, :space)) AS code FROM outlets WHERE code <> ''
