-- Form cells with their trimmed text, and their date in any spelling if it is in the file's week.
SELECT *, trim(cell_text, :space) AS text, [
    day FOR day IN [week_start + n::INT FOR n IN range(7)]
    IF cell_time::DATE = day
        OR floor(cell_number) = day - DATE '1899-12-30'
        OR lower(trim(cell_text, :space))
            IN (lower(strftime(day, '%-d-%b')), lower(strftime(day, '%d-%b')))
][1] AS week_day
FROM form_cells
WHERE folder <> 'supplies'
