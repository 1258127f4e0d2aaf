-- scan_species_list: reference statement of the job's result, over the input tables.
WITH picks AS (
  SELECT line_no, regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name FROM species_picks
),
sel AS (SELECT DISTINCT name AS scientific_name FROM picks WHERE name <> '')
SELECT scientific_name FROM sel
