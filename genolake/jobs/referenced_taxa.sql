-- referenced_taxa: reference statement of the job's result, over the input tables.
WITH sci AS (
  SELECT tax_id AS species_taxid, min(name_txt) AS scientific_name
  FROM taxon_names WHERE name_class = 'scientific name' GROUP BY tax_id
)
SELECT u.species_taxid, regexp_replace(s.scientific_name, '[^\p{L}\p{Nd}]+', '_', 'g') AS scientific_name
FROM (SELECT DISTINCT species_taxid FROM assemblies WHERE species_taxid IS NOT NULL) u
LEFT JOIN sci s ON s.species_taxid = u.species_taxid
