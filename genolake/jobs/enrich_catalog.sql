-- enrich_catalog: reference statement of the job's result, over the input tables.
WITH sci AS (
  SELECT tax_id AS species_taxid, min(name_txt) AS scientific_name
  FROM taxon_names WHERE name_class = 'scientific name' GROUP BY tax_id
)
SELECT a.assembly_accession AS accession, a.species_taxid, s.scientific_name
FROM assemblies a LEFT JOIN sci s ON s.species_taxid = a.species_taxid
