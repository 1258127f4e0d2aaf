-- taxonomy_name_conflicts: reference statement of the job's result, over the input tables.
SELECT u.species_taxid, coalesce(n.n_names, 0) AS n_names, n.chosen
FROM (SELECT DISTINCT species_taxid FROM assemblies WHERE species_taxid IS NOT NULL) u
LEFT JOIN (SELECT tax_id, count(DISTINCT name_txt) AS n_names, min(name_txt) AS chosen
           FROM taxon_names WHERE name_class = 'scientific name' GROUP BY tax_id) n ON n.tax_id = u.species_taxid
WHERE coalesce(n.n_names, 0) = 0 OR n.n_names >= 2
