-- scan_taxonomy: reference statement of the job's result, over the input tables.
SELECT tax_id, name_txt AS name, name_class FROM taxon_names
