-- sanitize_text: reference statement of the job's result, over the input tables.
SELECT assembly_accession AS accession, regexp_replace(organism_name, '[^\p{L}\p{Nd}]+', '_', 'g') AS organism_name,
  regexp_replace(infraspecific_name, '[^\p{L}\p{Nd}]+', '_', 'g') AS infraspecific_name, regexp_replace(isolate, '[^\p{L}\p{Nd}]+', '_', 'g') AS isolate, regexp_replace(assembly_level, '[^\p{L}\p{Nd}]+', '_', 'g') AS assembly_level
FROM assemblies
