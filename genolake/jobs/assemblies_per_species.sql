-- assemblies_per_species: reference statement of the job's result, over the input tables.
WITH raw AS (
  SELECT CASE WHEN assembly_accession IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE assembly_accession END AS accession,
    CASE WHEN bioproject IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE bioproject END AS bioproject, CASE WHEN biosample IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE biosample END AS biosample, CASE WHEN refseq_category IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE refseq_category END AS refseq_category, taxid, species_taxid,
    CASE WHEN organism_name IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE organism_name END AS organism_name, CASE WHEN infraspecific_name IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE infraspecific_name END AS infraspecific_name, CASE WHEN isolate IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE isolate END AS isolate, CASE WHEN version_status IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE version_status END AS version_status,
    CASE WHEN assembly_level IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE assembly_level END AS assembly_level, CASE WHEN genome_rep IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE genome_rep END AS genome_rep, seq_rel_date, CASE WHEN asm_name IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE asm_name END AS asm_name, CASE WHEN submitter IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE submitter END AS submitter,
    CASE WHEN ftp_path IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE ftp_path END AS ftp_path, CASE WHEN excluded_from_refseq IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE excluded_from_refseq END AS excluded_from_refseq
  FROM assemblies
),
dedup AS (SELECT DISTINCT * FROM raw),
keep AS (
  SELECT * FROM dedup
  WHERE accession IN (SELECT accession FROM dedup GROUP BY accession HAVING count(*) = 1)
),
sci AS (
  SELECT tax_id AS species_taxid, min(name_txt) AS scientific_name
  FROM taxon_names WHERE name_class = 'scientific name' GROUP BY tax_id
),
catalog AS (
  SELECT k.accession, k.species_taxid, regexp_replace(s.scientific_name, '[^\p{L}\p{Nd}]+', '_', 'g') AS scientific_name,
    regexp_replace(k.organism_name, '[^\p{L}\p{Nd}]+', '_', 'g') AS organism_name, regexp_replace(k.infraspecific_name, '[^\p{L}\p{Nd}]+', '_', 'g') AS infraspecific_name,
    regexp_replace(k.isolate, '[^\p{L}\p{Nd}]+', '_', 'g') AS isolate, regexp_replace(k.assembly_level, '[^\p{L}\p{Nd}]+', '_', 'g') AS assembly_level, k.ftp_path, k.taxid,
    k.bioproject, k.biosample, k.refseq_category, k.version_status, k.genome_rep, k.seq_rel_date,
    k.asm_name, k.submitter, k.excluded_from_refseq
  FROM keep k LEFT JOIN sci s ON s.species_taxid = k.species_taxid
)
SELECT scientific_name, count(*) AS n_assemblies,
  count(*) FILTER (WHERE assembly_level = 'Complete_Genome') AS n_complete,
  min(seq_rel_date) AS first_release, max(seq_rel_date) AS last_release
FROM catalog GROUP BY scientific_name
