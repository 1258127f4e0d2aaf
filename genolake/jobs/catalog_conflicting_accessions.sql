-- catalog_conflicting_accessions: reference statement of the job's result, over the input tables.
WITH raw AS (
  SELECT CASE WHEN assembly_accession IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE assembly_accession END AS accession,
    CASE WHEN bioproject IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE bioproject END AS bioproject, CASE WHEN biosample IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE biosample END AS biosample, CASE WHEN refseq_category IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE refseq_category END AS refseq_category, taxid, species_taxid,
    CASE WHEN organism_name IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE organism_name END AS organism_name, CASE WHEN infraspecific_name IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE infraspecific_name END AS infraspecific_name, CASE WHEN isolate IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE isolate END AS isolate, CASE WHEN version_status IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE version_status END AS version_status,
    CASE WHEN assembly_level IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE assembly_level END AS assembly_level, CASE WHEN genome_rep IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE genome_rep END AS genome_rep, seq_rel_date, CASE WHEN asm_name IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE asm_name END AS asm_name, CASE WHEN submitter IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE submitter END AS submitter,
    CASE WHEN ftp_path IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE ftp_path END AS ftp_path, CASE WHEN excluded_from_refseq IN ('NA','N/A','NULL','NaN','nan','') THEN NULL ELSE excluded_from_refseq END AS excluded_from_refseq
  FROM assemblies
)
SELECT accession, sum(n) AS n_rows, count(*) AS n_distinct, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM raw GROUP BY ALL) g
GROUP BY accession HAVING sum(n) >= 2
