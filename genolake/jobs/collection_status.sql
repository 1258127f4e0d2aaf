-- collection_status: reference statement of the job's result, over the input tables.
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
),
picks AS (
  SELECT line_no, regexp_replace(line, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name FROM species_picks
),
sel AS (SELECT DISTINCT name AS scientific_name FROM picks WHERE name <> ''),
wanted AS (
  SELECT accession, scientific_name, ftp_path FROM catalog
  WHERE scientific_name IS NOT NULL AND scientific_name IN (SELECT scientific_name FROM sel)
),
files AS (
  SELECT path, file_name, size_bytes,
    NULLIF(regexp_extract(file_name, '^GCA_[0-9]+\.[0-9]+'), '') AS accession,
    string_split(path, '/')[-2] AS directory
  FROM held_files
  WHERE starts_with(file_name, 'GCA') AND strpos(substr(file_name, 4), 'fasta') > 0
),
inventory AS (
  SELECT accession, max(path) AS path, count(*) AS n_files, sum(size_bytes) AS total_bytes
  FROM files WHERE accession IS NOT NULL GROUP BY accession
),
bases AS (
  SELECT DISTINCT regexp_extract(accession, '^(.*)\.', 1) AS base FROM catalog WHERE contains(accession, '.')
),
recon AS (
  SELECT coalesce(w.accession, h.accession) AS accession,
    CASE WHEN w.accession IS NOT NULL AND h.accession IS NOT NULL THEN 'current'
         WHEN w.accession IS NOT NULL THEN 'new' ELSE 'old' END AS state,
    h.path, h.total_bytes
  FROM wanted w FULL JOIN inventory h ON w.accession = h.accession
),
assessed AS (
  SELECT r.accession, r.state,
    CASE WHEN r.state <> 'old' THEN NULL
         WHEN r.accession IN (SELECT accession FROM catalog) THEN 'out_of_scope'
         WHEN contains(r.accession, '.') AND regexp_extract(r.accession, '^(.*)\.', 1) IN (SELECT base FROM bases) THEN 'superseded'
         ELSE 'withdrawn' END AS reason,
    r.path, c.scientific_name, c.ftp_path, r.total_bytes
  FROM recon r LEFT JOIN catalog c ON c.accession = r.accession
)
SELECT count(*) FILTER (WHERE state IN ('current', 'old')) AS n_local,
  count(*) FILTER (WHERE state = 'new') AS n_new, count(*) FILTER (WHERE state = 'old') AS n_old,
  count(*) FILTER (WHERE state = 'new') = 0 AS up_to_date
FROM assessed
