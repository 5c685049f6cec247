"""Reference SQL (DuckDB dialect) for alignment, call, manifest and genome jobs, over the stored tables."""

from methylframe.plans.site_sql import CONTIGS_CTE

FILTER_ALIGNMENTS_SQL = """
SELECT barcode, qname, flag, rname, pos, mapq, cigar, rnext, pnext, tlen, seq, qual, tags
FROM alignments
WHERE (flag & (4 | 256 | 512 | 2048)) = 0 AND mapq >= 10 AND ((flag & 1) = 0 OR (flag & 2) = 2)
"""

CLEAN_READ_NAMES_SQL = """
SELECT barcode, flag, qname, regexp_replace(qname, '[^!-?A-~]', '_', 'g') AS clean_qname FROM alignments
"""

# Summed CIGAR lengths of the M, = and X operations, and the NM value.
ALIGNMENT_STATS_SQL = r"""
WITH p AS (
  SELECT *, (flag & 4) = 0 AS mapped,
         TRY_CAST(NULLIF(regexp_extract(tags, '(?:^|\t)NM:[^:\t]*:([^\t]*)', 1), '') AS INTEGER) AS nm,
         list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[M=X]', 1), lambda x: CAST(x AS BIGINT))) AS aln
  FROM alignments WHERE (flag & (256 | 2048)) = 0),
q AS (SELECT barcode, sum(ascii(c) - 33) AS qs, count(*) AS qn
      FROM (SELECT barcode, unnest(string_split(qual, '')) AS c FROM p WHERE qual <> '*') GROUP BY barcode),
a AS (
  SELECT barcode, count(*) AS total, count(*) FILTER (WHERE mapped) AS mapped,
         count(*) FILTER (WHERE (flag & 1) = 1) AS paired,
         count(*) FILTER (WHERE (flag & 3) = 3 AND mapped) AS properly_paired,
         count(*) FILTER (WHERE mapped AND mapq = 0) AS mapq0,
         count(*) FILTER (WHERE (flag & 1024) = 1024) AS duplicates,
         coalesce(sum(length(seq)), 0) AS bases,
         coalesce(sum(nm) FILTER (WHERE mapped), 0) AS mismatches,
         coalesce(sum(coalesce(aln, 0)) FILTER (WHERE mapped), 0) AS aligned_bases,
         avg(tlen) FILTER (WHERE (flag & 3) = 3 AND mapped AND tlen > 0) AS insert_mean,
         stddev_pop(tlen) FILTER (WHERE (flag & 3) = 3 AND mapped AND tlen > 0) AS insert_sd
  FROM p GROUP BY barcode)
SELECT a.barcode, CAST(total AS BIGINT) AS total, CAST(mapped AS BIGINT) AS mapped,
       CAST(total - mapped AS BIGINT) AS unmapped, CAST(paired AS BIGINT) AS paired,
       CAST(properly_paired AS BIGINT) AS properly_paired, CAST(mapq0 AS BIGINT) AS mapq0,
       CAST(duplicates AS BIGINT) AS duplicates, CAST(bases AS BIGINT) AS bases,
       CAST(mismatches AS BIGINT) AS mismatches, CAST(aligned_bases AS BIGINT) AS aligned_bases,
       CASE WHEN aligned_bases > 0 THEN mismatches / aligned_bases END AS error_rate,
       q.qs / q.qn AS mean_quality, insert_mean, insert_sd
FROM a LEFT JOIN q USING (barcode)
"""

MAPPING_REPORT_SQL = """
WITH ds AS (SELECT barcode, max(dataset) AS dataset FROM sample_sheet GROUP BY barcode),
s AS (
  SELECT a.barcode, ds.dataset, count(*) AS reads,
         count(*) FILTER (WHERE (flag & 4) = 4) AS unmapped,
         count(*) FILTER (WHERE (flag & 4) = 0 AND mapq >= 20) AS unique_reads,
         count(*) FILTER (WHERE (flag & 4) = 0 AND mapq < 20) AS multi_reads,
         count(*) FILTER (WHERE (flag & 67) = 67 AND (flag & 4) = 0) AS correct_pairs
  FROM alignments a LEFT JOIN ds USING (barcode) WHERE (flag & (256 | 2048)) = 0 GROUP BY ALL),
r AS (
  SELECT 'sample' AS level, barcode, dataset, reads, unmapped, unique_reads, multi_reads, correct_pairs FROM s
  UNION ALL
  SELECT 'dataset', NULL, dataset, sum(reads), sum(unmapped), sum(unique_reads), sum(multi_reads), sum(correct_pairs)
  FROM s GROUP BY dataset
  UNION ALL
  SELECT 'all', NULL, NULL, sum(reads), sum(unmapped), sum(unique_reads), sum(multi_reads), sum(correct_pairs) FROM s)
SELECT level, barcode, dataset, CAST(reads AS BIGINT) AS reads, CAST(unmapped AS BIGINT) AS unmapped,
       CAST(unique_reads AS BIGINT) AS unique_reads, CAST(multi_reads AS BIGINT) AS multi_reads,
       CAST(correct_pairs AS BIGINT) AS correct_pairs,
       CASE WHEN reads > 0 THEN unique_reads / reads END AS unique_share
FROM r
"""

ALIGNMENT_HISTOGRAMS_SQL = r"""
WITH p AS (SELECT barcode, seq, mapq, tlen,
                  TRY_CAST(NULLIF(regexp_extract(tags, '(?:^|\t)NM:[^:\t]*:([^\t]*)', 1), '') AS BIGINT) AS nm
           FROM alignments WHERE (flag & (4 | 256 | 2048)) = 0),
v AS (SELECT barcode, 'read_length' AS metric, CAST(length(seq) AS BIGINT) AS value FROM p
      UNION ALL SELECT barcode, 'mismatches', nm FROM p WHERE nm IS NOT NULL
      UNION ALL SELECT barcode, 'mapq', CAST(mapq AS BIGINT) FROM p
      UNION ALL SELECT barcode, 'insert_size', tlen FROM p WHERE tlen > 0)
SELECT barcode, metric, value, count(*) AS n FROM v GROUP BY ALL
"""

TAG_READ_GROUPS_SQL = """
WITH ds AS (SELECT barcode, max(dataset) AS dataset FROM sample_sheet GROUP BY barcode)
SELECT a.barcode, qname, flag, ds.dataset AS rg_id, ds.dataset AS rg_pu,
       CASE WHEN ds.dataset IS NOT NULL THEN a.barcode END AS rg_bc,
       CASE WHEN ds.dataset IS NOT NULL THEN a.barcode END AS rg_sm,
       CASE WHEN ds.dataset IS NULL THEN tags WHEN tags = '' THEN 'RG:Z:' || ds.dataset
            ELSE tags || chr(9) || 'RG:Z:' || ds.dataset END AS tags
FROM alignments a LEFT JOIN ds USING (barcode)
"""

VALIDATE_MANIFEST_SQL = r"""
WITH r AS (
  SELECT file_accession, experiment_accession, unnest([
    CASE WHEN file_accession IS NULL THEN 'required_file_accession' END,
    CASE WHEN experiment_accession IS NULL THEN 'required_experiment_accession' END,
    CASE WHEN download_url IS NULL THEN 'required_download_url' END,
    CASE WHEN bio_rep IS NULL THEN 'required_bio_rep' END,
    CASE WHEN tech_rep IS NULL THEN 'required_tech_rep' END,
    CASE WHEN run_type IS NULL THEN 'required_run_type' END,
    CASE WHEN paired_end IS NULL THEN 'required_paired_end' END,
    CASE WHEN NOT regexp_full_match(file_accession, 'ENCFF[A-Z0-9]{6}') THEN 'file_accession_pattern' END,
    CASE WHEN NOT regexp_full_match(experiment_accession, 'ENCSR[A-Z0-9]{6}') THEN 'experiment_accession_pattern' END,
    CASE WHEN paired_with IS NOT NULL AND NOT coalesce(regexp_full_match(
           CASE WHEN len(string_split(paired_with, '/')) >= 2 THEN string_split(paired_with, '/')[-2] END,
           'ENCFF[A-Z0-9]{6}'), false) THEN 'paired_with_pattern' END,
    CASE WHEN NOT (regexp_matches(download_url, '(\.fastq|\.fq|\.fastq\.gz|\.fq\.gz)$')
                   OR regexp_matches(download_url, '^https?://')) THEN 'file_path_format' END,
    CASE WHEN NOT (bio_rep BETWEEN 1 AND 20) THEN 'bio_rep_range' END,
    CASE WHEN NOT regexp_full_match(tech_rep, '[0-9]+_[0-9]+') THEN 'tech_rep_pattern' END,
    CASE WHEN run_type NOT IN ('paired-ended', 'single-ended') THEN 'run_type_enum' END,
    CASE WHEN paired_end NOT IN (1, 2) THEN 'paired_end_enum' END]) AS rule
  FROM portal_files)
SELECT file_accession, experiment_accession, rule FROM r WHERE rule IS NOT NULL
"""

SHEET_FROM_MATES_SQL = """
WITH l AS (SELECT file_accession, experiment_accession, '/data/fastq/' || file_accession || '.fastq.gz' AS path,
                  CASE WHEN len(string_split(paired_with, '/')) >= 2 THEN string_split(paired_with, '/')[-2] END AS mate
           FROM portal_files WHERE paired_end = 1),
r AS (SELECT file_accession, '/data/fastq/' || file_accession || '.fastq.gz' AS path FROM portal_files
      WHERE paired_end = 2)
SELECT CAST(CAST(('0x' || substr(md5(l.file_accession), 1, 15)) AS UBIGINT) AS VARCHAR) AS barcode,
       l.file_accession AS name, l.experiment_accession AS dataset, l.path AS file1, r.path AS file2
FROM l LEFT JOIN r ON r.file_accession = l.mate
"""

CONVERSION_RATE_SQL = """
WITH c AS (SELECT DISTINCT * FROM genotype_calls),
t AS (SELECT barcode, chrom, ref, string_split(string_split(sample, ':')[list_position(string_split(format, ':'), 'MC8')], ',') AS m
      FROM c),
a AS (SELECT barcode,
        coalesce(sum(CASE WHEN chrom = 'ctl_phage' AND ref = 'C' THEN CAST(m[4] AS BIGINT) END), 0)
        + coalesce(sum(CASE WHEN chrom = 'ctl_phage' AND ref = 'G' THEN CAST(m[5] AS BIGINT) END), 0) AS converted,
        coalesce(sum(CASE WHEN chrom = 'ctl_phage' AND ref = 'C' THEN CAST(m[2] AS BIGINT) END), 0)
        + coalesce(sum(CASE WHEN chrom = 'ctl_phage' AND ref = 'G' THEN CAST(m[7] AS BIGINT) END), 0) AS unconverted
      FROM t GROUP BY barcode)
SELECT barcode, CAST(converted AS BIGINT) AS converted, CAST(unconverted AS BIGINT) AS unconverted,
       CASE WHEN converted + unconverted > 0 THEN converted / (converted + unconverted) END AS conversion_rate
FROM a
"""

CONTIG_GROUP_BEDS_SQL = f"""
WITH {CONTIGS_CTE}
SELECT CASE WHEN chrom IN ({", ".join(f"'chr{i}'" for i in list(range(1, 23)) + ["X", "Y"])}) THEN chrom
            ELSE 'Pool' END AS pool,
       chrom, CAST(0 AS BIGINT) AS start_pos, length AS end_pos
FROM contigs
"""
