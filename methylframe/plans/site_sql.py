"""Reference SQL (DuckDB dialect) for the site jobs, over tables registered under their stored names.

Each statement states what a job returns, independently of the Spark plan,
and the test suite compares the two on stored tables.
"""

# Sites with barcode and context derived from the file name.
SITES_CTE = """
sites AS (
  SELECT split_part(regexp_extract(file_path, '[^/]*$'), '_', 1) AS barcode,
         CASE WHEN ends_with(file_path, '_cpg.bed.gz') THEN 'CG'
              WHEN ends_with(file_path, '_chg.bed.gz') THEN 'CHG'
              WHEN ends_with(file_path, '_chh.bed.gz') THEN 'CHH' END AS context,
         CASE WHEN ends_with(file_path, '_cpg.bed.gz') THEN 'cpg'
              WHEN ends_with(file_path, '_chg.bed.gz') THEN 'chg'
              WHEN ends_with(file_path, '_chh.bed.gz') THEN 'chh' END AS code,
         *
  FROM bedmethyl_sites
  WHERE ends_with(file_path, '_cpg.bed.gz') OR ends_with(file_path, '_chg.bed.gz')
     OR ends_with(file_path, '_chh.bed.gz'))
"""

# Contigs of the genome lines with their lengths (white space removed).
CONTIGS_CTE = r"""
marked AS (
  SELECT file_name, line_no, line,
         max(CASE WHEN starts_with(line, '>') THEN line_no END)
           OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS hdr
  FROM genome_lines),
hdrs AS (
  SELECT file_name, line_no, regexp_extract(line, '^>(\S*)', 1) AS chrom,
         CAST(row_number() OVER (ORDER BY file_name, line_no) - 1 AS INTEGER) AS contig_rank
  FROM genome_lines WHERE starts_with(line, '>')),
lens AS (
  SELECT file_name, hdr, sum(length(regexp_replace(line, '\s', '', 'g'))) AS length
  FROM marked WHERE NOT starts_with(line, '>') AND hdr IS NOT NULL GROUP BY ALL),
contigs AS (
  SELECT h.chrom, h.contig_rank, CAST(coalesce(l.length, 0) AS BIGINT) AS length, h.file_name
  FROM hdrs h LEFT JOIN lens l ON l.file_name = h.file_name AND l.hdr = h.line_no)
"""

EXPERIMENT_GROUPS_SQL = """
SELECT split_part(dataset, '_', 1) AS experiment, list_sort(list(DISTINCT barcode)) AS barcodes
FROM sample_sheet GROUP BY 1
"""

# Pearson r over matched row pairs, NULL with fewer than two matches or a constant side.
_PAIR_STATS = """
count(*) AS n, corr(ka.x, kb.x) AS r,
min(ka.x) AS lo_a, max(ka.x) AS hi_a, min(kb.x) AS lo_b, max(kb.x) AS hi_b
"""
_PEARSON = "CASE WHEN m.n >= 2 AND m.lo_a < m.hi_a AND m.lo_b < m.hi_b THEN m.r END"

KEPT_CTE = """
kept AS (SELECT barcode, chrom, start_pos, end_pos, methylation_pct AS x
         FROM sites WHERE context = 'CG' AND coverage >= 10)
"""

PAIR_CORRELATION_SQL = f"""
WITH {SITES_CTE}, {KEPT_CTE},
chosen AS (SELECT min(barcode) AS barcode_a, max(barcode) AS barcode_b FROM (
  SELECT DISTINCT barcode FROM sites WHERE context = 'CG' ORDER BY barcode LIMIT 2)),
m AS (SELECT c.barcode_a, c.barcode_b, {_PAIR_STATS}
      FROM chosen c JOIN kept ka ON ka.barcode = c.barcode_a
      JOIN kept kb ON kb.barcode = c.barcode_b AND ka.chrom = kb.chrom
       AND ka.start_pos = kb.start_pos AND ka.end_pos = kb.end_pos
      GROUP BY ALL)
SELECT c.barcode_a, c.barcode_b, CAST(coalesce(m.n, 0) AS BIGINT) AS n_sites, {_PEARSON} AS pearson
FROM chosen c LEFT JOIN m USING (barcode_a, barcode_b)
"""

REPLICATE_CORRELATION_SQL = f"""
WITH {SITES_CTE}, {KEPT_CTE},
mem AS (SELECT DISTINCT split_part(dataset, '_', 1) AS experiment, barcode FROM sample_sheet),
pairs AS (SELECT a.experiment, a.barcode AS barcode_a, b.barcode AS barcode_b
          FROM mem a JOIN mem b ON a.experiment = b.experiment),
m AS (SELECT p.experiment, p.barcode_a, p.barcode_b, {_PAIR_STATS}
      FROM pairs p JOIN kept ka ON ka.barcode = p.barcode_a
      JOIN kept kb ON kb.barcode = p.barcode_b AND ka.chrom = kb.chrom
       AND ka.start_pos = kb.start_pos AND ka.end_pos = kb.end_pos
      WHERE p.barcode_a <> p.barcode_b GROUP BY ALL),
own AS (SELECT barcode, count(*) AS n FROM kept GROUP BY barcode)
SELECT p.experiment, p.barcode_a, p.barcode_b,
       CAST(CASE WHEN p.barcode_a = p.barcode_b THEN coalesce(o.n, 0) ELSE coalesce(m.n, 0) END AS BIGINT) AS n_sites,
       CASE WHEN p.barcode_a = p.barcode_b THEN 1.0 ELSE {_PEARSON} END AS pearson
FROM pairs p LEFT JOIN m USING (experiment, barcode_a, barcode_b)
LEFT JOIN own o ON o.barcode = p.barcode_a
"""

LEGACY_PAIR_CORRELATION_QC_SQL = f"""
WITH {SITES_CTE}, {KEPT_CTE},
mem AS (SELECT DISTINCT split_part(dataset, '_', 1) AS experiment, barcode FROM sample_sheet),
pairs AS (SELECT experiment, min(barcode) AS barcode_a, max(barcode) AS barcode_b
          FROM mem GROUP BY experiment HAVING count(*) = 2),
m AS (SELECT p.experiment, p.barcode_a, p.barcode_b, {_PAIR_STATS}
      FROM pairs p JOIN kept ka ON ka.barcode = p.barcode_a
      JOIN kept kb ON kb.barcode = p.barcode_b AND ka.chrom = kb.chrom
       AND ka.start_pos = kb.start_pos AND ka.end_pos = kb.end_pos
      GROUP BY ALL),
r AS (SELECT p.experiment, p.barcode_a, p.barcode_b, {_PEARSON} AS pearson
      FROM pairs p LEFT JOIN m USING (experiment, barcode_a, barcode_b))
SELECT experiment, barcode_a, barcode_b, pearson,
       CASE WHEN pearson IS NOT NULL THEN
         json_object('pearson_correlation', json_object('pearson_correlation', pearson))::VARCHAR END AS qc_json
FROM r
"""

COHORT_WIDE_CORRELATION_SQL = f"""
WITH {SITES_CTE}, {KEPT_CTE},
m AS (SELECT ka.barcode AS barcode_a, kb.barcode AS barcode_b, {_PAIR_STATS}
      FROM kept ka JOIN kept kb ON ka.chrom = kb.chrom AND ka.start_pos = kb.start_pos
       AND ka.end_pos = kb.end_pos AND ka.barcode < kb.barcode
      GROUP BY ALL)
SELECT m.barcode_a, m.barcode_b, CAST(m.n AS BIGINT) AS n_sites, {_PEARSON} AS pearson FROM m
"""

METHYLC_TABLE_SQL = f"""
WITH {SITES_CTE}
SELECT barcode, chrom, start_pos, end_pos, context, methylation_pct / 100 AS methylation_level, strand, coverage
FROM sites
"""

CPG_COVERAGE_TRACK_SQL = f"""
WITH {SITES_CTE}
SELECT barcode, 'coverage_cpg' AS track, chrom, start_pos, end_pos, CAST(coverage AS DOUBLE) AS value
FROM sites WHERE context = 'CG'
"""

METHYLC_COVERAGE_SQL = f"""
WITH {SITES_CTE}
SELECT barcode, CASE strand WHEN '+' THEN 'coverage_pos' ELSE 'coverage_neg' END AS track,
       chrom, start_pos, end_pos, CAST(coverage AS DOUBLE) AS value
FROM sites WHERE strand IN ('+', '-')
"""

SIGNAL_TRACKS_SQL = f"""
WITH {SITES_CTE}
SELECT barcode, code || CASE strand WHEN '+' THEN '_pos' ELSE '_neg' END AS track,
       chrom, start_pos, end_pos, methylation_pct / 100 AS value
FROM sites WHERE strand IN ('+', '-')
"""

STRAND_METHYLATION_TRACKS_SQL = f"""
WITH {SITES_CTE}
SELECT barcode, CASE strand WHEN '+' THEN 'pos' ELSE 'neg' END AS track,
       chrom, start_pos, end_pos, methylation_pct / 100 AS value
FROM sites WHERE strand IN ('+', '-')
"""

DEFAULT_REGIONS_CTE = """
regions AS (
  SELECT chrom, i * 20000 AS region_start, least(i * 20000 + 5000, length) AS region_end
  FROM contigs, range(0, CAST(ceil(length / 20000) AS BIGINT)) AS t(i)
  WHERE length > 0)
"""

QUERY_REGIONS_SQL = f"""
WITH {SITES_CTE}, {CONTIGS_CTE}, {DEFAULT_REGIONS_CTE}
SELECT s.barcode, s.context, s.chrom, s.start_pos, s.end_pos, s.strand, s.coverage, s.methylation_pct,
       CAST(r.region_start AS BIGINT) AS region_start, CAST(r.region_end AS BIGINT) AS region_end
FROM sites s JOIN regions r ON s.chrom = r.chrom AND s.start_pos < r.region_end AND r.region_start < s.end_pos
"""

REGION_METHYLATION_LEVELS_SQL = f"""
WITH {SITES_CTE}, {CONTIGS_CTE}, {DEFAULT_REGIONS_CTE}
SELECT s.barcode, s.chrom, CAST(r.region_start AS BIGINT) AS region_start, CAST(r.region_end AS BIGINT) AS region_end,
       count(*) AS n_sites, avg(s.methylation_pct / 100) AS mean_level,
       sum(s.methylation_pct * s.coverage) / (100 * sum(s.coverage)) AS weighted_level
FROM sites s JOIN regions r ON s.chrom = r.chrom AND s.start_pos < r.region_end AND r.region_start < s.end_pos
WHERE s.context = 'CG' AND s.strand IN ('+', '-') AND s.coverage >= 10
GROUP BY ALL
"""

VALIDATE_TRACKS_SQL = f"""
WITH {SITES_CTE}, {CONTIGS_CTE},
t AS (SELECT barcode, code || CASE strand WHEN '+' THEN '_pos' ELSE '_neg' END AS track,
             chrom, start_pos, end_pos, methylation_pct / 100 AS value
      FROM sites WHERE strand IN ('+', '-')),
scan AS (SELECT t.*, c.length,
           max(end_pos) OVER (PARTITION BY barcode, track, t.chrom ORDER BY start_pos, end_pos
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
         FROM t LEFT JOIN contigs c ON c.chrom = t.chrom)
SELECT barcode, track, chrom, start_pos, end_pos, 'unknown_contig' AS rule FROM scan WHERE length IS NULL
UNION ALL
SELECT barcode, track, chrom, start_pos, end_pos, 'out_of_bounds' FROM scan
WHERE start_pos < 0 OR end_pos <= start_pos OR end_pos > length
UNION ALL
SELECT barcode, track, chrom, start_pos, end_pos, 'overlap' FROM scan WHERE start_pos < prior_end
"""

TRACK_SUMMARIES_SQL = f"""
WITH {SITES_CTE},
t AS (SELECT barcode, code || CASE strand WHEN '+' THEN '_pos' ELSE '_neg' END AS track,
             chrom, start_pos, end_pos, methylation_pct / 100 AS value
      FROM sites WHERE strand IN ('+', '-')),
b AS (SELECT * FROM (VALUES (1000), (10000)) v(bin_size)),
spread AS (
  SELECT t.*, b.bin_size, i * b.bin_size AS bin_start,
         least(t.end_pos, (i + 1) * b.bin_size) - greatest(t.start_pos, i * b.bin_size) AS ov
  FROM t, b, range(CAST(floor(t.start_pos / b.bin_size) AS BIGINT),
                   CAST(floor((t.end_pos - 1) / b.bin_size) AS BIGINT) + 1) AS r(i)
  WHERE t.end_pos > t.start_pos)
SELECT barcode, track, chrom, CAST(bin_size AS INTEGER) AS bin_size, CAST(bin_start AS BIGINT) AS bin_start,
       CAST(sum(ov) AS BIGINT) AS covered_bases, min(value) AS min_value, max(value) AS max_value,
       sum(value * ov) AS sum_value, sum(value * value * ov) AS sum_squares
FROM spread WHERE ov > 0 GROUP BY ALL
"""
