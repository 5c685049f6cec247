"""Site jobs against their reference SQL on stored tables."""

import pytest

from methylframe.plans import site_jobs, site_sql
from tests.oracle import assert_same

CASES = [
    ("experiment_groups", site_jobs.experiment_groups, site_sql.EXPERIMENT_GROUPS_SQL, ()),
    ("pair_correlation", site_jobs.pair_correlation, site_sql.PAIR_CORRELATION_SQL, ()),
    ("replicate_correlation", site_jobs.replicate_correlation_job, site_sql.REPLICATE_CORRELATION_SQL, ()),
    ("legacy_pair_qc", site_jobs.legacy_pair_correlation_qc, site_sql.LEGACY_PAIR_CORRELATION_QC_SQL, (4,)),
    ("cohort_wide", site_jobs.cohort_wide_correlation, site_sql.COHORT_WIDE_CORRELATION_SQL, ()),
    ("methylc_table", site_jobs.methylc_table, site_sql.METHYLC_TABLE_SQL, ()),
    ("cpg_coverage_track", site_jobs.cpg_coverage_track, site_sql.CPG_COVERAGE_TRACK_SQL, ()),
    ("methylc_coverage", site_jobs.methylc_coverage_job, site_sql.METHYLC_COVERAGE_SQL, ()),
    ("signal_tracks", site_jobs.signal_tracks_job, site_sql.SIGNAL_TRACKS_SQL, ()),
    ("strand_tracks", site_jobs.strand_methylation_tracks, site_sql.STRAND_METHYLATION_TRACKS_SQL, ()),
    ("query_regions", site_jobs.query_regions, site_sql.QUERY_REGIONS_SQL, ()),
    ("region_levels", site_jobs.region_methylation_levels, site_sql.REGION_METHYLATION_LEVELS_SQL, ()),
    ("validate_tracks", site_jobs.validate_tracks, site_sql.VALIDATE_TRACKS_SQL, ()),
    ("track_summaries", site_jobs.track_summaries, site_sql.TRACK_SUMMARIES_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables_dir, name, job, sql, json_cols):
    assert_same(job(spark, tables_dir), tables_dir, sql, json_cols)


@pytest.mark.parametrize("name,job,sql,json_cols", CASES[:5], ids=[c[0] for c in CASES[:5]])
def test_odd_tables(spark, name, job, sql, json_cols):
    import os
    from tests.conftest import data_root
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same(job(spark, odd), odd, sql, json_cols)
