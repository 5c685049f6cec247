"""Comparing a Spark result with reference SQL run by DuckDB over the same stored tables."""

from __future__ import annotations

import json
import math
import os

import duckdb

TABLES = ("genome_lines", "sample_sheet", "portal_files", "portal_experiments", "legacy_runs",
          "fastq_records", "alignments", "bedmethyl_sites", "genotype_calls", "qc_reports")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _round_json(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return {k: _round_json(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_round_json(x) for x in v]
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, json_cols=()):
    out = []
    for r in rows:
        vals = list(r)
        for i in json_cols:
            if vals[i] is not None:
                vals[i] = json.dumps(_round_json(json.loads(vals[i])))
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=lambda row: repr(row))


def assert_same(df, tables_dir: str, sql: str, json_cols=(), digits=6):
    """The Spark DataFrame and the SQL return the same multiset of rows (doubles to ``digits``)."""
    names, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == names, (df.columns, names)
    got = normalise([tuple(r) for r in df.collect()], json_cols)
    want = normalise(expected, json_cols)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
