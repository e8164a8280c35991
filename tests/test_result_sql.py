"""Each job against an independent DuckDB statement of its result, over the test tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from linkgraph.plans import compare, crawl, crawl_sql, dump, dump_sql, state, state_sql

TABLES = ["adj_lines", "rank_lines", "page_titles", "page_links"]

CASES = {
    "parsed_lines": (dump.parsed_lines, dump_sql.PARSED_LINES_SQL),
    "dump_links": (dump.dump_links, dump_sql.DUMP_LINKS_SQL),
    "page_count": (dump.page_count, dump_sql.PAGE_COUNT_SQL),
    "clean_state": (dump.clean_state, dump_sql.CLEAN_STATE_SQL),
    "dump_backlinks": (dump.dump_backlink_index, dump_sql.BACKLINKS_SQL),
    "degree_table": (dump.degree_table, dump_sql.DEGREE_TABLE_SQL),
    "duplicate_declarations": (dump.duplicate_declarations, dump_sql.DUPLICATE_DECLARATIONS_SQL),
    "orphan_pages": (dump.orphan_pages, dump_sql.ORPHAN_PAGES_SQL),
    "reciprocal_links": (dump.reciprocal_links, dump_sql.RECIPROCAL_LINKS_SQL),
    "wanted_pages_dump": (dump.wanted_pages, dump_sql.WANTED_PAGES_SQL),
    "fixable_dump": (dump.fixable_red_links, dump_sql.FIXABLE_RED_LINKS_SQL),
    "case_collisions": (dump.title_case_collisions, dump_sql.CASE_COLLISIONS_SQL),
    "line_format_audit": (dump.line_format_audit, dump_sql.LINE_FORMAT_AUDIT_SQL),
    "validate_lines": (dump.validate_lines, dump_sql.VALIDATE_LINES_SQL),
    "dump_summary": (dump.graph_summary, dump_sql.GRAPH_SUMMARY_SQL),
    "rank_run": (dump.rank_run, dump_sql.RANK_RUN_SQL),
    "full_ranking": (dump.full_ranking_of, dump_sql.FULL_RANKING_SQL),
    "top_pages": (dump.top_pages_of, dump_sql.TOP_PAGES_SQL),
    "namespace_totals": (dump.namespace_totals, dump_sql.NAMESPACE_TOTALS_SQL),
    "namespace_top": (dump.namespace_top_pages, dump_sql.NAMESPACE_TOP_PAGES_SQL),
    "rank_mass": (dump.rank_mass, dump_sql.RANK_MASS_SQL),
    "rank_deltas": (dump.rank_deltas, dump_sql.RANK_DELTAS_SQL),
    "damping_sweep": (dump.damping_sweep, dump_sql.DAMPING_SWEEP_SQL),
    "resume_after_stop": (dump.resume_after_stop, dump_sql.FINAL_RANKS_SQL),
    "clean_crawl": (crawl.clean_adjacency, crawl_sql.CLEAN_ADJACENCY_SQL),
    "crawl_backlinks": (crawl.backlink_index, crawl_sql.BACKLINK_INDEX_SQL),
    "in_degree_top": (crawl.in_degree_top, crawl_sql.IN_DEGREE_TOP_SQL),
    "fixable_crawl": (crawl.fixable_red_links, crawl_sql.FIXABLE_RED_LINKS_SQL),
    "hourly": (crawl.hourly_links, crawl_sql.HOURLY_LINKS_SQL),
    "validate_links": (crawl.validate_links, crawl_sql.VALIDATE_LINKS_SQL),
    "validate_titles": (crawl.validate_titles, crawl_sql.VALIDATE_TITLES_SQL),
    "export_lines": (crawl.export_lines, crawl_sql.EXPORT_LINES_SQL),
    "crawl_summary": (crawl.summary, crawl_sql.SUMMARY_SQL),
    "rank_crawl": (crawl.rank_run, crawl_sql.RANK_RUN_SQL),
    "crawl_stages": (crawl.rank_stages, crawl_sql.RANK_STAGES_SQL),
    "compare": (compare.compare_extractions, crawl_sql.COMPARE_SQL),
    "saved_state": (state.saved_state, state_sql.SAVED_STATE_SQL),
    "state_summary": (state.state_summary, state_sql.STATE_SUMMARY_SQL),
    "step_state": (state.step_state, state_sql.STEP_STATE_SQL),
    "resume_state": (state.resume_state, state_sql.RESUME_STATE_SQL),
    "state_report": (state.state_report, state_sql.STATE_REPORT_SQL),
}


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _key(row):
    return tuple("" if isinstance(v, float) else str(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v)
                 for v in row)


FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def duck(data_dir, request):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_result_sql(spark, duck, name):
    con, folder = duck
    job, sql = CASES[name]
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=_key)
    want = sorted(con.execute(sql).fetchall(), key=_key)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
