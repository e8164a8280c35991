"""DuckDB SQL stating the results of the adjacency-dump jobs, over a view named adj_lines."""

from __future__ import annotations

from linkgraph.plans.sql_parts import DUMP_CTES, namespace_sql, rounds_ctes, score_key_sql


def _with(body: str, rounds: int = 0) -> str:
    ctes = DUMP_CTES + (",\n" + rounds_ctes(rounds) if rounds else "")
    return f"WITH {ctes}\n{body}"


PARSED_LINES_SQL = _with("SELECT line_id, page, links FROM adj")

DUMP_LINKS_SQL = _with(
    "SELECT line_id, pos::INTEGER AS pos, src, dst, dst NOT IN (SELECT page FROM pages) AS red FROM edges"
)

PAGE_COUNT_SQL = _with("SELECT num_nodes FROM num")

CLEAN_STATE_SQL = _with(
    "SELECT p.page, 1.0::DOUBLE AS rank, coalesce(l.links, []::VARCHAR[]) AS links FROM pages p "
    "LEFT JOIN (SELECT src, list_sort(list(dst)) AS links FROM kept GROUP BY src) l ON l.src = p.page"
)

BACKLINKS_SQL = _with(
    "SELECT p.page, coalesce(l.sources, []::VARCHAR[]) AS sources FROM pages p "
    "LEFT JOIN (SELECT dst, list_sort(list(src)) AS sources FROM kept GROUP BY dst) l ON l.dst = p.page"
)

_DEGREES = (
    "SELECT a.page, a.lines, a.raw_links, coalesce(k.n, 0)::BIGINT AS out_degree FROM "
    "(SELECT page, count(*)::BIGINT AS lines, sum(len(links))::BIGINT AS raw_links FROM adj GROUP BY page) a "
    "LEFT JOIN (SELECT src, count(*) AS n FROM kept GROUP BY src) k ON k.src = a.page"
)

DEGREE_TABLE_SQL = _with(_DEGREES)

DUPLICATE_DECLARATIONS_SQL = _with(
    "SELECT page, count(*)::BIGINT AS lines, sum(len(links))::BIGINT AS raw_links, "
    "list_sort(list(line_id)) AS line_ids "
    "FROM adj GROUP BY page HAVING count(*) >= 2"
)

DANGLING_PAGES_SQL = _with(f"SELECT page, lines, raw_links FROM ({_DEGREES}) WHERE out_degree = 0")

ORPHAN_PAGES_SQL = _with(
    f"SELECT page, out_degree FROM ({_DEGREES}) d "
    "WHERE page NOT IN (SELECT dst FROM kept WHERE src <> dst)"
)

SELF_LINKS_SQL = _with("SELECT src AS page, count(*)::BIGINT AS occurrences FROM edges WHERE src = dst GROUP BY src")

REPEATED_LINKS_SQL = _with(
    "SELECT src, dst, count(*)::BIGINT AS occurrences FROM kept GROUP BY src, dst HAVING count(*) >= 2"
)

RECIPROCAL_LINKS_SQL = _with(
    "SELECT a.src AS page_a, a.dst AS page_b, a.n AS links_ab, b.n AS links_ba FROM "
    "(SELECT src, dst, count(*)::BIGINT AS n FROM kept GROUP BY src, dst) a JOIN "
    "(SELECT src, dst, count(*)::BIGINT AS n FROM kept GROUP BY src, dst) b ON a.src = b.dst AND a.dst = b.src "
    "WHERE a.src < a.dst"
)

WANTED_PAGES_SQL = _with(
    "SELECT dst AS target, count(*)::BIGINT AS occurrences, count(DISTINCT src)::BIGINT AS linking_pages "
    "FROM edges WHERE dst NOT IN (SELECT page FROM pages) GROUP BY dst"
)

FIXABLE_RED_LINKS_SQL = _with(
    "SELECT target, CASE WHEN nfc_normalize(target) <> target AND nfc_normalize(target) IN (SELECT page FROM pages) "
    "THEN nfc_normalize(target) ELSE upper(left(target, 1)) || substr(target, 2) END AS suggestion, "
    "CASE WHEN nfc_normalize(target) <> target AND nfc_normalize(target) IN (SELECT page FROM pages) "
    "THEN 'nfc' ELSE 'case' END AS reason, occurrences FROM "
    "(SELECT dst AS target, count(*)::BIGINT AS occurrences FROM edges WHERE dst NOT IN (SELECT page FROM pages) "
    "GROUP BY dst) r WHERE (nfc_normalize(target) <> target AND nfc_normalize(target) IN (SELECT page FROM pages)) "
    "OR (upper(left(target, 1)) || substr(target, 2) <> target "
    "AND upper(left(target, 1)) || substr(target, 2) IN (SELECT page FROM pages))"
)

CASE_COLLISIONS_SQL = _with(
    "SELECT lower(page) AS folded, list_sort(list(page)) AS titles, count(*)::BIGINT AS n FROM pages "
    "GROUP BY lower(page) HAVING count(*) >= 2"
)

_IN_DEGREE = (
    "SELECT p.page, coalesce(k.n, 0)::BIGINT AS in_degree, coalesce(k.s, 0)::BIGINT AS linking_pages FROM pages p "
    "LEFT JOIN (SELECT dst, count(*) AS n, count(DISTINCT src) AS s FROM kept GROUP BY dst) k ON k.dst = p.page"
)

IN_DEGREE_TOP_SQL = _with(
    "SELECT row_number() OVER (ORDER BY in_degree DESC, page)::INTEGER AS position, page, in_degree, linking_pages "
    f"FROM ({_IN_DEGREE}) ORDER BY in_degree DESC, page LIMIT 100"
)

OUT_DEGREE_HISTOGRAM_SQL = _with(
    f"SELECT out_degree, count(*)::BIGINT AS pages FROM ({_DEGREES}) GROUP BY out_degree"
)

LINE_FORMAT_AUDIT_SQL = r"""
WITH per AS (SELECT file, line_id, count(*) AS copies, min(value) AS value FROM adj_lines GROUP BY file, line_id),
f AS (SELECT *, NOT regexp_matches(value, '[^ \t\n\r\f]') AS blank FROM per)
SELECT file, count(*)::BIGINT AS lines, sum(copies - 1)::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE blank)::BIGINT AS blank_lines,
  count(*) FILTER (WHERE strpos(value, ' ') > 0)::BIGINT AS contains_space,
  count(*) FILTER (WHERE strpos(value, chr(9) || chr(9)) > 0)::BIGINT AS double_tabs,
  count(*) FILTER (WHERE strpos(value, chr(12)) > 0)::BIGINT AS form_feeds,
  count(*) FILTER (WHERE suffix(value, chr(9)))::BIGINT AS trailing_tab,
  count(*) FILTER (WHERE suffix(value, chr(13)))::BIGINT AS cr_endings,
  count(*) FILTER (WHERE NOT blank AND (prefix(value, ' ') OR prefix(value, chr(9))))::BIGINT AS leading_whitespace
FROM f GROUP BY file"""

VALIDATE_LINES_SQL = r"""
WITH per AS (SELECT line_id, count(*)::BIGINT AS copies, min(value) AS value FROM adj_lines GROUP BY line_id)
SELECT line_id, 'no_token' AS reason, copies FROM per WHERE NOT regexp_matches(value, '[^ \t\n\r\f]')
UNION ALL SELECT line_id, 'repeated_delivery' AS reason, copies FROM per WHERE copies > 1"""

GRAPH_SUMMARY_SQL = (
    r"""
WITH per AS (SELECT line_id, count(*) AS copies, min(value) AS value FROM adj_lines GROUP BY line_id),"""
    + DUMP_CTES
    + f""",
deg AS ({_DEGREES}),
ind AS ({_IN_DEGREE})
SELECT (SELECT coalesce(sum(copies - 1), 0) FROM per)::BIGINT AS repeated_rows,
  (SELECT count(*) FROM per WHERE NOT regexp_matches(value, '[^ \\t\\n\\r\\f]'))::BIGINT AS blank_lines,
  (SELECT num_nodes FROM num) AS num_nodes,
  (SELECT count(*) FROM pages)::BIGINT AS pages,
  (SELECT count(*) FROM edges)::BIGINT AS raw_links,
  (SELECT count(*) FROM kept)::BIGINT AS clean_links,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM kept))::BIGINT AS distinct_clean_links,
  (SELECT count(*) FROM kept WHERE src = dst)::BIGINT AS self_links,
  (SELECT count(*) FROM deg WHERE out_degree = 0)::BIGINT AS dangling_pages,
  (SELECT count(*) FROM ind WHERE in_degree = 0)::BIGINT AS pages_without_inlinks,
  (SELECT coalesce(max(in_degree), 0) FROM ind)::BIGINT AS max_in_degree,
  (SELECT coalesce(max(out_degree), 0) FROM deg)::BIGINT AS max_out_degree"""
)


def _report(rounds_list) -> str:
    return "\nUNION ALL ".join(
        f"SELECT {k}::INTEGER AS iteration, page, rank / num_nodes AS score FROM r{k}, num WHERE rank >= 5.0"
        for k in rounds_list
    )


RANK_RUN_SQL = _with(_report((1, 8)), rounds=8)

ALL_ROUNDS_REPORT_SQL = _with(_report(range(1, 9)), rounds=8)

RANK_STAGES_SQL = _with(
    "\nUNION ALL ".join(f"SELECT {k}::INTEGER AS iteration, page, rank FROM r{k}" for k in range(9)), rounds=8
)

_SCORES = "SELECT page, rank / num_nodes AS score FROM r8, num"

FULL_RANKING_SQL = _with(
    f"SELECT row_number() OVER (ORDER BY {score_key_sql('score')} DESC, page)::BIGINT AS position, page, score "
    f"FROM ({_SCORES})",
    rounds=8,
)

TOP_PAGES_SQL = _with(
    f"SELECT row_number() OVER (ORDER BY {score_key_sql('score')} DESC, page)::INTEGER AS position, page, score "
    f"FROM ({_SCORES}) ORDER BY position LIMIT 100",
    rounds=8,
)

NAMESPACE_TOTALS_SQL = _with(
    f"SELECT {namespace_sql('page')} AS namespace, count(*)::BIGINT AS pages, sum(score) AS total_score, "
    f"arg_min(page, ({score_key_sql('-score')}, page)) AS top_page FROM ({_SCORES}) GROUP BY 1",
    rounds=8,
)

NAMESPACE_TOP_PAGES_SQL = _with(
    f"SELECT namespace, position, page, score FROM (SELECT {namespace_sql('page')} AS namespace, "
    f"row_number() OVER (PARTITION BY {namespace_sql('page')} ORDER BY {score_key_sql('score')} DESC, page)::INTEGER "
    f"AS position, page, score FROM ({_SCORES})) WHERE position <= 10",
    rounds=8,
)

RANK_MOVERS_SQL = _with(
    "SELECT a.page, a.rank AS rank_1, b.rank AS rank_8, b.rank - a.rank AS change FROM r1 a JOIN r8 b USING (page)",
    rounds=8,
)

RANK_MASS_SQL = _with(
    "\nUNION ALL ".join(
        f"SELECT {k}::INTEGER AS iteration, count(*)::BIGINT AS pages, sum(rank) AS total_rank, "
        f"coalesce(sum(rank) FILTER (WHERE page NOT IN (SELECT src FROM kept)), 0.0) AS dangling_rank FROM r{k}"
        for k in range(9)
    ),
    rounds=8,
)

RANK_DELTAS_SQL = _with(
    "\nUNION ALL ".join(
        f"SELECT {k}::INTEGER AS iteration, sum(abs(b.rank - a.rank)) AS l1_change, max(abs(b.rank - a.rank)) "
        f"AS max_change, count(*) FILTER (WHERE abs(b.rank - a.rank) > 1e-9)::BIGINT AS changed_pages "
        f"FROM r{k - 1} a JOIN r{k} b USING (page)"
        for k in range(1, 9)
    ),
    rounds=8,
)

FINAL_RANKS_SQL = _with("SELECT page, rank FROM r8", rounds=8)


def _sweep() -> str:
    parts = []
    for d in ("0.5::DOUBLE", "0.7::DOUBLE", "0.8500000238418579::DOUBLE", "0.95::DOUBLE"):
        ctes = DUMP_CTES + ",\n" + rounds_ctes(8, d)
        parts.append(f"(WITH {ctes}\nSELECT {d} AS damping, page, rank FROM r8)")
    return "\nUNION ALL ".join(parts)


DAMPING_SWEEP_SQL = _sweep()

DECLARED_LINE_COUNTS_SQL = _with("SELECT page, count(*)::BIGINT AS lines FROM adj GROUP BY page")
