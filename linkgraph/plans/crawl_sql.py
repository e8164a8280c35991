"""DuckDB SQL stating the results of the crawl jobs, over views page_titles and page_links."""

from __future__ import annotations

from linkgraph.plans.sql_parts import CRAWL_CTES, dump_ctes, rounds_ctes, score_key_sql


def _with(body: str, rounds: int = 0, extra: str = "") -> str:
    ctes = CRAWL_CTES + (",\n" + rounds_ctes(rounds) if rounds else "") + (",\n" + extra if extra else "")
    return f"WITH {ctes}\n{body}"


CLEAN_ADJACENCY_SQL = _with(
    "SELECT p.page, coalesce(l.links, []::VARCHAR[]) AS links FROM pages p "
    "LEFT JOIN (SELECT src, list_sort(list(dst)) AS links FROM kept GROUP BY src) l ON l.src = p.page"
)

BACKLINK_INDEX_SQL = _with(
    "SELECT p.page, coalesce(l.sources, []::VARCHAR[]) AS sources FROM pages p "
    "LEFT JOIN (SELECT dst, list_sort(list(src)) AS sources FROM kept GROUP BY dst) l ON l.dst = p.page"
)

KEPT_OCCURRENCES_SQL = _with("SELECT link_id, src, dst FROM kept")

_IN_DEGREE = (
    "SELECT p.page, coalesce(k.n, 0)::BIGINT AS in_degree, coalesce(k.s, 0)::BIGINT AS linking_pages FROM pages p "
    "LEFT JOIN (SELECT dst, count(*) AS n, count(DISTINCT src) AS s FROM kept GROUP BY dst) k ON k.dst = p.page"
)

IN_DEGREE_HISTOGRAM_SQL = _with(f"SELECT in_degree, count(*)::BIGINT AS pages FROM ({_IN_DEGREE}) GROUP BY in_degree")

IN_DEGREE_TOP_SQL = _with(
    "SELECT row_number() OVER (ORDER BY in_degree DESC, page)::INTEGER AS position, page, in_degree, linking_pages "
    f"FROM ({_IN_DEGREE}) ORDER BY in_degree DESC, page LIMIT 100"
)

_RED = (
    "SELECT o.* FROM occ o SEMI JOIN pages p ON o.src = p.page "
    "WHERE o.dst IS NOT NULL AND o.dst NOT IN (SELECT page FROM pages)"
)

WANTED_PAGES_SQL = _with(
    "SELECT dst AS target, count(*)::BIGINT AS occurrences, count(DISTINCT src)::BIGINT AS linking_pages "
    f"FROM ({_RED}) GROUP BY dst"
)

_CANDIDATES = (
    "SELECT target, occurrences, 0 AS o, 'nfc' AS reason, nfc_normalize(target) AS suggestion FROM r UNION ALL "
    "SELECT target, occurrences, 1, 'trim', trim(target, ' ') FROM r UNION ALL "
    "SELECT target, occurrences, 2, 'case', upper(left(target, 1)) || substr(target, 2) FROM r"
)

FIXABLE_RED_LINKS_SQL = _with(
    "SELECT target, arg_min(suggestion, o) AS suggestion, arg_min(reason, o) AS reason, any_value(occurrences) "
    "AS occurrences FROM c WHERE suggestion <> target AND suggestion IN (SELECT page FROM pages) GROUP BY target",
    extra=f"r AS (SELECT dst AS target, count(*)::BIGINT AS occurrences FROM ({_RED}) GROUP BY dst),\n"
    f"c AS ({_CANDIDATES})",
)

HOURLY_LINKS_SQL = _with(
    "SELECT time_bucket(INTERVAL 1 HOUR, seen_at::TIMESTAMP) AS hour, count(*)::BIGINT AS links, "
    "count(*) FILTER (WHERE dst IS NULL)::BIGINT AS null_targets, count(DISTINCT src)::BIGINT AS sources "
    "FROM occ GROUP BY 1"
)

RISING_TARGETS_SQL = _with(
    "SELECT t.target, t.day, t.links, coalesce(b.links, 0)::BIGINT AS links_before FROM days t "
    "LEFT JOIN days b ON b.target = t.target AND b.day = t.day - 1 "
    "WHERE t.links >= 10 AND t.links > 3 * coalesce(b.links, 0)",
    extra="days AS (SELECT dst AS target, seen_at::TIMESTAMP::DATE AS day, count(*)::BIGINT AS links "
    "FROM occ WHERE dst IS NOT NULL GROUP BY 1, 2)",
)

DEDUPE_LINKS_SQL = _with("SELECT link_id, src, dst, pos, seen_at FROM occ")

VALIDATE_LINKS_SQL = _with(
    "SELECT link_id, 'repeated_delivery' AS reason FROM page_links GROUP BY link_id HAVING count(*) > 1 "
    "UNION ALL SELECT link_id, CASE WHEN dst IS NULL THEN 'null_target' "
    "WHEN src NOT IN (SELECT page FROM pages) THEN 'undeclared_source' ELSE 'red_target' END FROM occ "
    "WHERE dst IS NULL OR src NOT IN (SELECT page FROM pages) OR dst NOT IN (SELECT page FROM pages)"
)

VALIDATE_TITLES_SQL = r"""
WITH f AS (SELECT title, min(page_id) AS first_id FROM page_titles WHERE title IS NOT NULL GROUP BY title)
SELECT page_id, reason FROM (
  SELECT t.page_id, CASE WHEN t.title IS NULL THEN 'null_title' WHEN t.title = '' THEN 'empty_title'
    WHEN regexp_matches(t.title, '^[ \t\r\n\f]|[ \t\r\n\f]$') THEN 'padded_title'
    WHEN t.page_id > f.first_id THEN 'repeated_title' END AS reason
  FROM page_titles t LEFT JOIN f ON t.title = f.title) WHERE reason IS NOT NULL"""

EXPORT_LINES_SQL = _with(
    "SELECT CASE WHEN l.links IS NULL THEN w.page || chr(9) ELSE w.page || chr(9) || array_to_string(l.links, chr(9)) "
    "END AS value FROM w LEFT JOIN (SELECT src, list_sort(list(dst)) AS links FROM kept "
    "WHERE src IN (SELECT page FROM w) AND dst IN (SELECT page FROM w) GROUP BY src) l ON l.src = w.page",
    extra=r"w AS (SELECT page FROM pages WHERE NOT regexp_matches(page, '[ \t\r\n\f]'))",
)

SUMMARY_SQL = _with(
    """SELECT (SELECT num_nodes FROM num) AS num_nodes, (SELECT count(*) FROM pages)::BIGINT AS pages,
  (SELECT count(*) FROM page_links)::BIGINT - (SELECT count(*) FROM occ)::BIGINT AS repeated_rows,
  (SELECT count(*) FROM occ)::BIGINT AS raw_links,
  (SELECT count(*) FROM cls WHERE c = 'null')::BIGINT AS null_targets,
  (SELECT count(*) FROM cls WHERE c = 'src')::BIGINT AS undeclared_sources,
  (SELECT count(*) FROM cls WHERE c = 'red')::BIGINT AS red_links,
  (SELECT count(*) FROM cls WHERE c = 'kept')::BIGINT AS clean_links,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM kept))::BIGINT AS distinct_clean_links,
  (SELECT count(*) FROM kept WHERE src = dst)::BIGINT AS self_links,
  (SELECT count(*) FROM outd WHERE out_degree = 0)::BIGINT AS dangling_pages,
  (SELECT count(*) FROM ind WHERE in_degree = 0)::BIGINT AS pages_without_inlinks,
  (SELECT coalesce(max(in_degree), 0) FROM ind)::BIGINT AS max_in_degree""",
    extra=f"""ind AS ({_IN_DEGREE}),
outd AS (SELECT p.page, coalesce(k.n, 0) AS out_degree FROM pages p
         LEFT JOIN (SELECT src, count(*) AS n FROM kept GROUP BY src) k ON k.src = p.page),
cls AS (SELECT CASE WHEN dst IS NULL THEN 'null' WHEN src NOT IN (SELECT page FROM pages) THEN 'src'
        WHEN dst NOT IN (SELECT page FROM pages) THEN 'red' ELSE 'kept' END AS c FROM occ)""",
)

RANK_RUN_SQL = _with(
    "\nUNION ALL ".join(
        f"SELECT {k}::INTEGER AS iteration, page, rank / num_nodes AS score FROM r{k}, num WHERE rank >= 5.0"
        for k in (1, 8)
    ),
    rounds=8,
)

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

IN_DEGREE_STREAM_SQL = _with(
    "SELECT dst, count(*)::BIGINT AS links, count(DISTINCT src)::BIGINT AS sources FROM occ "
    "WHERE dst IS NOT NULL GROUP BY dst"
)

COMPARE_SQL = (
    "WITH " + CRAWL_CTES + "," + dump_ctes("d") + """,
d AS (SELECT src, dst, count(*) AS nd FROM dkept GROUP BY src, dst),
c AS (SELECT src, dst, count(*) AS nc FROM kept GROUP BY src, dst),
pr AS (SELECT coalesce(d.src, c.src) AS src, nd, nc FROM d FULL JOIN c ON d.src = c.src AND d.dst = c.dst),
per AS (SELECT src, coalesce(sum(nd), 0) AS dl, coalesce(sum(nc), 0) AS cl,
        count(*) FILTER (WHERE nd IS NOT NULL AND nc IS NOT NULL) AS ct,
        count(*) FILTER (WHERE nd IS NOT NULL AND nc IS NULL) AS od,
        count(*) FILTER (WHERE nd IS NULL AND nc IS NOT NULL) AS oc FROM pr GROUP BY src)
SELECT b.page, coalesce(dl, 0)::BIGINT AS dump_links, coalesce(cl, 0)::BIGINT AS crawl_links,
  coalesce(ct, 0)::BIGINT AS common_targets, coalesce(od, 0)::BIGINT AS only_dump, coalesce(oc, 0)::BIGINT AS only_crawl
FROM (SELECT page FROM pages INTERSECT SELECT page FROM dpages) b LEFT JOIN per ON per.src = b.page"""
)
