"""Building blocks of the result SQL statements (DuckDB dialect).

The statements restate what each job returns, independently of its Spark
plan, so tests can compare the two over the same tables. Rank rounds are
unrolled into one common table expression per round.
"""

from __future__ import annotations

# Damping as a double literal: the float 0.85 widened to double.
DAMPING_SQL = "0.8500000238418579::DOUBLE"

# The adjacency dump: one row per line_id, tokens, declared pages, occurrences.
def dump_ctes(prefix: str = "") -> str:
    """CTEs lines, toks, adj, pages, edges, kept and num, each name starting with ``prefix``."""
    p = prefix
    return rf"""
{p}lines AS (SELECT line_id, min(value) AS value FROM adj_lines GROUP BY line_id),
{p}toks AS (SELECT line_id, regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM {p}lines),
{p}adj AS (SELECT line_id, t[1] AS page, t[2:] AS links FROM {p}toks WHERE len(t) > 0),
{p}pages AS (SELECT DISTINCT page FROM {p}adj),
{p}edges AS (SELECT line_id, page AS src, unnest(links) AS dst, unnest(range(len(links))) AS pos FROM {p}adj),
{p}kept AS (SELECT e.* FROM {p}edges e SEMI JOIN {p}pages p ON e.dst = p.page),
{p}num AS (SELECT count(*)::BIGINT AS num_nodes FROM {p}adj)"""


DUMP_CTES = dump_ctes()

# The structured crawl: declared titles, one occurrence per link_id, kept occurrences.
CRAWL_CTES = r"""
pages AS (SELECT DISTINCT title AS page FROM page_titles WHERE title IS NOT NULL AND title <> ''),
num AS (SELECT count(*)::BIGINT AS num_nodes FROM page_titles WHERE title IS NOT NULL AND title <> ''),
occ AS (SELECT link_id, min(src) AS src, min(dst) AS dst, min(pos) AS pos, min(seen_at) AS seen_at
        FROM page_links GROUP BY link_id),
kept AS (SELECT o.* FROM occ o SEMI JOIN pages p ON o.src = p.page
         WHERE o.dst IS NOT NULL AND o.dst IN (SELECT page FROM pages))"""


def rounds_ctes(rounds: int, damping: str = DAMPING_SQL, prefix: str = "r") -> str:
    """CTEs ``r0 .. r<rounds>`` (page, rank) over CTEs ``pages`` and ``kept`` (src, dst)."""
    parts = [
        "deg AS (SELECT src, count(*)::DOUBLE AS deg FROM kept GROUP BY src)",
        f"{prefix}0 AS (SELECT page, 1.0::DOUBLE AS rank FROM pages)",
    ]
    for k in range(1, rounds + 1):
        parts.append(
            f"{prefix}{k} AS (SELECT p.page, {damping} * coalesce(s.inc, 0.0) + (1.0::DOUBLE - {damping}) AS rank "
            f"FROM pages p LEFT JOIN (SELECT e.dst, sum(r.rank / g.deg) AS inc FROM kept e "
            f"JOIN {prefix}{k - 1} r ON r.page = e.src JOIN deg g ON g.src = e.src GROUP BY e.dst) s "
            f"ON s.dst = p.page)"
        )
    return ",\n".join(parts)


def score_key_sql(col: str) -> str:
    """A score rounded to 12 significant digits (ties then fall back to the title)."""
    return f"(CASE WHEN {col} = 0 THEN 0.0 ELSE round({col}, (11 - floor(log10(abs({col}))))::INTEGER) END)"


def namespace_sql(col: str) -> str:
    return f"(CASE WHEN strpos({col}, ':') > 1 THEN split_part({col}, ':', 1) ELSE '' END)"
