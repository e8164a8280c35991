"""DuckDB SQL stating the results of the saved-state jobs, over a view named rank_lines."""

from __future__ import annotations

from linkgraph.plans.sql_parts import DAMPING_SQL

STATE_CTES = r"""
toks AS (SELECT line_id, regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM rank_lines),
st AS (SELECT line_id, t[1] AS page, t[2]::DOUBLE AS rank, t[3:] AS links FROM toks WHERE len(t) > 0)"""

SAVED_STATE_SQL = f"WITH {STATE_CTES}\nSELECT page, rank, links FROM st"

_ROUND_FROM_LINES = f"""
v0 AS (SELECT page FROM st UNION SELECT unnest(links) FROM st),
inc0 AS (SELECT dst, sum(share) AS inc
         FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM st) GROUP BY dst),
s1 AS (SELECT v.page, {DAMPING_SQL} * coalesce(i.inc, 0.0) + (1.0::DOUBLE - {DAMPING_SQL}) AS rank
       FROM v0 v LEFT JOIN inc0 i ON i.dst = v.page)"""

STEP_STATE_SQL = f"WITH {STATE_CTES},{_ROUND_FROM_LINES}\nSELECT page, rank FROM s1"


def _resume(rounds: int) -> str:
    ctes = [STATE_CTES.strip(), _ROUND_FROM_LINES.strip()]
    ctes.append(
        "merged AS (SELECT v.page, coalesce(m.links, []::VARCHAR[]) AS links FROM v0 v LEFT JOIN "
        "(SELECT page, list_sort(flatten(list(links))) AS links FROM st GROUP BY page) m ON m.page = v.page)"
    )
    ctes.append("deg AS (SELECT page, len(links)::DOUBLE AS deg FROM merged)")
    ctes.append("e AS (SELECT page AS src, unnest(links) AS dst FROM merged)")
    for k in range(2, rounds + 1):
        ctes.append(
            f"s{k} AS (SELECT v.page, {DAMPING_SQL} * coalesce(i.inc, 0.0) + (1.0::DOUBLE - {DAMPING_SQL}) AS rank "
            f"FROM v0 v LEFT JOIN (SELECT e.dst, sum(r.rank / g.deg) AS inc FROM e JOIN s{k - 1} r ON r.page = e.src "
            f"JOIN deg g ON g.page = e.src GROUP BY e.dst) i ON i.dst = v.page)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT s.page, s.rank, m.links FROM s{rounds} s JOIN merged m USING (page)"


RESUME_STATE_SQL = _resume(5)

STATE_REPORT_SQL = (
    f"WITH {STATE_CTES},\nn AS (SELECT count(*) AS num_nodes FROM st)\n"
    "SELECT page, rank / num_nodes AS score FROM st, n WHERE rank >= 5.0"
)

STATE_SUMMARY_SQL = r"""
WITH toks AS (SELECT regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM rank_lines),
p AS (SELECT t[1] AS page, try_cast(t[2] AS DOUBLE) AS rank, t[3:] AS links FROM toks WHERE len(t) > 0),
q AS (SELECT *, coalesce(isfinite(rank), false) AS ok FROM p),
good AS (SELECT * FROM q WHERE ok)
SELECT (SELECT count(*) FROM q)::BIGINT AS lines,
  (SELECT count(*) FROM q WHERE NOT ok)::BIGINT AS malformed,
  (SELECT count(DISTINCT page) FROM good)::BIGINT AS pages,
  (SELECT coalesce(sum(len(links)), 0) FROM good)::BIGINT AS links,
  (SELECT count(*) FROM good WHERE len(links) = 0)::BIGINT AS dangling_pages,
  (SELECT count(*) FROM (SELECT DISTINCT unnest(links) AS target FROM good)
     WHERE target NOT IN (SELECT page FROM q))::BIGINT AS undeclared_targets,
  (SELECT sum(rank) FROM good) AS total_rank,
  (SELECT min(rank) FROM good) AS min_rank,
  (SELECT max(rank) FROM good) AS max_rank"""
