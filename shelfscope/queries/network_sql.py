"""DuckDB SQL equivalents of :mod:`shelfscope.queries.network`, using an explicit edge list."""

from shelfscope.queries.common_sql import network, rank_column

_NETWORK = f"""{network()},
authors AS (SELECT DISTINCT author FROM dated),
neighbours(a, b) AS (FROM edges UNION SELECT influenced, influencer FROM edges),
metrics AS (
    SELECT author,
           (SELECT count(*) FROM edges WHERE influenced = author) AS in_degree,
           (SELECT count(*) FROM edges WHERE influencer = author) AS out_degree
    FROM authors)"""


def _top_five_sql(degree_col: str) -> str:
    return f"SELECT {rank_column(f'{degree_col} DESC, author')}, * FROM metrics QUALIFY rank <= 5"


def _hops_cte(name: str, src_col: str, dst_col: str) -> str:
    return f"""{name}(author, hops) USING KEY (author) AS (
    SELECT author, 0 FROM ({_top_five_sql("out_degree")}) WHERE rank = 1
    UNION ALL
    SELECT DISTINCT {dst_col}, hops + 1 FROM {name} JOIN edges ON {src_col} = author
    WHERE {dst_col} NOT IN (SELECT author FROM recurring.{name}))"""


AUTHOR_YEARS = f"WITH {_NETWORK} SELECT * FROM dated"

DISTINCT_AUTHORS = f"WITH {_NETWORK} SELECT * FROM authors"

INFLUENCE_EDGES = f"WITH {_NETWORK} SELECT * FROM edges"

OUT_DEGREE = (
    f"WITH {_NETWORK} SELECT author, out_degree FROM metrics WHERE out_degree > 0"
)

IN_DEGREE = f"WITH {_NETWORK} SELECT author, in_degree FROM metrics WHERE in_degree > 0"

AUTHOR_METRICS = f"WITH {_NETWORK} SELECT * FROM metrics"

AUTHOR_NETWORK_JOB = AUTHOR_METRICS

TOP_INFLUENCERS = f"WITH {_NETWORK} {_top_five_sql('out_degree')}"

TOP_INFLUENCED = f"WITH {_NETWORK} {_top_five_sql('in_degree')}"

WEIGHTED_INFLUENCE_EDGES = f"""
WITH {_NETWORK}
SELECT influencer, influenced, count(*) AS book_pairs, min(gap) AS min_gap,
       EXISTS (FROM edges e WHERE e.influencer = p.influenced AND e.influenced = p.influencer)
           AS mutual
FROM book_pairs p WHERE gap <= 10 GROUP BY influencer, influenced"""

NETWORK_SUMMARY = f"""
WITH {_NETWORK}
SELECT 'statistics' AS section, 1 AS position, 'dated_books' AS label, count(*)::DOUBLE AS value
FROM dated
UNION ALL SELECT 'statistics', 2, 'window_years', 10
UNION ALL SELECT 'statistics', 3, 'total_edges', count(*) FROM edges
UNION ALL SELECT 'top_influencers', rank, author, out_degree FROM ({_top_five_sql("out_degree")})
UNION ALL SELECT 'top_influenced', rank, author, in_degree FROM ({_top_five_sql("in_degree")})"""

DEGREE_DISTRIBUTION = f"""
WITH {_NETWORK},
degrees AS (
    SELECT unnest(['in', 'out']) AS direction, unnest([in_degree, out_degree]) AS degree
    FROM metrics)
SELECT direction, degree, count(*) AS authors,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
           / (SELECT count(*) FROM metrics) AS share_at_least
FROM degrees GROUP BY direction, degree"""

INFLUENCE_WINDOW_SWEEP = f"""
WITH {_NETWORK},
windows AS (SELECT unnest(range(1, 21))::INTEGER AS window_years),
swept AS (
    SELECT window_years, influencer, influenced,
           count(*) OVER (PARTITION BY window_years, influencer) AS out_degree
    FROM windows JOIN book_pairs ON gap <= window_years
    GROUP BY window_years, influencer, influenced),
ends AS (SELECT window_years, out_degree, unnest([influencer, influenced]) AS author FROM swept)
SELECT window_years, count(author) // 2 AS total_edges, count(DISTINCT author) AS linked_authors,
       coalesce(max(out_degree), 0) AS max_out_degree
FROM windows LEFT JOIN ends USING (window_years) GROUP BY window_years"""

NETWORK_GROWTH_BY_YEAR = f"""
WITH {_NETWORK},
totals AS (
    SELECT year,
           (SELECT count(DISTINCT author) FROM dated d WHERE d.year <= y.year) AS total_authors,
           (SELECT count(DISTINCT (influencer, influenced)) FROM book_pairs p
            WHERE p.gap <= 10 AND p.year <= y.year) AS total_edges
    FROM (SELECT DISTINCT year FROM dated) y)
SELECT year, total_authors - lag(total_authors, 1, 0) OVER (ORDER BY year) AS new_authors,
       total_edges - lag(total_edges, 1, 0) OVER (ORDER BY year) AS new_edges,
       total_authors, total_edges
FROM totals"""

AUTHOR_TRIANGLES = f"""
WITH {_NETWORK},
corners AS (
    SELECT x.a FROM neighbours x JOIN neighbours y ON x.a = y.a AND x.b < y.b
    JOIN neighbours z ON z.a = x.b AND z.b = y.b),
counted AS (
    SELECT author, (SELECT count(*) FROM neighbours WHERE a = author) AS neighbours,
           (SELECT count(*) FROM corners WHERE a = author) AS triangles
    FROM authors)
SELECT *, coalesce(2 * triangles / nullif(neighbours * (neighbours - 1), 0), 0) AS clustering
FROM counted"""

AUTHOR_COMPONENTS = f"""
WITH RECURSIVE {_NETWORK},
joined(author, other) AS (
    SELECT author, author FROM authors
    UNION SELECT author, b FROM joined JOIN neighbours ON a = other),
reached(author, other) AS (
    SELECT author, author FROM authors
    UNION SELECT author, influenced FROM reached JOIN edges ON influencer = other),
weak AS (
    SELECT author, min(other) AS weak_component, count(*) AS weak_size FROM joined GROUP BY ALL),
strong AS (
    SELECT author, min(other) AS strong_component, count(*) AS strong_size
    FROM (FROM reached INTERSECT SELECT other, author FROM reached) GROUP BY ALL)
SELECT * FROM weak JOIN strong USING (author)"""

INFLUENCE_DISTANCES = f"""
WITH RECURSIVE {_NETWORK},
{_hops_cte("outward", "influencer", "influenced")},
{_hops_cte("inward", "influenced", "influencer")}
SELECT author, outward.hops AS hops_from_centre, inward.hops AS hops_to_centre
FROM authors LEFT JOIN outward USING (author) LEFT JOIN inward USING (author)"""
