WITH RECURSIVE pairs AS (
    SELECT DISTINCT
        {user_id: user_id, domain: NULL::VARCHAR} AS creator,
        {user_id: NULL::BIGINT, domain: domain} AS site
    FROM page_creations
    WHERE user_id IS NOT NULL AND domain IS NOT NULL
),
arcs AS (
    SELECT creator AS node, site AS neighbour FROM pairs UNION ALL SELECT site, creator FROM pairs
),
nodes AS (
    SELECT node, count(*) AS edge_count, count(*) OVER () AS node_count FROM arcs GROUP BY node
),
scores AS (
    SELECT 0 AS iteration, node, 1 / node_count AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / node_count + 0.85 * sum(score / edge_count)
    FROM scores JOIN nodes USING (node) JOIN arcs USING (node)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, node_count
)
SELECT node.user_id AS user_id, node.domain AS domain, edge_count, score
FROM scores JOIN nodes USING (node)
WHERE iteration = 20
