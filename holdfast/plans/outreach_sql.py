"""DuckDB reference queries for the jobs in `outreach`."""

from holdfast.plans.shared_sql import POPULATION, RANKED

_CAMPAIGNS = f"""
SELECT cost_ratio, CAST(pct AS INT) AS pct, members * pct // 100 AS n, churners
FROM unnest(CAST([0.1, 0.2, 0.25, 0.3, 0.4] AS DOUBLE[])) ratios(cost_ratio),
     range(1, 100, 2) percents(pct), ({POPULATION})
"""

_IS_CHEAPEST = "row_number() OVER (PARTITION BY cost_ratio ORDER BY cost, pct) = 1"

RANK_MEMBERS = f"""
SELECT * EXCLUDE (captured), CAST(prioritization_score > 0.5 AS INT) AS predicted FROM ({RANKED})
"""

PUBLISH_OUTREACH_LIST = f"""
SELECT * EXCLUDE (captured) FROM ({RANKED})
WHERE rank <= (SELECT floor(CAST(0.29 AS DOUBLE) * members) FROM ({POPULATION}))
"""

COST_CURVE = f"""
SELECT cost_ratio, pct, n, churners - coalesce(captured, 0) AS fn, n * cost_ratio + fn AS cost
FROM ({_CAMPAIGNS}) LEFT JOIN ({RANKED}) ON rank = n
"""

COST_CURVE_PERFECT = f"""
SELECT *, {_IS_CHEAPEST} AS is_best
FROM (
    SELECT cost_ratio, pct, n, greatest(churners - n, 0) AS fn, n * cost_ratio + fn AS cost
    FROM ({_CAMPAIGNS})
)
"""

COST_ANALYSIS = f"""
SELECT cost_ratio, pct AS best_pct, n, fn, cost FROM ({COST_CURVE}) QUALIFY {_IS_CHEAPEST}
"""

COST_OPTIMAL_OUTREACH_LIST = f"""
SELECT ranked.* EXCLUDE (captured), best_pct
FROM ({RANKED}) ranked JOIN ({COST_ANALYSIS}) ON cost_ratio = 0.2 AND rank <= n
"""
