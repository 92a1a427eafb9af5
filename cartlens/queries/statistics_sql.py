"""DuckDB SQL for the correlation matrix and the simple linear regression."""

from itertools import combinations

from cartlens.queries.tables_sql import BASE_CTES

DELIVERY_REVIEW_LINEAR_FIT = f"""{BASE_CTES}
SELECT count(*) AS pair_count,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM (SELECT delivery_time AS x, review_score AS y FROM fact)
WHERE x IS NOT NULL AND y IS NOT NULL
"""

_MEASURES = """
delivery_time delay review_score freight_value price total_payment_value payment_installments_total
"""

CORRELATION_MATRIX = BASE_CTES + "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS measure_x, '{y}' AS measure_y, count(*) AS pair_count,
               if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL) AS r
        FROM fact WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x, y in combinations(_MEASURES.split(), 2)
)
