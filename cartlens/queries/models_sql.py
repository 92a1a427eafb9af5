"""DuckDB SQL for the RFM features used in customer segmentation."""

from cartlens.queries.tables_sql import BASE_CTES

_FEATURES = ("recency", "frequency", "monetary")


def _z_score_sql(name: str) -> str:
    return f"""
    CASE WHEN max({name}) OVER () - min({name}) OVER () > 1e-9
         THEN ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()
         WHEN {name} IS NOT NULL THEN 0 END AS {name}_z"""


RFM_FEATURES = f"""{BASE_CTES}
SELECT *, {", ".join(map(_z_score_sql, _FEATURES))}
FROM (SELECT customer_unique_id, floor(recency)::BIGINT AS recency, total_orders AS frequency,
             total_revenue AS monetary
      FROM people)
"""

RFM_SUMMARY = f"WITH features AS ({RFM_FEATURES})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
               stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
               median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM features)""" for name in _FEATURES
)
