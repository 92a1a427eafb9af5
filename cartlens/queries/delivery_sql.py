"""DuckDB SQL for delivery performance, sellers and review scores."""

from cartlens.queries.tables_sql import BASE_CTES, days

DELIVERY_KPIS = f"""{BASE_CTES}
SELECT avg(delivery_time) AS avg_delivery_time, median(delivery_time) AS median_delivery_time,
       count(*) FILTER (delay > 0) AS late_rows, 100 * avg((delay > 0)::INT) AS late_pct,
       100 - late_pct AS on_time_pct, avg(delay) FILTER (delay > 0) AS avg_delay_when_late
FROM fact
"""

STATE_DELAY_RATES = f"""{BASE_CTES},
states AS (
    SELECT customer_state, count(*) AS order_count, count(*) FILTER (delay > 0) AS late_orders,
           100 * late_orders / nullif(count(delay), 0) AS late_pct,
           avg(delivery_time) AS avg_delivery_time,
           avg(delay) FILTER (delay > 0) AS avg_delay_when_late
    FROM fact_orders WHERE customer_state IS NOT NULL GROUP BY customer_state)
SELECT customer_state,
       (row_number() OVER (ORDER BY late_pct DESC NULLS LAST, customer_state))::INT AS place,
       * EXCLUDE (customer_state)
FROM states
"""

ROUTE_PERFORMANCE = f"""{BASE_CTES},
shipments AS (
    SELECT DISTINCT order_id, seller_id, seller_state, customer_state, delivery_time, delay,
           radians(origin.geolocation_lat) AS lat1, radians(origin.geolocation_lng) AS lng1,
           radians(fact.geolocation_lat) AS lat2, radians(fact.geolocation_lng) AS lng2
    FROM fact
    LEFT JOIN centroids AS origin ON seller_zip_code_prefix = origin.geolocation_zip_code_prefix
    WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL),
measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(
        sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lng2 - lng1) / 2) ** 2)) AS km
    FROM shipments)
SELECT seller_state, customer_state, count(*) AS shipments, count(km) AS located_shipments,
       avg(km) AS avg_distance_km, avg(delivery_time) AS avg_delivery_time,
       100 * avg((delay > 0)::INT) AS late_pct
FROM measured GROUP BY ALL
"""

ROUTE_DELIVERY_PROMISES = f"""{BASE_CTES},
shipments AS (
    SELECT DISTINCT order_id, seller_id, seller_state, customer_state, delivery_time, delay
    FROM fact WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL AND delivery_time >= 0)
SELECT seller_state, customer_state, count(*) AS shipments,
       avg(delivery_time - delay) AS avg_promised_days, 100 * avg((delay <= 0)::INT) AS on_time_pct,
       ceil(list(delivery_time ORDER BY delivery_time)[(95 * count(*) + 99) // 100])::BIGINT
           AS days_to_promise,
       count(*) >= 20 AS is_supported
FROM shipments GROUP BY seller_state, customer_state
"""

MONTHLY_SERVICE_LEVELS = f"""{BASE_CTES},
calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
               AS order_month
    FROM fact_orders),
months AS (
    SELECT order_month, count(order_id) AS order_count,
           lag(count(order_id)) OVER (ORDER BY order_month) AS previous,
           100 * avg((delay <= 0)::INT) AS on_time_pct, avg(delivery_time) AS avg_delivery_time,
           avg(avg_review_score) AS avg_review_score
    FROM calendar LEFT JOIN fact_orders USING (order_month) GROUP BY order_month)
SELECT order_month, order_count, 100 * (order_count - previous) / nullif(previous, 0) AS growth_pct,
       on_time_pct, avg_delivery_time, avg_review_score
FROM months
"""


def _histogram_sql(series_column: str, values_sql: str) -> str:
    """Build a histogram query over `values_sql`, which returns series `name`, `bins` and value `x`."""
    return f"""{BASE_CTES},
    kept AS ({values_sql}),
    spans AS (
        SELECT name, bins, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low,
               (max(x) + pad - low) / bins AS width
        FROM kept GROUP BY name, bins),
    edges AS (
        SELECT name, bins, bin::INT AS bin, low + (bin - 1) * width AS lo, low + bin * width AS hi
        FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM spans))
    SELECT edges.name AS {series_column}, bin, lo, hi, count(x) AS row_count
    FROM edges LEFT JOIN kept
      ON kept.name = edges.name AND x >= lo - 1e-9 AND (x < hi - 1e-9 OR bin = edges.bins)
    GROUP BY ALL"""


MEASURE_HISTOGRAMS = _histogram_sql(
    "measure",
    """
    SELECT 'total_payment_value' AS name, 60 AS bins, total_payment_value AS x
    FROM fact WHERE x <= 500 + 1e-9
    UNION ALL SELECT 'delivery_time', 40, delivery_time FROM fact WHERE delivery_time <= 40 + 1e-9
    UNION ALL SELECT 'delay', 50, delay FROM fact WHERE delay BETWEEN -20 - 1e-9 AND 30 + 1e-9
    """,
)

SCORE_HISTOGRAM_BY_TIMELINESS = _histogram_sql(
    "timeliness",
    """
    SELECT if(delay > 0, 'Late', 'On-Time') AS name, 5 AS bins, review_score::DOUBLE AS x
    FROM fact WHERE delay IS NOT NULL AND review_score IS NOT NULL
    """,
)

REVIEW_DISTRIBUTION = f"""{BASE_CTES}
SELECT review_score, count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM fact) AS row_pct
FROM fact WHERE review_score IS NOT NULL GROUP BY review_score
"""

REVIEW_BY_DELIVERY_DAY = f"""{BASE_CTES}
SELECT round_even(least(delivery_time, 30), 0)::INT AS delivery_day, count(*) AS row_count,
       avg(review_score) AS avg_review_score
FROM fact WHERE delivery_time IS NOT NULL GROUP BY ALL
"""

REVIEW_BY_DELAY_BAND = f"""{BASE_CTES},
bands (band, label, lo, hi) AS (
    VALUES (1, 'Very Early', -50, -10), (2, 'Early', -10, -5), (3, 'On Time', -5, 0),
           (4, 'Slight Delay', 0, 5), (5, 'Moderate Delay', 5, 10), (6, 'Severe Delay', 10, 50))
SELECT band, label, count(*) AS row_count, avg(review_score) AS avg_review_score
FROM fact JOIN bands ON delay > lo AND delay <= hi GROUP BY ALL
"""

REVIEW_BY_FREIGHT_BAND = f"""{BASE_CTES},
cuts AS (
    SELECT unnest(quantile_cont(freight_value, [0, 0.2, 0.4, 0.6, 0.8, 1])) AS edge FROM fact),
edges AS (
    SELECT edge FROM cuts QUALIFY coalesce(edge - lag(edge) OVER (ORDER BY edge) > 1e-9, true)),
bands AS (
    SELECT (row_number() OVER (ORDER BY edge))::INT AS band, edge AS lo,
           lead(edge, 1, edge) OVER (ORDER BY edge) AS hi
    FROM edges QUALIFY band = 1 OR hi > lo)
SELECT band, lo, hi, round_even(lo, 0)::BIGINT || '-' || round_even(hi, 0)::BIGINT AS label,
       count(*) AS row_count, avg(review_score) AS avg_review_score
FROM fact JOIN bands ON (freight_value > lo + 1e-9 OR band = 1) AND freight_value <= hi + 1e-9
GROUP BY ALL
"""

SELLER_SCORECARD = f"""{BASE_CTES},
over_items AS (
    SELECT seller_id, count(*) AS item_count, sum(price) AS item_revenue,
           100 * avg(missed::INT) AS missed_limit_pct
    FROM (SELECT DISTINCT seller_id, order_id, order_item_id, price,
                 order_delivered_carrier_date > shipping_limit_date AS missed
          FROM unclipped)
    GROUP BY ALL),
over_orders AS (
    SELECT seller_id, count(*) AS order_count, avg(response_days) AS avg_response_days,
           100 * avg((delay > 0)::INT) AS late_pct, avg(avg_review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM fact) JOIN fact_orders USING (order_id)
    GROUP BY ALL)
SELECT seller_id, seller_state, order_count, item_count, item_revenue, avg_response_days,
       missed_limit_pct, late_pct, avg_review_score
FROM over_items JOIN over_orders USING (seller_id) LEFT JOIN sellers USING (seller_id)
"""

OPEN_ORDER_WATCHLIST = f"""{BASE_CTES},
dated AS (SELECT DISTINCT *, max(order_purchase_timestamp) OVER () AS as_of FROM typed_orders),
shipping AS (
    SELECT order_id, sum(freight_value) AS freight, min(shipping_limit_date) AS deadline
    FROM (SELECT DISTINCT * FROM typed_items) GROUP BY ALL)
SELECT order_id, customer_unique_id, as_of,
       CASE WHEN order_delivered_carrier_date <= as_of THEN 'in_transit'
            WHEN order_approved_at <= as_of THEN 'with_seller'
            ELSE 'awaiting_approval' END AS stage,
       {days("order_estimated_delivery_date", "as_of")} AS days_overdue,
       round_even(coalesce(total_payment_value, 0) * 100, 0) / 100 AS paid_value,
       round_even(coalesce(freight, 0) * 100, 0) / 100 AS freight_value,
       coalesce(stage <> 'in_transit' AND deadline < as_of, false) AS seller_overdue,
       coalesce(days_overdue > 0, false) AS notify_customer, paid_value >= 1000 AS high_value
FROM dated
LEFT JOIN typed_customers USING (customer_id)
LEFT JOIN distinct_payment_totals USING (order_id)
LEFT JOIN shipping USING (order_id)
WHERE as_of IS NOT NULL AND (
    order_delivered_customer_date > as_of
    OR order_delivered_customer_date IS NULL
       AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable'))
"""
