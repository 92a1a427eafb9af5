"""DuckDB SQL for revenue by month, category and payment method."""

from cartlens.queries.tables_sql import BASE_CTES

MONTHLY_TREND = f"""{BASE_CTES},
months AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
           count(DISTINCT order_id) AS total_orders,
           coalesce(sum(total_payment_value), 0) AS total_revenue
    FROM fact WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY total_orders DESC, order_month) = 1 AS is_peak FROM months
"""

REVENUE_GRAIN_COMPARISON = f"""{BASE_CTES}
SELECT *, row_revenue / nullif(paid_revenue, 0) AS overcount_factor,
       paid_revenue / order_count AS avg_order_value
FROM (
    SELECT order_month, sum(fact_rows)::BIGINT AS fact_rows, count(*) AS order_count,
           coalesce(sum(fact_orders.total_payment_value * fact_rows), 0) AS row_revenue,
           coalesce(sum(fact_orders.total_payment_value), 0) AS order_revenue,
           coalesce(sum(paid.total_payment_value), 0) AS paid_revenue
    FROM fact_orders LEFT JOIN distinct_payment_totals AS paid USING (order_id)
    WHERE order_month IS NOT NULL GROUP BY order_month)
"""

ORDER_VALUE_BOX_STATS = f"""{BASE_CTES},
boxed AS (
    SELECT total_payment_value AS x,
           quantile_cont(x, 0.25) OVER () AS low, quantile_cont(x, 0.75) OVER () AS high
    FROM fact WHERE x IS NOT NULL),
fenced AS (
    SELECT *, x < low - 1.5 * (high - low) - 1e-9 AS below,
           x > high + 1.5 * (high - low) + 1e-9 AS above
    FROM boxed)
SELECT count(*) AS value_count, avg(x) AS mean_value, min(low) AS q1, median(x) AS median_value,
       min(high) AS q3,
       least(min(x) FILTER (NOT below AND NOT above), q1) AS whisker_low,
       greatest(max(x) FILTER (NOT below AND NOT above), q3) AS whisker_high,
       count(*) FILTER (below) AS outliers_low, count(*) FILTER (above) AS outliers_high
FROM fenced
"""

REVENUE_CONCENTRATION = f"""{BASE_CTES},
ranked AS (
    SELECT total_payment_value AS x,
           row_number() OVER (ORDER BY x DESC NULLS LAST) <= count(*) OVER () // 10 AS is_top
    FROM fact)
SELECT count(*) AS row_count, count(*) FILTER (is_top) AS top_rows,
       coalesce(sum(x) FILTER (is_top), 0) AS top_revenue, coalesce(sum(x), 0) AS total_revenue,
       100 * top_revenue / nullif(total_revenue, 0) AS top_pct
FROM ranked
"""

PAYMENT_MIX = f"""{BASE_CTES}
SELECT dominant_payment_type, count(*) AS row_count,
       100 * count(*) / (SELECT count(*) FROM fact) AS row_pct,
       sum(total_payment_value) AS revenue, avg(payment_installments_total) AS avg_installments
FROM fact WHERE dominant_payment_type IS NOT NULL GROUP BY dominant_payment_type
"""

PAYMENT_IMPACT = f"""{BASE_CTES}
SELECT dominant_payment_type,
       (row_number() OVER (ORDER BY avg(review_score) DESC NULLS LAST, dominant_payment_type))::INT
           AS place,
       round_even(avg(review_score) * 100, 0) / 100 AS avg_review_score,
       round_even(avg(total_payment_value) * 100, 0) / 100 AS avg_order_value,
       count(DISTINCT order_id) AS order_count
FROM fact WHERE dominant_payment_type IS NOT NULL GROUP BY dominant_payment_type
"""

INSTALLMENT_PROFILE = f"""{BASE_CTES}
SELECT payment_installments_total AS installments, count(*) AS order_count,
       100 * count(*) / sum(count(*)) OVER () AS order_pct,
       sum(total_payment_value) AS revenue, avg(total_payment_value) AS avg_order_value,
       avg(avg_review_score) AS avg_review_score
FROM (SELECT order_id, avg_review_score FROM fact_orders)
JOIN distinct_payment_totals USING (order_id)
WHERE dominant_payment_type = 'credit_card' GROUP BY installments
"""

CATEGORY_REVENUE = f"""{BASE_CTES},
over_rows AS (
    SELECT category, count(DISTINCT order_id) AS order_count,
           coalesce(sum(total_payment_value), 0) AS revenue
    FROM fact GROUP BY ALL),
over_orders AS (
    SELECT category, coalesce(sum(total_payment_value), 0) AS order_revenue
    FROM (SELECT DISTINCT category, order_id, total_payment_value FROM fact) GROUP BY ALL)
SELECT * FROM over_rows JOIN over_orders USING (category)
"""

TOP_BOTTOM_CATEGORIES = f"""
WITH earners AS (SELECT category, revenue, round(revenue, 2) AS cents FROM ({CATEGORY_REVENUE})),
sides AS (
    SELECT 'top' AS side, row_number() OVER (ORDER BY cents DESC, category) AS place, *
    FROM earners QUALIFY place <= 10
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY cents, category) AS place, *
    FROM earners QUALIFY place <= 5)
SELECT side, place::INT AS place, category, revenue,
       100 * sum(revenue) OVER (PARTITION BY side) / (SELECT nullif(sum(revenue), 0) FROM earners)
           AS side_pct
FROM sides
"""

WORST_RATED_CATEGORIES = f"""{BASE_CTES}
SELECT (row_number() OVER (ORDER BY avg(review_score) NULLS LAST, category))::INT AS place,
       category, avg(review_score) AS avg_review, count(DISTINCT order_id) AS order_count
FROM fact GROUP BY category HAVING order_count >= 50 QUALIFY place <= 5
"""

CATEGORY_IMPACT = f"""{BASE_CTES}
SELECT category,
       (row_number() OVER (ORDER BY avg(review_score) DESC NULLS LAST, category))::INT AS place,
       round_even(avg(review_score) * 100, 0) / 100 AS avg_review_score,
       round_even(avg(delivery_time) * 100, 0) / 100 AS avg_delivery_time,
       count(DISTINCT order_id) AS order_count
FROM fact
WHERE category IN (SELECT category FROM fact GROUP BY 1 ORDER BY count(*) DESC, category LIMIT 10)
GROUP BY category
"""

TOP_CATEGORY_TREND = f"""{BASE_CTES}
SELECT category, date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
       count(DISTINCT order_id) AS order_count, 100 * avg((delay > 0)::INT) AS late_pct,
       avg(review_score) AS avg_review_score
FROM fact
WHERE category IN (SELECT category FROM fact GROUP BY 1 ORDER BY count(*) DESC, category LIMIT 10)
  AND order_purchase_timestamp IS NOT NULL
GROUP BY ALL
"""

CATEGORY_PAIR_AFFINITY = f"""{BASE_CTES},
members AS (
    SELECT order_id, category, count(*) OVER (PARTITION BY category) AS orders
    FROM (SELECT DISTINCT order_id, category FROM fact))
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(*) FROM fact_orders) / (a.orders * b.orders) AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY a.category, b.category, a.orders, b.orders
"""
