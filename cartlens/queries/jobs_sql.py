"""DuckDB SQL for the batch job outputs."""

from cartlens.queries import quality_sql
from cartlens.queries.tables_sql import BASE_CTES

RAW_DATA_PROFILE = quality_sql.RAW_DATA_PROFILE

RAW_DATA_QUARANTINE = quality_sql.RAW_DATA_QUARANTINE

CUSTOMER_CHURN_MART = f"""{BASE_CTES}
SELECT customer_unique_id, total_orders, total_revenue,
       total_revenue / total_orders AS avg_order_value, avg_delivery_time, avg_review_score,
       recency, if(recency > 90, 'Churned', 'Active') AS churn_flag,
       dominant_payment_type AS payment_type, category AS top_category,
       customer_city, customer_state
FROM mart_people
"""

ANALYSIS_FACT = BASE_CTES + quality_sql.FACT_WITH_CUSTOMERS

_TEXT_COLUMNS = """
order_id customer_id order_status customer_unique_id customer_zip_code_prefix customer_city
customer_state product_id seller_id seller_zip_code_prefix seller_city seller_state
dominant_payment_type review_id review_comment_title review_comment_message
geolocation_zip_code_prefix product_category_name_english
"""
_RELOADED_TEXT = ", ".join(
    rf"nullif(regexp_replace({name}, '\r\n?', chr(10), 'g'), '') AS {name}"
    for name in _TEXT_COLUMNS.split()
)

FACT_CSV_RELOAD = f"SELECT * REPLACE ({_RELOADED_TEXT}) FROM ({ANALYSIS_FACT})"

EXPLORATION_REPORT = f"""{BASE_CTES},
peak AS (
    SELECT order_month, count(*) AS orders,
           coalesce(sum(total_payment_value * fact_rows), 0) AS revenue
    FROM fact_orders WHERE order_month IS NOT NULL
    GROUP BY ALL ORDER BY orders DESC, order_month LIMIT 1),
top_ten AS (
    SELECT coalesce(sum(total_payment_value), 0) AS revenue
    FROM fact GROUP BY category ORDER BY revenue DESC LIMIT 10)
SELECT count(*) AS fact_rows,
       min(order_purchase_timestamp)::DATE AS first_purchase_date,
       max(order_purchase_timestamp)::DATE AS last_purchase_date,
       (SELECT strftime(order_month, '%B %Y') FROM peak) AS peak_month,
       (SELECT orders FROM peak) AS peak_orders,
       (SELECT revenue FROM peak) AS peak_revenue,
       (SELECT count(*) FROM people) AS customers,
       (SELECT 100 * avg((total_orders = 1)::INT) FROM people) AS one_time_pct,
       avg(total_payment_value) AS avg_order_value,
       median(total_payment_value) AS median_order_value,
       avg(delivery_time) AS avg_delivery_time,
       100 * avg((delay > 0)::INT) AS late_pct,
       100 * (SELECT sum(revenue) FROM top_ten) / nullif(sum(total_payment_value), 0)
           AS top_categories_pct,
       avg(payment_installments_total) FILTER (dominant_payment_type = 'credit_card')
           AS avg_card_installments
FROM fact
"""

BI_ORDER_EXPORT = f"""{BASE_CTES}
SELECT DISTINCT order_id, customer_unique_id, order_purchase_timestamp,
       price + freight_value AS total_order_value,
       if(order_delivered_customer_date > order_estimated_delivery_date, 1, 0) AS is_late_delivery,
       category AS product_category_name_english, review_score, order_status
FROM fact
"""

BI_CUSTOMER_EXPORT = f"""{BASE_CTES}
SELECT customer_unique_id, total_orders, total_revenue, avg_payment AS avg_order_value,
       avg_delivery_time, avg_review_score, floor(recency)::BIGINT AS recency,
       if(floor(recency) > 90, 1, 0) AS churn_flag, dominant_payment_type AS preferred_payment_type,
       category AS top_category, customer_city AS location_city, customer_state AS location_state
FROM people
"""

ORDER_KPI_MART = f"""{BASE_CTES},
baskets AS (
    SELECT order_id, count(*) AS item_count, sum(price) AS item_value,
           coalesce(sum(freight_value), 0) AS freight_value
    FROM (SELECT DISTINCT * FROM typed_items WHERE price IS NOT NULL) GROUP BY ALL)
SELECT order_id, customer_unique_id, order_purchase_timestamp, item_count, item_value,
       freight_value, 100 * freight_value / nullif(item_value + freight_value, 0) AS freight_pct,
       paid.total_payment_value AS paid_value, delivery_time, delay,
       if(delay > 0, 1, 0) AS is_late_delivery, avg_review_score
FROM fact_orders
JOIN baskets USING (order_id)
LEFT JOIN distinct_payment_totals AS paid USING (order_id)
"""

FULL_REFRESH = f"""
SELECT 'raw_data_profile' AS output_name, 9::BIGINT AS row_count, 5 AS column_count,
       NULL::BIGINT AS customers
UNION ALL
SELECT 'analysis_fact', count(*), 50, count(DISTINCT customer_unique_id) FROM ({ANALYSIS_FACT})
UNION ALL
SELECT 'exploration_report', 1, 14, NULL
UNION ALL
SELECT 'statistics_report', 2, 5, NULL
UNION ALL
SELECT 'bi_order_export', count(*), 8, count(DISTINCT customer_unique_id) FROM ({BI_ORDER_EXPORT})
UNION ALL
SELECT 'bi_customer_export', count(*), 12, count(DISTINCT customer_unique_id)
FROM ({BI_CUSTOMER_EXPORT})
"""
