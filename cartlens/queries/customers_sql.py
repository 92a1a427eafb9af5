"""DuckDB SQL for customer value, churn and retention."""

from cartlens.queries.jobs_sql import BI_CUSTOMER_EXPORT, ORDER_KPI_MART
from cartlens.queries.revenue_sql import WORST_RATED_CATEGORIES
from cartlens.queries.tables_sql import BASE_CTES, days

CUSTOMER_SEGMENTS = f"""{BASE_CTES}
SELECT customer_unique_id, total_orders, total_revenue AS total_spent,
       avg_review_score AS avg_review, avg_delivery_time,
       if(total_orders > 1, 'Repeat (2+)', 'One-Time') AS segment,
       if(total_revenue > median(total_revenue) OVER () + 1e-6, 'High-Value', 'Low-Value')
           AS value_tier
FROM people
"""

SEGMENT_PROFILE = f"""
SELECT segment, count(*) AS customers, avg(total_spent) AS avg_spend,
       avg(avg_review) AS avg_review, avg(avg_delivery_time) AS avg_delivery_time
FROM ({CUSTOMER_SEGMENTS}) GROUP BY segment
"""

VALUE_TIER_PROFILE = f"""
SELECT value_tier, count(*) AS customers, avg(avg_review) AS avg_review
FROM ({CUSTOMER_SEGMENTS}) GROUP BY value_tier
"""

CHURN_RATE = f"""{BASE_CTES}
SELECT count(*) AS customers, count(*) FILTER (recency > 90) AS churned,
       customers - churned AS active, 100 * churned / nullif(customers, 0) AS churned_pct,
       100 * active / nullif(customers, 0) AS active_pct
FROM mart_people
"""

CHURN_PROFILE = f"""{BASE_CTES}
SELECT if(recency > 180, 'Churned', 'Active') AS churn_flag, count(*) AS customers,
       round_even(avg(review_score) * 100, 0) / 100 AS avg_review_score,
       round_even(avg(delivery_time) * 100, 0) / 100 AS avg_delivery_time,
       round_even(avg(total_order_value) * 100, 0) / 100 AS avg_order_value
FROM first_rows JOIN people USING (customer_unique_id) GROUP BY 1
"""

CHURN_DEFINITION_COMPARISON = f"""{BASE_CTES}
SELECT total_orders = 1 AS never_reordered,
       coalesce(recency > 90, false) AS over_90_days,
       coalesce(floor(recency) > 90, false) AS over_90_whole_days,
       coalesce(recency > 180, false) AS over_180_days,
       count(*) AS customers, 100 * count(*) / (SELECT count(*) FROM people) AS customer_pct,
       sum(total_revenue) AS total_revenue
FROM people GROUP BY 1, 2, 3, 4
"""

CHURN_DASHBOARD_CUBE = f"""
SELECT grouping(location_state) = 1 AS all_states, grouping(top_category) = 1 AS all_categories,
       grouping(preferred_payment_type) = 1 AS all_payment_types,
       location_state, top_category, preferred_payment_type, count(*) AS customers,
       sum(churn_flag)::BIGINT AS churned, 100 * avg(churn_flag) AS churn_pct,
       sum(total_revenue) AS total_revenue, sum(total_revenue * churn_flag) AS churned_revenue
FROM ({BI_CUSTOMER_EXPORT})
GROUP BY CUBE (location_state, top_category, preferred_payment_type) HAVING count(*) > 0
"""

_PURCHASES_CTE = """
purchases AS (
    SELECT customer_unique_id, order_month, order_purchase_timestamp AS bought
    FROM fact_orders WHERE customer_unique_id IS NOT NULL AND order_month IS NOT NULL)
"""

MONTHLY_CHURN_HISTORY = f"""{BASE_CTES}, {_PURCHASES_CTE},
month_ends AS (SELECT order_month, max(bought) AS as_of FROM purchases GROUP BY ALL),
so_far AS (
    SELECT month_ends.order_month, as_of, customer_unique_id,
           min(purchases.order_month) AS first_month, max(bought) AS last_purchase
    FROM month_ends JOIN purchases ON bought <= as_of GROUP BY ALL)
SELECT order_month, as_of, count(*) AS customers,
       count(*) FILTER (first_month = order_month) AS new_customers,
       count(*) FILTER ({days("last_purchase", "as_of")} > 90) AS churned,
       customers - churned AS active, 100 * churned / customers AS churn_pct
FROM so_far GROUP BY order_month, as_of
"""

REPEAT_RATE = f"""{BASE_CTES}
SELECT count(*) AS customers, count(*) FILTER (total_orders = 1) AS one_time_buyers,
       count(*) FILTER (total_orders > 1) AS repeat_buyers,
       100 * avg((total_orders = 1)::INT) AS one_time_pct,
       100 * avg((total_orders > 1)::INT) AS repeat_pct
FROM people
"""

ORDER_FREQUENCY = f"""{BASE_CTES}
SELECT total_orders AS num_orders, count(*) AS customers
FROM people GROUP BY ALL ORDER BY num_orders LIMIT 8
"""

COHORT_RETENTION = f"""{BASE_CTES}, {_PURCHASES_CTE},
cohorts AS (
    SELECT customer_unique_id, min(order_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM purchases GROUP BY customer_unique_id)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       cohort_size, count(DISTINCT customer_unique_id) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct
FROM purchases JOIN cohorts USING (customer_unique_id) GROUP BY 1, 2, 3
"""

FIRST_ORDER_REPEAT_RATES = f"""{BASE_CTES},
factors AS (
    SELECT customer_unique_id, 'timeliness' AS factor,
           CASE WHEN delay > 0 THEN 'Late' WHEN delay <= 0 THEN 'On-Time' ELSE 'Unknown' END
               AS factor_value
    FROM first_rows
    UNION ALL
    SELECT customer_unique_id, 'review_score', coalesce(review_score::TEXT, 'Unknown')
    FROM first_rows
    UNION ALL
    SELECT customer_unique_id, 'category', category FROM first_rows)
SELECT factor, factor_value, count(*) AS customers,
       count(*) FILTER (total_orders > 1) AS repeat_buyers,
       100 * repeat_buyers / customers AS repeat_pct
FROM factors JOIN people USING (customer_unique_id) GROUP BY factor, factor_value
"""

RETENTION_TARGET_LIST = f"""{BASE_CTES}
SELECT customer_unique_id,
       CASE WHEN lowest_score <= 2 THEN 'service_recovery'
            WHEN lowest_score >= 4 AND delay <= 0 THEN 're_engagement' END AS campaign,
       order_id, lowest_score, delay, recency, total_payment_value
FROM fact_orders JOIN people USING (customer_unique_id)
WHERE total_orders = 1 AND campaign IS NOT NULL
"""

HIGH_VALUE_CUSTOMERS_AT_RISK = f"""
WITH mart AS ({ORDER_KPI_MART}),
latest AS (
    SELECT customer_unique_id, count(*) OVER person AS total_orders,
           coalesce(sum(paid_value) OVER person, 0) AS total_paid,
           {days("order_purchase_timestamp", "(SELECT max(order_purchase_timestamp) FROM mart)")}
               AS recency,
           order_id AS last_order_id, delay, avg_review_score
    FROM mart WHERE customer_unique_id IS NOT NULL
    WINDOW person AS (PARTITION BY customer_unique_id)
    QUALIFY row_number() OVER (
        person ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id DESC) = 1)
SELECT *, CASE WHEN delay > 0 AND avg_review_score <= 2 THEN 'late_and_unhappy'
               WHEN delay > 0 THEN 'late' WHEN avg_review_score <= 2 THEN 'unhappy' END AS reason
FROM latest
WHERE total_paid >= (SELECT quantile_cont(total_paid, 0.9) FROM latest) - 1e-6
  AND reason IS NOT NULL
"""

REPEAT_PURCHASE_SURVIVAL = f"""{BASE_CTES},
dated AS (
    SELECT customer_unique_id, order_id, delay, order_purchase_timestamp AS bought,
           min(bought) OVER (PARTITION BY customer_unique_id) AS began,
           max(bought) OVER () AS latest
    FROM fact_orders WHERE customer_unique_id IS NOT NULL AND bought IS NOT NULL),
spans AS (
    SELECT first(delay ORDER BY bought, order_id) AS first_delay, began, latest,
           min(bought) FILTER (bought > began) AS back
    FROM dated GROUP BY customer_unique_id, began, latest),
observed AS (
    SELECT unnest(['All', CASE WHEN first_delay > 0 THEN 'Late'
                               WHEN first_delay <= 0 THEN 'On-Time' ELSE 'Unknown' END])
               AS timeliness,
           floor({days("began", "coalesce(back, latest)")})::BIGINT AS duration_days, back
    FROM spans),
curve AS (
    SELECT timeliness, duration_days,
           (sum(count(*)) OVER (PARTITION BY timeliness ORDER BY duration_days DESC))::BIGINT
               AS at_risk,
           count(back) AS returned, count(*) - count(back) AS censored
    FROM observed GROUP BY timeliness, duration_days)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY timeliness ORDER BY duration_days)
              AS survival
FROM curve
"""

PRODUCT_RECOMMENDATIONS = f"""{BASE_CTES},
bought AS (
    SELECT DISTINCT customer_unique_id, product_id, category FROM fact
    WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL),
offered AS (
    SELECT product_id, count(*) AS product_buyers FROM bought
    WHERE category NOT IN (SELECT category FROM ({WORST_RATED_CATEGORIES})) GROUP BY ALL),
together AS (
    SELECT own.product_id AS because_of, other.product_id, count(*) AS shared
    FROM bought AS own JOIN bought AS other USING (customer_unique_id) GROUP BY ALL),
strongest AS (
    SELECT customer_unique_id, together.product_id, max(shared) AS most_shared,
           first(because_of ORDER BY shared DESC, because_of) AS because_of
    FROM bought JOIN together ON bought.product_id = together.because_of GROUP BY 1, 2),
candidates AS (
    SELECT * FROM (SELECT DISTINCT customer_unique_id FROM bought) CROSS JOIN offered
    ANTI JOIN bought USING (customer_unique_id, product_id))
SELECT customer_unique_id,
       (row_number() OVER (
           PARTITION BY customer_unique_id
           ORDER BY most_shared DESC NULLS LAST, product_buyers DESC, product_id))::INT AS place,
       product_id, coalesce(most_shared, 0) AS shared_buyers, because_of, product_buyers
FROM candidates LEFT JOIN strongest USING (customer_unique_id, product_id) QUALIFY place <= 5
"""
