"""DuckDB SQL for the intermediate tables, and the base CTEs shared by the other SQL queries.

The CTEs implement the definitions directly: joins include duplicate rows, and quantiles use
DuckDB's built-in functions. This is slow, but keeps them independent of the Spark implementation.
"""


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a text column as a timestamp, or null unless strictly well-formed."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    is_well_formed = (
        f"regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_well_formed} THEN try_cast({column} AS TIMESTAMP) END"


def _timestamp_column_sql(column: str) -> str:
    return f"{parse_timestamp_sql(column)} AS {column}"


def nan_to_null_sql(column: str) -> str:
    """Return SQL that replaces NaN with null in a double column.

    Compares the value as text because DuckDB evaluates `isnan` using Parquet statistics that
    omit NaN.
    """
    return f"CASE WHEN {column}::TEXT NOT LIKE '%nan' THEN {column} END"


def _numeric_column_sql(column: str) -> str:
    return f"{nan_to_null_sql(column)} AS {column}"


def _pad_zip_sql(column: str) -> str:
    return f"if(length({column}) < 5, lpad({column}, 5, '0'), {column}) AS {column}"


def _impute_median_sql(column: str) -> str:
    return (
        f"coalesce({column}, (SELECT median({column}::DOUBLE) FROM usable)) AS {column}"
    )


def _clip_sql(column: str) -> str:
    lower, upper = (
        f"(SELECT quantile_cont({column}, {q}) FROM unclipped)" for q in (0.01, 0.99)
    )
    return f"if({column} IS NULL, NULL, least(greatest({column}, {lower}), {upper})) AS {column}"


def _payment_totals_sql(relation: str) -> str:
    return f"""
    SELECT order_id,
           coalesce(sum(payment_value), 0) AS total_payment_value,
           max(payment_installments) AS payment_installments_total,
           first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequential)
               AS dominant_payment_type
    FROM {relation} GROUP BY order_id"""


def _zip_centroids_sql(relation: str) -> str:
    return f"""
    SELECT {_pad_zip_sql("geolocation_zip_code_prefix")},
           avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng
    FROM {relation} WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1"""


def days(start: str, end: str) -> str:
    """Return SQL for the fractional number of days from `start` to `end`."""
    return f"(date_diff('second', {start}, {end}) / 86400::DOUBLE)"


def _customer_metrics_sql(relation: str) -> str:
    def mode_sql(column: str) -> str:
        return f"""(
        SELECT customer_unique_id, first({column} ORDER BY n DESC, {column}) AS {column}
        FROM (SELECT customer_unique_id, {column}, count(*) AS n FROM {relation}
              WHERE {column} IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)"""

    def first_non_null_sql(column: str) -> str:
        order_by = "order_purchase_timestamp NULLS LAST, order_id"
        return f"first({column} ORDER BY {order_by}) FILTER ({column} IS NOT NULL) AS {column}"

    latest_purchase = f"(SELECT max(order_purchase_timestamp) FROM {relation})"
    return f"""
    SELECT * FROM (
        SELECT customer_unique_id,
               count(DISTINCT order_id) AS total_orders,
               coalesce(sum(total_payment_value), 0) AS total_revenue,
               avg(total_payment_value) AS avg_payment,
               avg(delivery_time) AS avg_delivery_time,
               avg(review_score) AS avg_review_score,
               max(order_purchase_timestamp) AS last_purchase,
               {days("max(order_purchase_timestamp)", latest_purchase)} AS recency,
               {first_non_null_sql("customer_city")},
               {first_non_null_sql("customer_state")}
        FROM {relation} WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id)
    LEFT JOIN {mode_sql("dominant_payment_type")} USING (customer_unique_id)
    LEFT JOIN {mode_sql("category")} USING (customer_unique_id)"""


_DELIVERY_TIME = days("order_purchase_timestamp", "order_delivered_customer_date")
_DELAY = days("order_estimated_delivery_date", "order_delivered_customer_date")
_CATEGORY = "coalesce(product_category_name_english, product_category_name, 'Unknown')"

BASE_CTES = f"""
WITH typed_orders AS (
    SELECT * REPLACE (
        {_timestamp_column_sql("order_purchase_timestamp")}, {_timestamp_column_sql("order_approved_at")},
        {_timestamp_column_sql("order_delivered_carrier_date")}, {_timestamp_column_sql("order_delivered_customer_date")},
        {_timestamp_column_sql("order_estimated_delivery_date")})
    FROM shop_orders),
typed_customers AS (SELECT * REPLACE ({_pad_zip_sql("customer_zip_code_prefix")}) FROM shop_customers),
typed_sellers AS (SELECT * REPLACE ({_pad_zip_sql("seller_zip_code_prefix")}) FROM sellers),
typed_items AS (
    SELECT * REPLACE (
        {_timestamp_column_sql("shipping_limit_date")}, {_numeric_column_sql("price")}, {_numeric_column_sql("freight_value")})
    FROM order_items),
typed_products AS (
    SELECT * REPLACE (
        {_numeric_column_sql("product_weight_g")}, {_numeric_column_sql("product_length_cm")},
        {_numeric_column_sql("product_height_cm")}, {_numeric_column_sql("product_width_cm")})
    FROM products),
typed_payments AS (SELECT * REPLACE ({_numeric_column_sql("payment_value")}) FROM order_payments),
typed_reviews AS (
    SELECT * REPLACE ({_timestamp_column_sql("review_creation_date")}, {_timestamp_column_sql("review_answer_timestamp")})
    FROM order_reviews),
points AS (
    SELECT * REPLACE ({_numeric_column_sql("geolocation_lat")}, {_numeric_column_sql("geolocation_lng")}) FROM geolocation),
payment_totals AS ({_payment_totals_sql("typed_payments")}),
distinct_payment_totals AS ({_payment_totals_sql("(SELECT DISTINCT * FROM typed_payments)")}),
centroids AS ({_zip_centroids_sql("points")}),
joined AS (
    SELECT * FROM typed_orders
    LEFT JOIN typed_customers USING (customer_id)
    LEFT JOIN typed_items USING (order_id)
    LEFT JOIN typed_products USING (product_id)
    LEFT JOIN typed_sellers USING (seller_id)
    LEFT JOIN payment_totals USING (order_id)
    LEFT JOIN typed_reviews USING (order_id)
    LEFT JOIN centroids ON customer_zip_code_prefix = geolocation_zip_code_prefix),
usable AS (
    SELECT * FROM joined WHERE order_delivered_customer_date IS NOT NULL AND price IS NOT NULL),
filled AS (
    SELECT * REPLACE (
        {_impute_median_sql("product_name_lenght")}, {_impute_median_sql("product_description_lenght")},
        {_impute_median_sql("product_weight_g")}, {_impute_median_sql("product_length_cm")},
        {_impute_median_sql("product_height_cm")}, {_impute_median_sql("product_width_cm")},
        coalesce(product_photos_qty, 0) AS product_photos_qty,
        coalesce(review_comment_title, 'No Title') AS review_comment_title,
        coalesce(review_comment_message, 'No Message') AS review_comment_message)
    FROM usable),
unclipped AS (SELECT DISTINCT *, {_DELIVERY_TIME} AS delivery_time, {_DELAY} AS delay FROM filled),
cleaned AS (SELECT * REPLACE ({_clip_sql("price")}, {_clip_sql("freight_value")}) FROM unclipped),
fact AS (
    SELECT cleaned.* EXCLUDE (product_category_name, delivery_time, delay),
           price + freight_value AS order_value,
           coalesce(sum(price + freight_value) OVER (PARTITION BY order_id), 0)
               AS total_order_value,
           delivery_time, delay, {_CATEGORY} AS category
    FROM cleaned LEFT JOIN category_translation USING (product_category_name)),
fact_orders AS (
    SELECT order_id, customer_id, customer_unique_id, customer_state, order_purchase_timestamp,
           date_trunc('month', order_purchase_timestamp)::DATE AS order_month, delivery_time, delay,
           {days("order_approved_at", "order_delivered_carrier_date")} AS response_days,
           total_payment_value, count(*) AS fact_rows, min(review_score) AS lowest_score,
           avg(review_score) AS avg_review_score
    FROM fact GROUP BY ALL),
first_rows AS (
    SELECT * FROM fact WHERE customer_unique_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id
        ORDER BY order_purchase_timestamp NULLS LAST, order_id, order_item_id, review_id NULLS LAST
    ) = 1),
people AS ({_customer_metrics_sql("fact")}),
mart_lines AS (
    SELECT *, {_CATEGORY} AS category, {_DELAY} AS delay,
           if({_DELIVERY_TIME} < 0, 0, {_DELIVERY_TIME}) AS delivery_time
    FROM (SELECT DISTINCT * FROM typed_orders)
    LEFT JOIN typed_customers USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM typed_items) USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN category_translation USING (product_category_name)
    LEFT JOIN distinct_payment_totals USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM typed_reviews) USING (order_id)
    WHERE customer_id IS NOT NULL AND order_delivered_customer_date IS NOT NULL
      AND price IS NOT NULL),
mart_people AS ({_customer_metrics_sql("mart_lines")})
"""

ZIP_CENTROIDS = f"{BASE_CTES} SELECT * FROM centroids"

ORDER_PAYMENT_ROLLUP = f"{BASE_CTES} SELECT * FROM payment_totals"

JOINED_ORDER_ROWS = f"{BASE_CTES} SELECT * FROM joined"

CLEANED_ORDER_ROWS = f"{BASE_CTES} SELECT * EXCLUDE (delivery_time, delay) FROM cleaned"

ORDER_LINE_FEATURES = f"""{BASE_CTES}
SELECT order_id, order_item_id, review_id, customer_unique_id, order_purchase_timestamp,
       review_score, category AS product_category_name_english, total_payment_value,
       dominant_payment_type, geolocation_lat, geolocation_lng,
       price + coalesce(freight_value, 0) AS order_value, delivery_time,
       if(delay > 0, 1, 0) AS is_late_delivery
FROM mart_lines
LEFT JOIN ({_zip_centroids_sql("(SELECT DISTINCT * FROM points)")})
       ON customer_zip_code_prefix = geolocation_zip_code_prefix
"""

CITY_NAME_STANDARDIZATION = r"""
WITH pool (state, raw_city) AS (
    SELECT customer_state, customer_city FROM shop_customers
    UNION ALL SELECT seller_state, seller_city FROM sellers
    UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation),
spellings AS (
    SELECT state, raw_city, count(*) AS row_count,
           trim(regexp_replace(lower(strip_accents(raw_city)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')
               AS city_key
    FROM pool WHERE state IS NOT NULL AND raw_city IS NOT NULL GROUP BY state, raw_city)
SELECT *, first(raw_city) OVER (PARTITION BY state, city_key ORDER BY row_count DESC, raw_city)
              AS standard_city
FROM spellings
"""
