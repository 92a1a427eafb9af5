"""DuckDB SQL for raw table profiling and data quality checks."""

from collections.abc import Iterable

from cartlens.queries.tables_sql import BASE_CTES, nan_to_null_sql, parse_timestamp_sql
from cartlens.sources.schemas import JOINED_COLUMNS, RAW_SCHEMAS, TEXT, TIME_COLUMNS


def _union_all_sql(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def _table_without_nan_sql(table: str) -> str:
    select_exprs = (
        f"{nan_to_null_sql(column)} AS {column}" if data_type == "double" else column
        for table_name, column, _, data_type in _COLUMNS
        if table_name == table
    )
    return f"(SELECT {', '.join(select_exprs)} FROM {table})"


_COLUMNS = [
    (table, field.name, position, field.dataType.simpleString())
    for table, schema in RAW_SCHEMAS.items()
    for position, field in enumerate(schema, 1)
]

_SHAPES = _union_all_sql(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, {len(schema)} AS column_count"
    f" FROM {table}"
    for table, schema in RAW_SCHEMAS.items()
)

TABLE_SHAPES = (
    f"SELECT *, (sum(row_count) OVER ())::BIGINT AS total_rows FROM ({_SHAPES})"
)

RAW_DATA_PROFILE = _union_all_sql(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, {len(schema)} AS column_count,
               {" + ".join(f"count(*) - count({name})" for name in schema.names)} AS missing_cells,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {_table_without_nan_sql(table)}))
                   AS duplicate_rows
        FROM {_table_without_nan_sql(table)}"""
    for table, schema in RAW_SCHEMAS.items()
)

_NULLS_PER_COLUMN = _union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position,
               '{data_type}' AS data_type, count(*) - count({column}) AS null_count
        FROM {_table_without_nan_sql(table)}"""
    for table, column, position, data_type in _COLUMNS
)

COLUMN_NULL_COUNTS = f"""
SELECT *, (sum(null_count) OVER (PARTITION BY table_name))::BIGINT AS table_null_count
FROM ({_NULLS_PER_COLUMN})
"""

NUMERIC_COLUMN_SUMMARY = _union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS value_count,
               avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
               quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75,
               max(x) AS max_value
        FROM (SELECT {column}::DOUBLE AS x FROM {_table_without_nan_sql(table)})"""
    for table, column, _, data_type in _COLUMNS
    if data_type != "string"
)

TEXT_COLUMN_SUMMARY = _union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               coalesce(sum(n), 0)::BIGINT AS value_count, count(*) AS distinct_count,
               first(x ORDER BY n DESC, x) AS top_value, max(n) AS top_count
        FROM (SELECT {column} AS x, count(*) AS n FROM {table} WHERE x IS NOT NULL GROUP BY x)"""
    for table, column, _, data_type in _COLUMNS
    if data_type == "string"
)

ORDER_PREVIEW = f"""{BASE_CTES},
dated AS (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp
    FROM typed_orders WHERE order_purchase_timestamp IS NOT NULL)
SELECT * FROM (
    SELECT 'head' AS side,
           (row_number() OVER (ORDER BY order_purchase_timestamp, order_id))::INT AS place, *
    FROM dated
    UNION ALL
    SELECT 'tail',
           (row_number() OVER (ORDER BY order_purchase_timestamp DESC, order_id DESC))::INT, *
    FROM dated)
WHERE place <= 5
"""


def _foreign_key_check_sql(
    table: str,
    column: str,
    child_relation: str,
    parent_relation: str,
    parent_column: str = "",
) -> str:
    child_keys = f"SELECT {column} AS k FROM {child_relation}"
    parent_keys = f"SELECT {parent_column or column} AS k FROM {parent_relation} WHERE k IS NOT NULL"
    return f"""
    SELECT '{table}' AS child_table, '{column}' AS child_column, count(*) AS child_rows,
           count(*) - count(k) AS null_rows,
           count(k) FILTER (k NOT IN ({parent_keys})) AS orphan_rows,
           count(DISTINCT k) FILTER (k NOT IN ({parent_keys})) AS orphan_keys,
           (SELECT count(*) FROM ({parent_keys} EXCEPT {child_keys})) AS unused_parent_keys
    FROM ({child_keys})"""


FOREIGN_KEY_REPORT = BASE_CTES + _union_all_sql(
    [
        _foreign_key_check_sql(
            "shop_orders", "customer_id", "shop_orders", "shop_customers"
        ),
        _foreign_key_check_sql("order_items", "order_id", "order_items", "shop_orders"),
        _foreign_key_check_sql(
            "order_payments", "order_id", "order_payments", "shop_orders"
        ),
        _foreign_key_check_sql(
            "order_reviews", "order_id", "order_reviews", "shop_orders"
        ),
        _foreign_key_check_sql("order_items", "product_id", "order_items", "products"),
        _foreign_key_check_sql("order_items", "seller_id", "order_items", "sellers"),
        _foreign_key_check_sql(
            "products", "product_category_name", "products", "category_translation"
        ),
        _foreign_key_check_sql(
            "shop_customers",
            "customer_zip_code_prefix",
            "typed_customers",
            "centroids",
            "geolocation_zip_code_prefix",
        ),
    ]
)

_NULLS_PER_STAGE = _union_all_sql(
    f"""SELECT '{stage}' AS stage, '{column}' AS column_name, count(*) AS n,
               count(*) - count({column}) AS missing_count
        FROM {relation}"""
    for stage, relation in (("before", "joined"), ("after", "filled"))
    for column in JOINED_COLUMNS
)

JOINED_MISSING_REPORT = f"""{BASE_CTES}
SELECT stage, column_name, missing_count,
       round_even(100::DOUBLE * missing_count / n * 100, 0) / 100 AS missing_pct
FROM ({_NULLS_PER_STAGE}) WHERE missing_count > 0
"""


def _stage_audit_sql(
    job: str, stage: str, input_relation: str, output_relation: str
) -> str:
    return f"""
    SELECT '{job}' AS job, '{stage}' AS stage, (SELECT count(*) FROM {input_relation}) AS rows_in,
           (SELECT count(*) FROM {output_relation}) AS rows_out"""


_MART = "customer_churn_mart"
_CLEANING_STEPS = _union_all_sql(
    [
        *(
            _stage_audit_sql(
                _MART,
                f"dedup_{name}",
                name,
                f"(SELECT DISTINCT * FROM {_table_without_nan_sql(name)})",
            )
            for name in RAW_SCHEMAS
        ),
        _stage_audit_sql(
            _MART, "require_ids", "(SELECT DISTINCT * FROM shop_orders)", "with_ids"
        ),
        _stage_audit_sql(_MART, "require_delivery", "with_ids", "delivered"),
        _stage_audit_sql(_MART, "join", "delivered", "extended"),
        _stage_audit_sql(
            _MART, "dedup_joined", "extended", "(SELECT DISTINCT * FROM extended)"
        ),
        _stage_audit_sql(
            _MART, "require_price", "(SELECT DISTINCT * FROM extended)", "mart_lines"
        ),
        _stage_audit_sql("analysis_fact", "join", "shop_orders", "joined"),
        _stage_audit_sql(
            "analysis_fact", "require_delivery_and_price", "joined", "usable"
        ),
        _stage_audit_sql("analysis_fact", "dedup_joined", "usable", "unclipped"),
    ]
)

CLEANING_STAGE_AUDIT = f"""{BASE_CTES},
with_ids AS (
    SELECT DISTINCT * FROM typed_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
delivered AS (SELECT * FROM with_ids WHERE order_delivered_customer_date IS NOT NULL),
extended AS (
    SELECT * FROM delivered
    LEFT JOIN (SELECT DISTINCT * FROM typed_items) USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM typed_reviews) USING (order_id))
SELECT *, rows_in - rows_out AS rows_dropped FROM ({_CLEANING_STEPS})
"""


def _outlier_counts_sql(measure: str, lower_bound: str) -> str:
    return f"""
    SELECT '{measure}' AS measure, value_count, lower_bound, upper_bound,
           (SELECT count(*) FROM unclipped WHERE {measure} < lower_bound - 1e-9) AS rows_below,
           (SELECT count(*) FROM unclipped WHERE {measure} > upper_bound + 1e-9) AS rows_above
    FROM (SELECT count({measure}) AS value_count, {lower_bound} AS lower_bound,
                 quantile_cont({measure}, 0.99) AS upper_bound
          FROM unclipped)"""


OUTLIER_BOUNDS_REPORT = BASE_CTES + _union_all_sql(
    [
        _outlier_counts_sql("price", "quantile_cont(price, 0.01)"),
        _outlier_counts_sql("freight_value", "quantile_cont(freight_value, 0.01)"),
        _outlier_counts_sql("delivery_time", "0::DOUBLE"),
    ]
)

# Fact rows enriched with customer lifetime metrics.
FACT_WITH_CUSTOMERS = """
SELECT fact.* EXCLUDE (category), total_orders AS customer_total_orders, customer_total_spent,
       last_purchase AS last_purchase_date,
       customer_total_spent / total_orders AS customer_avg_order_value, recency,
       fact.category AS product_category_name_english
FROM fact
LEFT JOIN people USING (customer_unique_id)
LEFT JOIN (SELECT customer_unique_id, sum(total_order_value) AS customer_total_spent
           FROM fact GROUP BY ALL) USING (customer_unique_id)
"""


def _validation_check_sql(name: str, observed_expr: str, pass_condition: str) -> str:
    return f"SELECT '{name}' AS check_name, {observed_expr} AS observed, {pass_condition} AS passed FROM checked"


_CRITICAL_FIELDS = "order_id customer_id price order_delivered_customer_date"
_FEATURES = """
order_value total_order_value delivery_time delay customer_total_orders customer_total_spent
customer_avg_order_value last_purchase_date recency total_payment_value dominant_payment_type
"""

FACT_VALIDATION_REPORT = (
    f"{BASE_CTES}, checked AS ({FACT_WITH_CUSTOMERS})"
    + _union_all_sql(
        [
            _validation_check_sql(
                "negative_delivery_times",
                "count(*) FILTER (delivery_time < 0)",
                "observed = 0",
            ),
            *(
                _validation_check_sql(
                    f"nulls_{c}", f"count() - count({c})", "observed = 0"
                )
                for c in _CRITICAL_FIELDS.split()
            ),
            _validation_check_sql("rows", "count(*)", "NULL"),
            _validation_check_sql("orders", "count(DISTINCT order_id)", "NULL"),
            _validation_check_sql(
                "customers", "count(DISTINCT customer_unique_id)", "NULL"
            ),
            _validation_check_sql(
                "categories", "count(DISTINCT product_category_name_english)", "NULL"
            ),
            *(
                _validation_check_sql(f"nulls_{c}", f"count() - count({c})", "true")
                for c in _FEATURES.split()
            ),
        ]
    )
)

MART_VALUE_RANGES = BASE_CTES + _union_all_sql(
    f"""SELECT '{name}' AS measure, count({name}) AS value_count,
               min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
        FROM mart_people""" for name in ("recency", "total_orders", "total_revenue")
)


def _preview_cells_sql(table: str, side: str, direction: str) -> str:
    exprs = {
        field.name: (
            field.name if field.dataType == TEXT else nan_to_null_sql(field.name)
        )
        for field in RAW_SCHEMAS[table]
    }
    order_by = ", ".join(f"{expr} {direction}" for expr in exprs.values())
    text_exprs = ", ".join(
        name if expr == name else "NULL" for name, expr in exprs.items()
    )
    numeric_exprs = ", ".join(
        "NULL" if expr == name else expr for name, expr in exprs.items()
    )
    return f"""
    SELECT '{table}' AS table_name, '{side}' AS side, place, unnest({list(exprs)}) AS column_name,
           unnest(range(1, {len(exprs) + 1}))::INT AS column_position,
           unnest([{text_exprs}]::TEXT[]) AS text_value, unnest([{numeric_exprs}]::DOUBLE[]) AS number_value
    FROM (SELECT *, (row_number() OVER (ORDER BY {order_by}))::INT AS place FROM {table})
    WHERE place <= 5"""


RAW_TABLE_PREVIEWS = _union_all_sql(
    _preview_cells_sql(table, side, direction)
    for table in RAW_SCHEMAS
    for side, direction in [("head", "ASC NULLS LAST"), ("tail", "DESC NULLS FIRST")]
)

_ADDRESS_PREFIXES = ("customer", "seller", "geolocation")

# Maps each column to the predicate that marks a row as invalid.
_FAILURE_CONDITIONS = {
    **{
        name: f"{name} IS NOT NULL AND {parse_timestamp_sql(name)} IS NULL"
        for name in TIME_COLUMNS
    },
    **{
        f"{p}_zip_code_prefix": f"{p}_zip_code_prefix !~ '^[0-9]{{1,5}}$'"
        for p in _ADDRESS_PREFIXES
    },
    **{f"{p}_state": f"{p}_state !~ '^[A-Z][A-Z]$'" for p in _ADDRESS_PREFIXES},
    "order_status": """order_status NOT IN ('created', 'approved', 'invoiced', 'processing',
                                            'shipped', 'delivered', 'canceled', 'unavailable')""",
    "payment_type": "payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card')",
    "review_score": "review_score NOT BETWEEN 1 AND 5",
    "price": f"coalesce({nan_to_null_sql('price')}, -1) < 0",
    "freight_value": "freight_value < 0",
    "payment_value": "payment_value < 0",
    "payment_installments": "payment_installments < 0",
    "product_weight_g": "product_weight_g <= 0",
}


def _failure_counts_sql(table: str) -> list[str]:
    conditions = {
        name: _FAILURE_CONDITIONS[name]
        for name in RAW_SCHEMAS[table].names
        if name in _FAILURE_CONDITIONS
    }
    if table == "shop_orders":
        delivered_at = "order_delivered_customer_date"
        purchased_at = "order_purchase_timestamp"
        conditions[
            delivered_at
        ] += f" OR {parse_timestamp_sql(delivered_at)} < {parse_timestamp_sql(purchased_at)}"
        conditions["customer_id"] = "customer_id IS NULL"
    return [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                   count(*) FILTER ({condition}) AS failed_rows,
                   count(*) FILTER ({" OR ".join(conditions.values())}) AS quarantined_rows,
                   row_count - quarantined_rows AS passed_rows
            FROM {table}"""
        for column, condition in conditions.items()
    ]


RAW_DATA_QUARANTINE = _union_all_sql(
    select for table in RAW_SCHEMAS for select in _failure_counts_sql(table)
)
