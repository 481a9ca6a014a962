"""Each warehouse job stated as one DuckDB query, used to test the Spark jobs.

Each constant is a complete query over the raw tables registered as views under
their own names (``crm_customer_info``, ..., ``sales_feed_lines``).  The queries are
an independent statement of what each job returns and are used by the tests to
check the Spark jobs.  ``as_of`` is 2025-01-01 throughout.

Rounding half away from zero is done in integer arithmetic,
``sign * ((2 * 10^p * |n| + |d|) // (2 * |d|)) / 10^p``, because DuckDB divides
decimals in floating point.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from strata.sources.schemas import RAW_TABLES


def _round_ratio(n: str, d: str, places: int = 2) -> str:
    scale = 10 ** places
    return (f"(CASE WHEN ({d}) <> 0 THEN (CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END)"
            f" * ((2 * {scale} * abs(({n})::HUGEINT) + abs(({d})::HUGEINT))"
            f" // (2 * abs(({d})::HUGEINT)))::DOUBLE / {scale}.0 END)")


def _whole_months(lo: str, hi: str) -> str:
    return (f"((year({hi}) - year({lo})) * 12 + month({hi}) - month({lo})"
            f" - CASE WHEN day({hi}) < day({lo}) THEN 1 ELSE 0 END)")


def _int_date(c: str) -> str:
    return (f"CASE WHEN {c} > 0 AND length({c}::VARCHAR) = 8"
            f" THEN try_strptime({c}::VARCHAR, '%Y%m%d')::DATE END")


_LAYERS = f"""
silver_customers AS (
  SELECT cst_id, trim(cst_firstname, ' ') AS cst_firstname_trimmed,
         trim(cst_lastname, ' ') AS cst_lastname_trimmed, cst_key,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married'
              WHEN 'S' THEN 'Separated' ELSE 'Unknown' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
              ELSE 'Unknown' END AS cst_gndr,
         cst_create_date
  FROM crm_customer_info
  WHERE cst_id IS NULL OR cst_id NOT IN (
    SELECT cst_id FROM crm_customer_info WHERE cst_id IS NOT NULL
    GROUP BY cst_id HAVING count(*) > 1)),
silver_products AS (
  SELECT prd_id, prd_key AS original_key,
         replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
         substring(prd_key, 7) AS prd_key, prd_nm,
         coalesce(prd_cost, 0)::INTEGER AS prd_cost_coalesce,
         CASE upper(trim(prd_line, ' ')) WHEN 'R' THEN 'Road' WHEN 'M' THEN 'Mountain'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'Unknown' END AS prd_line,
         prd_start_dt,
         (lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt) - 1) AS prd_end_dt
  FROM crm_prd_info),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         {_int_date('sls_order_dt')} AS sls_order_dt,
         {_int_date('sls_ship_dt')} AS sls_ship_dt,
         sls_sales AS old_sls_sales,
         {_int_date('sls_due_dt')} AS sls_due_dt,
         coalesce((sls_quantity::BIGINT * abs(sls_price::BIGINT))::INTEGER, sls_sales) AS sls_sales_new,
         sls_quantity, sls_price AS sls_price_old,
         (CASE WHEN sls_price > 0 THEN sls_price
               WHEN sls_quantity <> 0 THEN sls_sales // sls_quantity END)::INTEGER AS sls_price_new
  FROM crm_sales_details),
silver_demographics AS (
  SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
         CASE upper(trim(gen, ' ')) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male'
              WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' ELSE 'Unknown' END AS gen
  FROM erp_cust_az12),
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'Unknown'
              WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              ELSE cntry END AS cntry
  FROM erp_loc_a101),
silver_categories AS (SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2),
customer_dim AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_key,
         c.cst_firstname_trimmed AS first_name, c.cst_lastname_trimmed AS last_name,
         c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr <> 'Unknown' THEN c.cst_gndr ELSE coalesce(e.gen, 'Unknown') END AS gender,
         c.cst_create_date AS date_created, e.bdate AS birthday, l.cntry AS country
  FROM silver_customers c
  LEFT JOIN silver_demographics e ON c.cst_key = e.cid
  LEFT JOIN silver_locations l ON c.cst_key = l.cid),
product_dim AS (
  SELECT p.prd_id AS product_id, p.original_key AS uncut_product_key, p.cat_id AS category_id,
         p.prd_key AS product_key, p.prd_nm AS product_name, p.prd_cost_coalesce AS product_cost,
         p.prd_line AS product_line, k.id AS epx_category_id, k.cat AS epx_category,
         k.subcat AS epx_sub_subcategory, k.maintenance AS epx_maintenance,
         p.prd_start_dt AS product_start_date, p.prd_end_dt AS product_end_date
  FROM silver_products p LEFT JOIN silver_categories k ON p.cat_id = k.id
  WHERE p.prd_end_dt IS NULL),
keyed_customer_dim AS (
  SELECT (row_number() OVER (ORDER BY customer_id NULLS LAST, customer_key NULLS LAST,
            first_name NULLS LAST, last_name NULLS LAST, marital_status NULLS LAST,
            gender NULLS LAST, date_created NULLS LAST, birthday NULLS LAST,
            country NULLS LAST))::BIGINT AS table_key, *
  FROM customer_dim),
keyed_product_dim AS (
  SELECT (row_number() OVER (ORDER BY product_key NULLS LAST, product_id NULLS LAST,
            uncut_product_key NULLS LAST, category_id NULLS LAST, product_name NULLS LAST,
            product_cost NULLS LAST, product_line NULLS LAST, epx_category_id NULLS LAST,
            epx_category NULLS LAST, epx_sub_subcategory NULLS LAST,
            epx_maintenance NULLS LAST, product_start_date NULLS LAST,
            product_end_date NULLS LAST))::BIGINT AS product_table_key, *
  FROM product_dim),
sales_lines AS (
  SELECT sls_ord_num AS order_number, sls_prd_key AS sales_product_key,
         sls_cust_id AS sales_customer_id, sls_order_dt AS order_date,
         sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales_new AS sales,
         sls_quantity AS quantity, sls_price_old AS unfiltered_price,
         sls_price_new AS filtered_price
  FROM silver_sales),
fact AS (
  SELECT s.*, p.*, c.*
  FROM sales_lines s
  LEFT JOIN product_dim p ON s.sales_product_key = p.product_key
  LEFT JOIN customer_dim c ON s.sales_customer_id = c.customer_id),
keyed_fact AS (
  SELECT s.*, p.*, c.*
  FROM sales_lines s
  LEFT JOIN keyed_product_dim p ON s.sales_product_key = p.product_key
  LEFT JOIN keyed_customer_dim c ON s.sales_customer_id = c.customer_id),
customer_report AS (
  SELECT customer_id, cust_name, age,
         CASE WHEN age < 20 THEN 'Under 20' WHEN age <= 39 THEN '20-39yrs'
              WHEN age <= 60 THEN '40-59yrs' ELSE '60 & up' END AS age_groups,
         total_orders, total_sales, total_quantity, total_products, min_order, max_order,
         date_range,
         CASE WHEN date_range >= 12 AND total_sales >= 5000 THEN 'VIP'
              WHEN date_range >= 12 AND total_sales < 5000 THEN 'Regular' ELSE 'New' END AS vip_or_no,
         (CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END)::BIGINT AS average_order_value,
         CASE WHEN date_range = 0 THEN 0.0 ELSE total_sales::DOUBLE / date_range END AS avg_monthly_spend
  FROM (
    SELECT customer_id, cust_name, age,
           count(DISTINCT order_number)::BIGINT AS total_orders,
           sum(sales)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
           count(DISTINCT product_key)::BIGINT AS total_products,
           min(order_date) AS min_order, max(order_date) AS max_order,
           {_whole_months('min(order_date)', 'max(order_date)')}::INTEGER AS date_range
    FROM (SELECT *, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS cust_name,
                 ({_whole_months('birthday', "DATE '2025-01-01'")} // 12)::INTEGER AS age
          FROM fact) f
    GROUP BY customer_id, cust_name, age) g),
product_report AS (
  SELECT product_key, product_name, epx_category, sub_category,
         {_round_ratio('unit_sum', 'unit_n')} AS average_selling_price,
         seg_sales, date_range, total_orders, total_quantity, total_customers,
         CASE WHEN seg_sales > 50000 THEN 'High-Range' WHEN seg_sales >= 10000 THEN 'Mid-Range'
              ELSE 'low range' END AS seg_revenue,
         (CASE WHEN total_orders = 0 THEN 0 ELSE seg_sales // total_orders END)::BIGINT
           AS average_order_value_product,
         CASE WHEN date_range = 0 THEN 0.0 ELSE seg_sales::DOUBLE / date_range END
           AS avg_monthly_spend_product
  FROM (
    SELECT product_key, product_name, epx_category, epx_sub_subcategory AS sub_category,
           sum(CASE WHEN quantity <> 0 AND sales IS NOT NULL THEN sales // quantity END) AS unit_sum,
           count(CASE WHEN quantity <> 0 AND sales IS NOT NULL THEN 1 END) AS unit_n,
           sum(sales)::BIGINT AS seg_sales,
           {_whole_months('min(order_date)', 'max(order_date)')}::INTEGER AS date_range,
           count(order_number)::BIGINT AS total_orders,
           sum(quantity)::BIGINT AS total_quantity,
           count(DISTINCT customer_id)::BIGINT AS total_customers
    FROM fact GROUP BY product_key, product_name, epx_category, epx_sub_subcategory) g)
"""


def _q(body: str) -> str:
    return f"WITH {_LAYERS.strip()}\n{body.strip()}\n"


_SALES_COLS = ("sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, "
               "old_sls_sales, sls_due_dt, sls_sales_new, sls_quantity, sls_price_old, "
               "sls_price_new")
_FACT_COLS = (
    "order_number, sales_product_key, sales_customer_id, order_date, shipping_date, due_date, "
    "sales, quantity, unfiltered_price, filtered_price, product_table_key, product_id, "
    "uncut_product_key, category_id, product_key, product_name, product_cost, product_line, "
    "epx_category_id, epx_category, epx_sub_subcategory, epx_maintenance, product_start_date, "
    "product_end_date, table_key, customer_id, customer_key, first_name, last_name, "
    "marital_status, gender, date_created, birthday, country")

# -- silver and gold ------------------------------------------------------------------

SILVER_CUSTOMERS_SQL = _q("SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = _q("SELECT * FROM silver_products")
SILVER_SALES_SQL = _q("SELECT * FROM silver_sales")
SILVER_DEMOGRAPHICS_SQL = _q("SELECT * FROM silver_demographics")
SILVER_LOCATIONS_SQL = _q("SELECT * FROM silver_locations")
SILVER_CATEGORIES_SQL = _q("SELECT * FROM silver_categories")
DIM_CUSTOMERS_SQL = _q("SELECT * FROM keyed_customer_dim")
DIM_PRODUCTS_SQL = _q("SELECT * FROM keyed_product_dim")
FACT_SALES_SQL = _q(f"SELECT {_FACT_COLS} FROM keyed_fact")
CUSTOMER_REPORT_SQL = _q("SELECT * FROM customer_report")
PRODUCT_REPORT_SQL = _q("SELECT * FROM product_report")

CUSTOMER_LATEST_VERSIONS_SQL = _q("""
SELECT cst_id, trim(cst_firstname, ' ') AS cst_firstname_trimmed,
       trim(cst_lastname, ' ') AS cst_lastname_trimmed, cst_key,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married'
            WHEN 'S' THEN 'Separated' ELSE 'Unknown' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE 'Unknown' END AS cst_gndr,
       cst_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY
        cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_lastname DESC NULLS LAST,
        cst_firstname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
        cst_gndr DESC NULLS LAST) AS rn
      FROM crm_customer_info WHERE cst_id IS NOT NULL)
WHERE rn = 1
""")

EVOLVE_SALES_SCHEMA_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales::BIGINT AS sls_sales, sls_quantity::BIGINT AS sls_quantity,
       sls_price::BIGINT AS sls_price
FROM crm_sales_details
"""

REFRESH_WAREHOUSE_SQL = _q("""
SELECT 'silver' AS layer, 'silver_customers' AS table_name, count(*)::BIGINT AS row_count FROM silver_customers
UNION ALL SELECT 'silver', 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'silver_sales', count(*) FROM silver_sales
UNION ALL SELECT 'silver', 'silver_demographics', count(*) FROM silver_demographics
UNION ALL SELECT 'silver', 'silver_locations', count(*) FROM silver_locations
UNION ALL SELECT 'silver', 'silver_categories', count(*) FROM silver_categories
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM customer_dim
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM product_dim
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact
UNION ALL SELECT 'gold', 'customer_report', count(*) FROM customer_report
UNION ALL SELECT 'gold', 'product_report', count(*) FROM product_report
""")

# -- reports and KPIs -----------------------------------------------------------------

KPI_REPORT_SQL = _q(f"""
SELECT 'Total Sales' AS measure_name, sum(quantity)::BIGINT AS measure_value FROM fact
UNION ALL SELECT 'Total Quantity', (count(quantity))::BIGINT FROM fact
UNION ALL SELECT 'Average Price', {_round_ratio('sum(filtered_price)', 'count(filtered_price)', 0)}::BIGINT FROM fact
UNION ALL SELECT 'Total Orders', (count(order_number))::BIGINT FROM fact
UNION ALL SELECT 'Total Distinct Orders', (count(DISTINCT order_number))::BIGINT FROM fact
UNION ALL SELECT 'Total Products', (count(product_name))::BIGINT FROM product_dim
UNION ALL SELECT 'Total Distinct Products', (count(DISTINCT product_name))::BIGINT FROM product_dim
UNION ALL SELECT 'Total Customers', (count(customer_id))::BIGINT FROM customer_dim
UNION ALL SELECT 'Total Customers Who Bought Something', (count(DISTINCT customer_id))::BIGINT FROM customer_dim
""")

CORRECTED_KPI_REPORT_SQL = _q(f"""
SELECT 'Total Sales' AS measure_name, sum(sales)::BIGINT AS measure_value FROM fact
UNION ALL SELECT 'Total Quantity', (sum(quantity))::BIGINT FROM fact
UNION ALL SELECT 'Average Price', {_round_ratio('sum(filtered_price)', 'count(filtered_price)', 0)}::BIGINT FROM fact
UNION ALL SELECT 'Total Orders', (count(order_number))::BIGINT FROM fact
UNION ALL SELECT 'Total Distinct Orders', (count(DISTINCT order_number))::BIGINT FROM fact
UNION ALL SELECT 'Total Products', (count(product_name))::BIGINT FROM product_dim
UNION ALL SELECT 'Total Distinct Products', (count(DISTINCT product_name))::BIGINT FROM product_dim
UNION ALL SELECT 'Total Customers', (count(customer_id))::BIGINT FROM customer_dim
UNION ALL SELECT 'Total Customers Who Bought Something', (count(DISTINCT customer_id))::BIGINT FROM fact
""")

CUSTOMER_SEGMENT_SUMMARY_SQL = _q("""
SELECT age_groups, vip_or_no, count(DISTINCT customer_id)::BIGINT AS customers,
       sum(total_sales)::BIGINT AS total_sales, sum(total_orders)::BIGINT AS total_orders
FROM customer_report WHERE customer_id IS NOT NULL GROUP BY age_groups, vip_or_no
""")

PRODUCT_SEGMENT_SUMMARY_SQL = _q("""
SELECT epx_category, seg_revenue, count(DISTINCT product_key)::BIGINT AS products,
       sum(seg_sales)::BIGINT AS total_sales, sum(total_quantity)::BIGINT AS total_quantity
FROM product_report WHERE product_key IS NOT NULL GROUP BY epx_category, seg_revenue
""")

# -- profiles and breakdowns ----------------------------------------------------------

COUNTRY_VALUE_DOMAIN_SQL = """
SELECT raw_country,
       CASE WHEN raw_country IS NULL OR trim(raw_country, ' ') = '' THEN 'Unknown'
            WHEN upper(trim(raw_country, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(raw_country, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE raw_country END AS country
FROM (SELECT DISTINCT cntry AS raw_country FROM erp_loc_a101)
"""

CATEGORY_VALUE_DOMAIN_SQL = """
SELECT cat, subcat, maintenance,
       CASE upper(maintenance) WHEN 'YES' THEN 'Good' WHEN 'NO' THEN 'ALSO GOOD' ELSE 'OK' END
         AS maintenance_label
FROM (SELECT DISTINCT cat, subcat, maintenance FROM erp_px_cat_g1v2)
"""

ORDER_DATE_SPAN_SQL = _q(f"""
SELECT min(order_date) AS earliest_date, max(order_date) AS latest_date,
       {_whole_months('min(order_date)', 'max(order_date)')}::INTEGER AS date_range
FROM fact
""")

BIRTHDAY_SPAN_SQL = _q(f"""
SELECT min(birthday) AS earliest_bdate, max(birthday) AS latest_bdate,
       {_whole_months('min(birthday)', 'max(birthday)')}::DOUBLE / 12 AS bdate_range
FROM customer_dim
""")

QUANTITY_TOTALS_SQL = _q("""
SELECT sum(quantity)::BIGINT AS total_quantity, count(quantity)::BIGINT AS quantity_count FROM fact
""")

AVERAGE_PRICE_SQL = _q(f"""
SELECT {_round_ratio('sum(filtered_price)', 'count(filtered_price)')} AS average_price FROM fact
""")

ENTITY_COUNTS_SQL = _q("""
SELECT 'orders' AS entity, count(order_number)::BIGINT AS total,
       count(DISTINCT order_number)::BIGINT AS distinct_total FROM fact
UNION ALL SELECT 'products', count(product_name), count(DISTINCT product_name) FROM product_dim
UNION ALL SELECT 'customers', count(customer_id), count(DISTINCT customer_id) FROM customer_dim
""")

CUSTOMERS_BY_COUNTRY_SQL = _q("""
SELECT country, count(DISTINCT customer_id)::BIGINT AS total_customers
FROM customer_dim GROUP BY country
""")

CUSTOMERS_BY_GENDER_SQL = _q("""
SELECT gender, count(DISTINCT customer_id)::BIGINT AS total_customers
FROM customer_dim GROUP BY gender
""")

PRODUCTS_BY_CATEGORY_SQL = _q("""
SELECT epx_category, count(DISTINCT product_key)::BIGINT AS total_products
FROM product_dim GROUP BY epx_category
""")

AVERAGE_COST_BY_CATEGORY_SQL = _q(f"""
SELECT epx_category, {_round_ratio('sum(product_cost)', 'count(product_cost)')} AS avg_cost
FROM product_dim GROUP BY epx_category
""")

REVENUE_BY_CATEGORY_SQL = _q("""
SELECT epx_category, sum(sales)::BIGINT AS total_revenue FROM fact GROUP BY epx_category
""")

REVENUE_BY_CUSTOMER_SQL = _q("""
SELECT customer_id, first_name, last_name, sum(sales)::BIGINT AS total_revenue
FROM fact GROUP BY customer_id, first_name, last_name
ORDER BY total_revenue DESC NULLS FIRST
""")

QUANTITY_BY_COUNTRY_SQL = _q("""
SELECT country, sum(quantity)::BIGINT AS total_quantity FROM fact GROUP BY country
ORDER BY total_quantity DESC NULLS FIRST
""")

_DATED_MEASURES = """sum(sales)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT customer_id)::BIGINT AS total_customers"""

SALES_BY_YEAR_SQL = _q(f"""
SELECT year(order_date)::INTEGER AS order_year, {_DATED_MEASURES}
FROM fact WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
""")

SALES_BY_MONTH_OF_YEAR_SQL = _q(f"""
SELECT month(order_date)::INTEGER AS order_month, {_DATED_MEASURES}
FROM fact WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
""")

SALES_BY_MONTH_SQL = _q(f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, {_DATED_MEASURES}
FROM fact WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
""")

COUNTRY_CATEGORY_REVENUE_SQL = _q("""
SELECT year(order_date)::INTEGER AS order_year, country, epx_category,
       sum(sales)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number)::BIGINT AS total_orders
FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
""")

# -- trends and rankings --------------------------------------------------------------

RUNNING_TOTAL_MONTHLY_SQL = _q("""
SELECT order_date, total_sales,
       sum(total_sales) OVER (ORDER BY order_date)::BIGINT AS running_total_sales
FROM (SELECT date_trunc('month', order_date)::DATE AS order_date, sum(sales)::BIGINT AS total_sales
      FROM fact WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY order_date
""")


def _running_average(unit: str) -> str:
    # Sum of exact fractions: every period's mean counts 1e-18 units, and the running
    # sum is moved away from zero by as many units as means were rounded.
    mean = "(price_sum::HUGEINT * 1000000000000000000 // nullif(price_n, 0))"
    total, n = "sum(mean) OVER w", "count(mean) OVER w"
    return _q(f"""
SELECT order_date, total_sales,
       sum(total_sales) OVER w::BIGINT AS running_total_sales,
       {_round_ratio(f'(({total}) + sign({total}) * ({n}))::HUGEINT', f'(({n}) * 1000000000000000000::HUGEINT)')}
         AS running_average_sales
FROM (SELECT order_date, total_sales, {mean} AS mean
      FROM (SELECT date_trunc('{unit}', order_date)::DATE AS order_date,
                   sum(sales)::BIGINT AS total_sales, sum(filtered_price) AS price_sum,
                   count(filtered_price) AS price_n
            FROM fact WHERE order_date IS NOT NULL GROUP BY 1))
WINDOW w AS (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY order_date
""")


RUNNING_AVERAGE_MONTHLY_SQL = _running_average("month")
RUNNING_AVERAGE_YEARLY_SQL = _running_average("year")

PRODUCT_YEAR_OVER_YEAR_SQL = _q(f"""
SELECT order_year, product_name, current_sales,
       {_round_ratio('tot', 'n')} AS avg_sales,
       {_round_ratio('current_sales * n - tot', 'n')} AS diff,
       CASE WHEN {_round_ratio('current_sales * n - tot', 'n')} > 0 THEN 'ABOVE AVG'
            WHEN {_round_ratio('current_sales * n - tot', 'n')} < 0 THEN 'BELOW AVG'
            ELSE 'AVG' END AS below_above,
       previous_year_sales,
       (current_sales - previous_year_sales)::BIGINT AS prev_diff,
       CASE WHEN current_sales - previous_year_sales > 0 THEN 'INCREASE'
            WHEN current_sales - previous_year_sales < 0 THEN 'DECREASE'
            ELSE 'NO CHANGE' END AS prev_diff_commentary
FROM (SELECT *, sum(current_sales) OVER (PARTITION BY product_name) AS tot,
             count(current_sales) OVER (PARTITION BY product_name) AS n,
             lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year)
               AS previous_year_sales
      FROM (SELECT date_trunc('year', order_date)::DATE AS order_year, product_name,
                   sum(sales)::BIGINT AS current_sales
            FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2))
ORDER BY product_name NULLS LAST, order_year
""")

CATEGORY_YEAR_OVER_YEAR_SQL = _q(f"""
SELECT order_year, epx_category, current_sales, previous_year_sales,
       (current_sales - previous_year_sales)::BIGINT AS prev_diff,
       {_round_ratio('(current_sales - previous_year_sales) * 100', 'previous_year_sales')}
         AS growth_pct
FROM (SELECT *, lag(current_sales) OVER (PARTITION BY epx_category ORDER BY order_year)
               AS previous_year_sales
      FROM (SELECT year(order_date)::INTEGER AS order_year, epx_category,
                   sum(sales)::BIGINT AS current_sales
            FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2))
""")

CATEGORY_SHARE_SQL = _q(f"""
SELECT epx_category, total_sales, overall_sales,
       {_round_ratio('total_sales * 100', 'overall_sales')} AS percent_cat
FROM (SELECT epx_category, sum(sales)::BIGINT AS total_sales,
             (SELECT sum(sales) FROM fact)::BIGINT AS overall_sales
      FROM fact GROUP BY epx_category)
""")

_PRODUCT_REVENUE = "SELECT product_name, sum(sales)::BIGINT AS total_revenue FROM fact GROUP BY 1"

TOP_PRODUCTS_SQL = _q(f"""
SELECT * FROM ({_PRODUCT_REVENUE})
ORDER BY total_revenue DESC NULLS FIRST, product_name NULLS LAST LIMIT 5
""")

BOTTOM_PRODUCTS_SQL = _q(f"""
SELECT * FROM ({_PRODUCT_REVENUE})
ORDER BY total_revenue ASC NULLS LAST, product_name NULLS LAST LIMIT 5
""")

RANKED_TOP_PRODUCTS_SQL = _q(f"""
SELECT product_name, total_revenue,
       (rank() OVER (ORDER BY total_revenue DESC NULLS FIRST))::BIGINT AS rank_products
FROM ({_PRODUCT_REVENUE})
ORDER BY total_revenue DESC NULLS FIRST, product_name NULLS LAST LIMIT 10
""")

RANKED_BOTTOM_PRODUCTS_SQL = _q(f"""
SELECT product_name, total_revenue,
       (rank() OVER (ORDER BY total_revenue ASC NULLS LAST))::BIGINT AS rank_products
FROM ({_PRODUCT_REVENUE})
ORDER BY total_revenue ASC NULLS LAST, product_name NULLS LAST LIMIT 5
""")

CUSTOMER_COHORTS_SQL = _q("""
SELECT c.cohort_month, a.order_month,
       ((year(a.order_month) - year(c.cohort_month)) * 12
        + month(a.order_month) - month(c.cohort_month))::INTEGER AS months_since,
       count(*)::BIGINT AS customers, s.cohort_size
FROM (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS order_month
      FROM fact WHERE order_date IS NOT NULL AND customer_id IS NOT NULL) a
JOIN (SELECT customer_id, min(date_trunc('month', order_date)::DATE) AS cohort_month
      FROM fact WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1) c
  USING (customer_id)
JOIN (SELECT cohort_month, count(*)::BIGINT AS cohort_size
      FROM (SELECT customer_id, min(date_trunc('month', order_date)::DATE) AS cohort_month
            FROM fact WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1)
      GROUP BY 1) s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.order_month, s.cohort_size
""")


def _retained(months: int) -> str:
    """Members of a cohort still ordering so many months later, NULL before that time."""
    return (f"(CASE WHEN cohort_month + INTERVAL {months} MONTH <= data_end"
            f" THEN count(*) FILTER (WHERE span >= {months}) END)")


CUSTOMER_RETENTION_SQL = _q(f"""
SELECT cohort_month, count(*)::BIGINT AS cohort_size,
       {_retained(3)}::BIGINT AS retained_3m, {_retained(6)}::BIGINT AS retained_6m,
       {_retained(12)}::BIGINT AS retained_12m,
       {_round_ratio(_retained(3) + ' * 100', 'count(*)')} AS retention_3m_pct,
       {_round_ratio(_retained(6) + ' * 100', 'count(*)')} AS retention_6m_pct,
       {_round_ratio(_retained(12) + ' * 100', 'count(*)')} AS retention_12m_pct
FROM (SELECT cohort_month, max(last_month) OVER () AS data_end,
             (year(last_month) - year(cohort_month)) * 12
             + month(last_month) - month(cohort_month) AS span
      FROM (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month,
                   date_trunc('month', max(order_date))::DATE AS last_month
            FROM fact WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1))
GROUP BY cohort_month, data_end
""")

SHIPPING_DELAYS_SQL = _q("""
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*)::BIGINT AS lines,
       sum(sls_ship_dt - sls_order_dt)::DOUBLE / count(*) AS avg_ship_days,
       max(sls_ship_dt - sls_order_dt)::INTEGER AS max_ship_days,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt)::BIGINT AS shipped_before_order
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1
""")

APPROX_TOP_PRODUCTS_SQL = _q("""
SELECT sales_product_key, n::DOUBLE / total AS line_share
FROM (SELECT sales_product_key, count(*) AS n,
             (SELECT count(sales_product_key) FROM fact) AS total
      FROM fact WHERE sales_product_key IS NOT NULL GROUP BY 1)
WHERE n >= 0.01 * total
""")

# -- quality --------------------------------------------------------------------------

NULL_CUSTOMER_IDS_SQL = "SELECT * FROM crm_customer_info WHERE cst_id IS NULL"

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT cst_id, count(*)::BIGINT AS row_count FROM crm_customer_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
"""

DUPLICATE_PRODUCT_IDS_SQL = """
SELECT prd_id, count(*)::BIGINT AS row_count FROM crm_prd_info GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
"""

SURPLUS_CUSTOMER_ROWS_SQL = """
SELECT cst_firstname_trimmed, cst_lastname_trimmed, cst_id, cst_key, cst_marital_status,
       cst_gndr, cst_create_date, rann
FROM (SELECT trim(cst_firstname, ' ') AS cst_firstname_trimmed,
             trim(cst_lastname, ' ') AS cst_lastname_trimmed, cst_id, cst_key,
             cst_marital_status, cst_gndr, cst_create_date,
             (row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
                cst_key NULLS LAST, trim(cst_lastname, ' ') NULLS LAST,
                trim(cst_firstname, ' ') NULLS LAST, cst_marital_status NULLS LAST,
                cst_gndr NULLS LAST))::BIGINT AS rann
      FROM crm_customer_info)
WHERE rann > 1
"""

UNTRIMMED_TEXT_ROWS_SQL = """
SELECT 'crm_customer_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value
FROM crm_customer_info WHERE cst_firstname <> trim(cst_firstname, ' ')
UNION ALL SELECT 'crm_customer_info', 'cst_lastname', cst_lastname
FROM crm_customer_info WHERE cst_lastname <> trim(cst_lastname, ' ')
UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2 WHERE cat <> trim(cat, ' ')
UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat
FROM erp_px_cat_g1v2 WHERE subcat <> trim(subcat, ' ')
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance
FROM erp_px_cat_g1v2 WHERE maintenance <> trim(maintenance, ' ')
"""

INVALID_PRODUCT_COSTS_SQL = "SELECT * FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"

INVALID_ORDER_DATES_SQL = """
SELECT nullif(sls_order_dt, 0) AS sls_order_dt, nullif(sls_ship_dt, 0) AS sls_ship_dt,
       nullif(sls_due_dt, 0) AS sls_due_dt
FROM crm_sales_details WHERE sls_order_dt <= 0 OR length(sls_order_dt::VARCHAR) <> 8
"""

DATE_ORDER_VIOLATIONS_SQL = _q("""
SELECT * FROM silver_sales
WHERE sls_order_dt IS NULL OR coalesce(sls_order_dt > sls_ship_dt, false)
   OR coalesce(sls_order_dt > sls_due_dt, false)
""")

IMPOSSIBLE_SALES_DATES_SQL = """
SELECT sls_ord_num, sls_prd_key, column_name, value FROM (
  SELECT sls_ord_num, sls_prd_key, 'sls_order_dt' AS column_name, sls_order_dt AS value
  FROM crm_sales_details
  UNION ALL SELECT sls_ord_num, sls_prd_key, 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT sls_ord_num, sls_prd_key, 'sls_due_dt', sls_due_dt FROM crm_sales_details)
WHERE value BETWEEN 10000000 AND 99999999
  AND try_strptime(value::VARCHAR, '%Y%m%d') IS NULL
"""

PRICE_REPAIR_AUDIT_SQL = _q("""
SELECT sls_ord_num, sls_prd_key, sls_quantity, old_sls_sales, sls_sales_new, sls_price_old,
       sls_price_new
FROM silver_sales WHERE sls_price_old <= 0
""")

SALES_CONSISTENCY_SQL = _q("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales_new, sls_quantity, sls_price_new
FROM silver_sales
WHERE sls_sales_new IS NULL OR sls_quantity IS NULL OR sls_price_new IS NULL
   OR sls_sales_new <= 0 OR sls_quantity <= 0 OR sls_price_new <= 0
   OR sls_sales_new::BIGINT <> sls_quantity::BIGINT * sls_price_new::BIGINT
ORDER BY sls_ord_num
""")

BIRTHDATES_OUT_OF_RANGE_SQL = """
SELECT * FROM erp_cust_az12 WHERE bdate < DATE '1900-01-01' OR bdate > DATE '2025-01-01'
"""

ORPHAN_SALES_PRODUCTS_SQL = _q("""
SELECT * FROM crm_sales_details WHERE sls_prd_key NOT IN (SELECT prd_key FROM silver_products)
""")

ORPHAN_SALES_CUSTOMERS_SQL = _q("""
SELECT * FROM crm_sales_details
WHERE sls_cust_id IS NOT NULL
  AND sls_cust_id NOT IN (SELECT cst_id FROM silver_customers WHERE cst_id IS NOT NULL)
""")

CUSTOMER_JOIN_FANOUT_SQL = _q("""
SELECT customer_id, count(*)::BIGINT AS row_count FROM customer_dim GROUP BY customer_id
HAVING count(*) > 1
""")

GENDER_SOURCE_PAIRS_SQL = _q("""
SELECT DISTINCT c.cst_gndr AS crm_gender, e.gen AS erp_gender
FROM silver_customers c LEFT JOIN silver_demographics e ON c.cst_key = e.cid
""")

CURRENT_PRODUCT_VERSIONS_SQL = _q("SELECT * FROM silver_products WHERE prd_end_dt IS NULL")

PRODUCT_VERSION_HISTORY_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt, next_start_dt
FROM (SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
             lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt) AS next_start_dt,
             count(*) OVER (PARTITION BY prd_key) AS versions
      FROM crm_prd_info)
WHERE versions > 1
"""

_CHECKS = {
    "null_customer_ids": NULL_CUSTOMER_IDS_SQL,
    "duplicate_customer_ids": DUPLICATE_CUSTOMER_IDS_SQL,
    "duplicate_product_ids": DUPLICATE_PRODUCT_IDS_SQL,
    "surplus_customer_rows": SURPLUS_CUSTOMER_ROWS_SQL,
    "untrimmed_text_rows": UNTRIMMED_TEXT_ROWS_SQL,
    "invalid_product_costs": INVALID_PRODUCT_COSTS_SQL,
    "invalid_order_dates": INVALID_ORDER_DATES_SQL,
    "date_order_violations": DATE_ORDER_VIOLATIONS_SQL,
    "price_repair_audit": PRICE_REPAIR_AUDIT_SQL,
    "sales_consistency": SALES_CONSISTENCY_SQL,
    "birthdates_out_of_range": BIRTHDATES_OUT_OF_RANGE_SQL,
    "orphan_sales_products": ORPHAN_SALES_PRODUCTS_SQL,
    "orphan_sales_customers": ORPHAN_SALES_CUSTOMERS_SQL,
    "customer_join_fanout": CUSTOMER_JOIN_FANOUT_SQL,
}

QUALITY_AUDIT_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({sql.strip().rstrip(';')}))::BIGINT"
    f" AS violations"
    for name, sql in _CHECKS.items())

_WIDTHS = {
    "crm_customer_info": {"cst_key": 100, "cst_firstname": 50, "cst_lastname": 50,
                          "cst_marital_status": 5, "cst_gndr": 5},
    "crm_prd_info": {"prd_key": 50, "prd_nm": 50, "prd_line": 50},
    "crm_sales_details": {"sls_ord_num": 50, "sls_prd_key": 50},
    "erp_cust_az12": {"cid": 50, "gen": 30},
    "erp_loc_a101": {"cid": 50, "cntry": 50},
    "erp_px_cat_g1v2": {"id": 10, "cat": 50, "subcat": 50, "maintenance": 10},
}

CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{k}' AS column_name, 'primary key' AS rule,"
     f" NULL::INTEGER AS max_length,"
     f" (SELECT coalesce(sum(n), 0) FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k}"
     f" HAVING {k} IS NULL OR count(*) > 1))::BIGINT AS violations"
     for t, k in [("crm_customer_info", "cst_id"), ("crm_prd_info", "prd_id"),
                  ("crm_sales_details", "sls_ord_num"), ("erp_cust_az12", "cid")]]
    + ["SELECT 'crm_sales_details', 'sls_cust_id', 'foreign key', NULL::INTEGER,"
       " (SELECT count(*) FROM crm_sales_details WHERE sls_cust_id IS NOT NULL AND sls_cust_id"
       " NOT IN (SELECT cst_id FROM crm_customer_info WHERE cst_id IS NOT NULL))::BIGINT"]
    + [f"SELECT '{t}', '{c}', 'width', {n}::INTEGER,"
       f" (SELECT count(*) FROM {t} WHERE length({c}) > {n})::BIGINT"
       for t, cols in _WIDTHS.items() for c, n in cols.items()])

TABLE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {len(s.fields)}::INTEGER AS column_count,"
    f" (SELECT count(*) FROM {t})::BIGINT AS row_count"
    for t, s in RAW_TABLES.items())


def _null_profile(tables: dict[str, StructType]) -> str:
    parts = []
    for t, schema in tables.items():
        for i, f in enumerate(schema.fields, start=1):
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i}::INTEGER AS position,"
                f" '{f.dataType.simpleString()}' AS data_type,"
                f" (SELECT count(*) - count({f.name}) FROM {t})::BIGINT AS null_count,"
                f" (SELECT count(*) FROM {t})::BIGINT AS row_count")
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _null_profile(RAW_TABLES)

# -- delivered feed -------------------------------------------------------------------

_FEED_PARSED = """
firsts AS (
  SELECT l.* FROM sales_feed_lines l
  JOIN (SELECT file_name, min(received_at) AS received_at FROM sales_feed_lines GROUP BY 1) f
    USING (file_name, received_at)),
texts AS (
  SELECT file_name, received_at, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt
  FROM firsts WHERE line_no <> 1),
fields AS (
  SELECT *, string_split(txt, ',') AS parts FROM texts),
vals AS (
  SELECT file_name, received_at, line_no, line, txt, len(parts) AS nf,
         list_transform(parts, lambda p: nullif(
           CASE WHEN length(p) >= 2 AND starts_with(p, '"') AND suffix(p, '"')
                THEN substring(p, 2, length(p) - 2) ELSE p END, '')) AS v
  FROM fields),
checked AS (
  SELECT *,
         txt <> '' AND nf = 9 AND v[1] IS NOT NULL AND v[2] IS NOT NULL
         AND (v[3] IS NULL OR (regexp_full_match(v[3], '[+-]?[0-9]+') AND try_cast(v[3] AS BIGINT) IS NOT NULL))
         AND (v[4] IS NULL OR (regexp_full_match(v[4], '[+-]?[0-9]+') AND try_cast(v[4] AS INTEGER) IS NOT NULL))
         AND (v[5] IS NULL OR (regexp_full_match(v[5], '[+-]?[0-9]+') AND try_cast(v[5] AS INTEGER) IS NOT NULL))
         AND (v[6] IS NULL OR (regexp_full_match(v[6], '[+-]?[0-9]+') AND try_cast(v[6] AS INTEGER) IS NOT NULL))
         AND (v[7] IS NULL OR (regexp_full_match(v[7], '[+-]?[0-9]+') AND try_cast(v[7] AS INTEGER) IS NOT NULL))
         AND (v[8] IS NULL OR (regexp_full_match(v[8], '[+-]?[0-9]+') AND try_cast(v[8] AS INTEGER) IS NOT NULL))
         AND (v[9] IS NULL OR (regexp_full_match(v[9], '[+-]?[0-9]+') AND try_cast(v[9] AS INTEGER) IS NOT NULL))
           AS valid
  FROM vals),
feed_rows AS (
  SELECT v[1] AS sls_ord_num, v[2] AS sls_prd_key, v[3]::BIGINT AS sls_cust_id,
         v[4]::INTEGER AS sls_order_dt, v[5]::INTEGER AS sls_ship_dt, v[6]::INTEGER AS sls_due_dt,
         v[7]::INTEGER AS sls_sales, v[8]::INTEGER AS sls_quantity, v[9]::INTEGER AS sls_price,
         file_name, received_at, line_no
  FROM checked WHERE valid),
feed_clean AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         {order_dt} AS sls_order_dt, {ship_dt} AS sls_ship_dt, sls_sales AS old_sls_sales,
         {due_dt} AS sls_due_dt,
         coalesce((sls_quantity::BIGINT * abs(sls_price::BIGINT))::INTEGER, sls_sales) AS sls_sales_new,
         sls_quantity, sls_price AS sls_price_old,
         (CASE WHEN sls_price > 0 THEN sls_price
               WHEN sls_quantity <> 0 THEN sls_sales // sls_quantity END)::INTEGER AS sls_price_new,
         file_name, received_at, line_no
  FROM feed_rows),
feed_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sls_ord_num, sls_prd_key
                   ORDER BY received_at DESC, line_no DESC, file_name DESC) AS rn FROM feed_clean)
  WHERE rn = 1)
""".replace("{order_dt}", _int_date("sls_order_dt")).replace(
    "{ship_dt}", _int_date("sls_ship_dt")).replace("{due_dt}", _int_date("sls_due_dt"))


def _feed(body: str) -> str:
    return f"WITH {_LAYERS.strip()},\n{_FEED_PARSED.strip()}\n{body.strip()}\n"


LOAD_SALES_FEED_SQL = _feed("SELECT * FROM feed_rows")

FEED_QUARANTINE_SQL = _feed("""
SELECT file_name, received_at, line_no, line, reason FROM (
  SELECT *, CASE
       WHEN txt = '' THEN 'blank line'
       WHEN nf <> 9 THEN 'wrong number of fields'
       WHEN v[1] IS NULL THEN 'missing sls_ord_num'
       WHEN v[2] IS NULL THEN 'missing sls_prd_key'
       WHEN v[3] IS NOT NULL AND NOT regexp_full_match(v[3], '[+-]?[0-9]+') THEN 'sls_cust_id is not an integer'
       WHEN v[3] IS NOT NULL AND try_cast(v[3] AS BIGINT) IS NULL THEN 'sls_cust_id is out of range'
       WHEN v[4] IS NOT NULL AND NOT regexp_full_match(v[4], '[+-]?[0-9]+') THEN 'sls_order_dt is not an integer'
       WHEN v[4] IS NOT NULL AND try_cast(v[4] AS INTEGER) IS NULL THEN 'sls_order_dt is out of range'
       WHEN v[5] IS NOT NULL AND NOT regexp_full_match(v[5], '[+-]?[0-9]+') THEN 'sls_ship_dt is not an integer'
       WHEN v[5] IS NOT NULL AND try_cast(v[5] AS INTEGER) IS NULL THEN 'sls_ship_dt is out of range'
       WHEN v[6] IS NOT NULL AND NOT regexp_full_match(v[6], '[+-]?[0-9]+') THEN 'sls_due_dt is not an integer'
       WHEN v[6] IS NOT NULL AND try_cast(v[6] AS INTEGER) IS NULL THEN 'sls_due_dt is out of range'
       WHEN v[7] IS NOT NULL AND NOT regexp_full_match(v[7], '[+-]?[0-9]+') THEN 'sls_sales is not an integer'
       WHEN v[7] IS NOT NULL AND try_cast(v[7] AS INTEGER) IS NULL THEN 'sls_sales is out of range'
       WHEN v[8] IS NOT NULL AND NOT regexp_full_match(v[8], '[+-]?[0-9]+') THEN 'sls_quantity is not an integer'
       WHEN v[8] IS NOT NULL AND try_cast(v[8] AS INTEGER) IS NULL THEN 'sls_quantity is out of range'
       WHEN v[9] IS NOT NULL AND NOT regexp_full_match(v[9], '[+-]?[0-9]+') THEN 'sls_price is not an integer'
       WHEN v[9] IS NOT NULL AND try_cast(v[9] AS INTEGER) IS NULL THEN 'sls_price is out of range'
       END AS reason
  FROM vals)
WHERE reason IS NOT NULL
""")

MERGE_SALES_FEED_SQL = _feed(f"""
SELECT {_SALES_COLS} FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM feed_latest f
                  WHERE f.sls_ord_num = s.sls_ord_num AND f.sls_prd_key = s.sls_prd_key)
UNION ALL
SELECT {_SALES_COLS} FROM feed_latest
""")

STREAM_SALES_FEED_SQL = MERGE_SALES_FEED_SQL

DAILY_WAREHOUSE_UPDATE_SQL = _feed("""
, merged AS (
  SELECT s.sls_prd_key, s.sls_cust_id, s.sls_sales_new FROM silver_sales s
  WHERE NOT EXISTS (SELECT 1 FROM feed_latest f
                    WHERE f.sls_ord_num = s.sls_ord_num AND f.sls_prd_key = s.sls_prd_key)
  UNION ALL SELECT sls_prd_key, sls_cust_id, sls_sales_new FROM feed_latest),
merged_fact AS (
  SELECT m.sls_sales_new AS sales, p.product_key, p.product_name, p.epx_category, p.epx_sub_subcategory,
         c.customer_id, coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS cust_name,
         date_diff('month', c.birthday, DATE '2025-01-01')
           - CASE WHEN day(c.birthday) > 1 THEN 1 ELSE 0 END AS age_months
  FROM merged m
  LEFT JOIN product_dim p ON m.sls_prd_key = p.product_key
  LEFT JOIN customer_dim c ON m.sls_cust_id = c.customer_id)
SELECT 'silver' AS layer, 'silver_sales' AS table_name, count(*)::BIGINT AS row_count,
       sum(sls_sales_new)::BIGINT AS total_sales FROM merged
UNION ALL SELECT 'gold', 'fact_sales', count(*), sum(sales)::BIGINT FROM merged_fact
UNION ALL SELECT 'gold', 'customer_report', count(*), sum(s)::BIGINT
  FROM (SELECT sum(sales) AS s FROM merged_fact GROUP BY customer_id, cust_name, age_months // 12)
UNION ALL SELECT 'gold', 'product_report', count(*), sum(s)::BIGINT
  FROM (SELECT sum(sales) AS s FROM merged_fact
        GROUP BY product_key, product_name, epx_category, epx_sub_subcategory)
""").replace("WHERE rn = 1)\n, merged", "WHERE rn = 1),\nmerged")

STREAM_DAILY_REVENUE_SQL = _feed("""
SELECT sls_order_dt AS order_date, sum(sls_sales_new)::BIGINT AS total_sales,
       sum(sls_quantity)::BIGINT AS total_quantity, count(*)::BIGINT AS order_lines
FROM feed_latest WHERE sls_order_dt IS NOT NULL GROUP BY 1
""")

STREAM_LATE_LINES_SQL = _feed("""
SELECT f.file_name, coalesce(l.late_lines, 0)::BIGINT AS late_lines, l.oldest_order_date
FROM (SELECT DISTINCT file_name FROM sales_feed_lines) f
LEFT JOIN (SELECT file_name, count(*) AS late_lines, min(sls_order_dt) AS oldest_order_date
           FROM feed_clean
           WHERE sls_order_dt < (timezone('UTC', received_at))::DATE - 7
           GROUP BY 1) l USING (file_name)
""")

STREAM_FEED_FILE_AUDIT_SQL = """
WITH d AS (
  SELECT file_name, received_at, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt
  FROM sales_feed_lines WHERE line_no <> 1),
v AS (
  SELECT *, string_split(txt, ',') AS parts FROM d),
w AS (
  SELECT *, list_transform(parts, lambda p: nullif(
           CASE WHEN length(p) >= 2 AND starts_with(p, '"') AND suffix(p, '"')
                THEN substring(p, 2, length(p) - 2) ELSE p END, '')) AS f
  FROM v),
c AS (
  SELECT *,
         txt <> '' AND len(parts) = 9 AND f[1] IS NOT NULL AND f[2] IS NOT NULL
         AND (f[3] IS NULL OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL))
         AND (f[4] IS NULL OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS INTEGER) IS NOT NULL))
         AND (f[5] IS NULL OR (regexp_full_match(f[5], '[+-]?[0-9]+') AND try_cast(f[5] AS INTEGER) IS NOT NULL))
         AND (f[6] IS NULL OR (regexp_full_match(f[6], '[+-]?[0-9]+') AND try_cast(f[6] AS INTEGER) IS NOT NULL))
         AND (f[7] IS NULL OR (regexp_full_match(f[7], '[+-]?[0-9]+') AND try_cast(f[7] AS INTEGER) IS NOT NULL))
         AND (f[8] IS NULL OR (regexp_full_match(f[8], '[+-]?[0-9]+') AND try_cast(f[8] AS INTEGER) IS NOT NULL))
         AND (f[9] IS NULL OR (regexp_full_match(f[9], '[+-]?[0-9]+') AND try_cast(f[9] AS INTEGER) IS NOT NULL))
           AS valid,
         row_number() OVER (PARTITION BY file_name, received_at, txt ORDER BY line_no) AS occurrence
  FROM w),
deliveries AS (SELECT DISTINCT file_name, received_at FROM sales_feed_lines)
SELECT d.file_name, d.received_at,
       coalesce(s.data_lines, 0)::BIGINT AS data_lines,
       coalesce(s.invalid_lines, 0)::BIGINT AS invalid_lines,
       coalesce(s.repeated_lines, 0)::BIGINT AS repeated_lines,
       d.received_at > min(d.received_at) OVER (PARTITION BY d.file_name) AS redelivery
FROM deliveries d
LEFT JOIN (SELECT file_name, received_at, count(*) AS data_lines,
                  count(*) FILTER (WHERE NOT valid) AS invalid_lines,
                  count(*) FILTER (WHERE valid AND occurrence > 1) AS repeated_lines
           FROM c GROUP BY 1, 2) s USING (file_name, received_at)
"""

# -- insights -------------------------------------------------------------------------

REPEATED_ORDER_NUMBERS_SQL = """
SELECT sls_ord_num, count(*)::BIGINT AS row_count FROM crm_sales_details
GROUP BY 1 HAVING count(*) > 1 OR sls_ord_num IS NULL
"""

CURRENT_CATEGORY_PAIRS_SQL = _q("""
SELECT DISTINCT epx_category, epx_sub_subcategory FROM product_dim ORDER BY epx_category NULLS LAST
""")

PRODUCT_MARGINS_SQL = _q("""
SELECT year(sls_order_dt)::INTEGER AS order_year, sls_prd_key AS product_key, sum(sls_sales_new)::BIGINT AS total_sales,
       sum(CASE WHEN cost IS NOT NULL AND sls_quantity IS NOT NULL THEN sls_sales_new END)::BIGINT AS costed_sales,
       sum(CASE WHEN sls_sales_new IS NOT NULL THEN sls_quantity::BIGINT * cost END)::BIGINT AS total_cost,
       costed_sales - total_cost AS gross_margin
FROM (SELECT s.*, (SELECT arg_max(prd_cost_coalesce, (prd_start_dt, prd_id)) FROM silver_products p
                   WHERE p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt) AS cost
      FROM silver_sales s WHERE sls_order_dt IS NOT NULL)
GROUP BY 1, 2
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details),
n AS (SELECT p, count(*) AS orders FROM b GROUP BY 1)
SELECT x.p AS product_a, y.p AS product_b, count(*)::BIGINT AS orders_together,
       any_value(nx.orders)::BIGINT AS orders_a, any_value(ny.orders)::BIGINT AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM b) / any_value(nx.orders) / any_value(ny.orders) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p
GROUP BY 1, 2
"""

RFM_SEGMENTS_SQL = _q("""
SELECT customer_id, max(order_date) AS last_order, (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days,
       count(DISTINCT order_number)::BIGINT AS frequency, sum(sales)::BIGINT AS monetary,
       CASE WHEN max(order_date) >= DATE '2024-01-01' THEN 'Active' ELSE 'Lapsed' END AS recency_band,
       CASE WHEN count(DISTINCT order_number) >= 2 THEN 'Repeat' ELSE 'Single' END AS frequency_band,
       CASE WHEN sum(sales) >= 5000 THEN 'High' ELSE 'Low' END AS monetary_band
FROM fact WHERE customer_id IS NOT NULL GROUP BY 1
""")

DELIVERY_CORRECTIONS_SQL = _feed("""
SELECT s.sls_ord_num, s.sls_prd_key, count(*)::BIGINT AS old_lines, sum(s.sls_quantity)::BIGINT AS old_quantity,
       sum(s.sls_sales_new)::BIGINT AS old_sales, any_value(f.sls_quantity) AS new_quantity,
       any_value(f.sls_sales_new) AS new_sales,
       (any_value(f.sls_sales_new)::BIGINT - sum(s.sls_sales_new))::BIGINT AS sales_change,
       any_value(f.received_at) AS received_at
FROM silver_sales s JOIN feed_latest f USING (sls_ord_num, sls_prd_key) GROUP BY 1, 2
""")

LATE_LINE_TREND_SQL = _feed("""
SELECT date_trunc('week', timezone('UTC', received_at))::DATE AS arrival_week, count(*)::BIGINT AS delivered_lines,
       count(*) FILTER (WHERE sls_order_dt < timezone('UTC', received_at)::DATE - 7)::BIGINT AS late_lines,
       late_lines / count(*) AS late_share
FROM feed_clean GROUP BY 1
""")

SALES_SUBTOTALS_SQL = _q("""
SELECT year(order_date)::INTEGER AS order_year, country, epx_category, grouping(year(order_date)) = 1 AS all_years,
       grouping(country) = 1 AS all_countries, grouping(epx_category) = 1 AS all_categories,
       sum(sales)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_id) AS total_customers
FROM fact WHERE order_date IS NOT NULL GROUP BY CUBE (year(order_date), country, epx_category)
""")

OVERLAPPING_VERSIONS_SQL = """
SELECT a.prd_key, a.prd_id AS first_prd_id, b.prd_id AS second_prd_id, b.prd_start_dt AS overlap_start,
       least(a.prd_end_dt, b.prd_end_dt) AS overlap_end
FROM crm_prd_info a JOIN crm_prd_info b ON a.prd_key = b.prd_key
 AND (a.prd_start_dt, a.prd_id) < (b.prd_start_dt, b.prd_id)
WHERE coalesce(a.prd_end_dt >= b.prd_start_dt, true) AND coalesce(b.prd_end_dt >= b.prd_start_dt, true)
"""

TIME_TO_NEXT_ORDER_SQL = _q("""
, days AS (SELECT DISTINCT customer_id, order_date FROM fact
           WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-01-01'),
waits AS (SELECT lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date,
                 coalesce(next_date, (SELECT max(order_date) FROM days)) - order_date AS days FROM days),
ended AS (SELECT days, count(*) AS ordered_again FROM waits WHERE next_date IS NOT NULL GROUP BY days),
table_rows AS (SELECT days, ordered_again, (SELECT count(*) FROM waits w WHERE w.days >= e.days) AS waiting FROM ended e)
SELECT t.days::INTEGER AS days, t.waiting, t.ordered_again,
       (SELECT product(1 - s.ordered_again / s.waiting) FROM table_rows s WHERE s.days <= t.days) AS still_waiting_share
FROM table_rows t
""")

CUSTOMER_HISTORY_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY cst_key DESC NULLS LAST,
             cst_lastname DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
             cst_gndr DESC NULLS LAST) AS rn
    FROM crm_customer_info WHERE cst_id IS NOT NULL),
versions AS (
    SELECT cst_id AS customer_id, cst_create_date AS valid_from,
           {'k': cst_key, 'f': trim(cst_firstname, ' '), 'l': trim(cst_lastname, ' '),
            'm': CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Separated'
                 ELSE 'Unknown' END,
            'g': CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END} AS a
    FROM ranked WHERE rn = 1),
kept AS (
    SELECT * FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR a IS DISTINCT FROM lag(a) OVER w)
SELECT customer_id, a.k AS customer_key, a.f AS first_name, a.l AS last_name, a.m AS marital_status, a.g AS gender,
       valid_from, lead(valid_from) OVER w - 1 AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""

USER_SESSIONS_SQL = """
WITH known AS (SELECT DISTINCT user_id, ts, event_id FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, coalesce(ts >= lag(ts) OVER w + INTERVAL 30 MINUTE, true)::INTEGER AS begins
           FROM known WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, visit
"""

EVENT_FUNNEL_SQL = """
WITH reached AS (
    SELECT user_id, 1 AS step FROM events WHERE event_type = 'view' AND ts IS NOT NULL
    UNION ALL
    SELECT a.user_id, 2 FROM events a JOIN events b ON a.user_id = b.user_id AND a.event_type = 'view'
     AND b.event_type = 'click' AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 24 HOUR
    UNION ALL
    SELECT a.user_id, 3 FROM events a JOIN events b ON a.user_id = b.user_id AND a.event_type = 'view'
     AND b.event_type = 'click' AND b.ts > a.ts
    JOIN events c ON c.user_id = a.user_id AND c.event_type = 'purchase' AND c.ts > b.ts
     AND c.ts <= a.ts + INTERVAL 24 HOUR),
counts AS (SELECT s.step, s.event_type, count(DISTINCT r.user_id) AS users
           FROM (VALUES (1, 'view'), (2, 'click'), (3, 'purchase')) s(step, event_type)
           LEFT JOIN reached r USING (step) GROUP BY ALL)
SELECT step, event_type, users, users / nullif((SELECT users FROM counts WHERE step = 1), 0) AS share FROM counts
"""
