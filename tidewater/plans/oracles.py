"""Brute-force SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement reads the capture logs and configuration tables registered as
views under their file names (``src_sales``, ``source_columns``, ...) and
computes by brute force -- a window per source row, explicit MERGE logic --
what the named job returns.  Tests compare the Spark jobs with them.
"""

from __future__ import annotations

FLOOR = "TIMESTAMP '1900-01-01 00:00:00'"

SALES_COLS = "saleid, customerid, productid, regionid, saleamount, saledate, last_updated_date"
CUSTOMER_COLS = "customerid, customername, last_updated_date"
PRODUCT_COLS = "productid, productname, last_updated_date"
REGION_COLS = "regionid, regionname, last_updated_date"


def source_as_of(table: str, cols: str, day: str) -> str:
    """S(T, d): per source row the latest version seen by ``day``, unless it is a delete."""
    return f"""(SELECT {cols} FROM (
        SELECT *, row_number() OVER (PARTITION BY src_row ORDER BY change_seq DESC) AS rn
        FROM src_{table} WHERE extract_day <= DATE '{day}')
      WHERE rn = 1 AND NOT is_deleted)"""


def landed(query: str, cols: str) -> str:
    """The landed form: the change stamp cut to the millisecond."""
    out = ", ".join(
        "date_trunc('millisecond', last_updated_date) AS last_updated_date" if c.strip() == "last_updated_date" else c.strip()
        for c in cols.split(",")
    )
    return f"(SELECT {out} FROM {query})"


def merge(target: str, delta: str, key: str, cols: str) -> str:
    """Keyed upsert: matched target rows take the delta row; unmatched and NULL-key delta rows are added."""
    tcols = ", ".join(f"t.{c.strip()}" for c in cols.split(","))
    dcols = ", ".join(f"d.{c.strip()}" for c in cols.split(","))
    return f"""(SELECT {dcols} FROM {target} t JOIN {delta} d ON t.{key} = d.{key}
      UNION ALL SELECT {tcols} FROM {target} t
        WHERE t.{key} IS NULL OR NOT EXISTS (SELECT 1 FROM {delta} d WHERE d.{key} = t.{key})
      UNION ALL SELECT {dcols} FROM {delta} d
        WHERE d.{key} IS NULL OR NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{key} = d.{key}))"""


def _target_mode_run(table: str, cols: str, key: str, d0: str, d1: str) -> str:
    """Landing after a full load on ``d0`` and one target-mode run on ``d1`` (no duplicate keys assumed failing)."""
    l0 = landed(source_as_of(table, cols, d0), cols)
    delta = landed(
        f"(SELECT * FROM {source_as_of(table, cols, d1)} WHERE last_updated_date > "
        f"(SELECT coalesce(max(last_updated_date), {FLOOR}) FROM l0))",
        cols,
    )
    return f"""WITH l0 AS {l0}, delta AS {delta},
      dup AS (SELECT count(*) AS n FROM (SELECT {key} FROM delta WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))
    SELECT * FROM {merge('l0', 'delta', key, cols)} WHERE (SELECT n FROM dup) = 0
    UNION ALL SELECT * FROM l0 WHERE (SELECT n FROM dup) > 0"""


READ_SOURCE_AS_OF_SQL = f"SELECT * FROM {source_as_of('sales', SALES_COLS, '2025-08-15')}"

INCREMENTAL_SCAN_SQL = (
    f"SELECT * FROM {source_as_of('sales', SALES_COLS, '2025-08-15')} "
    "WHERE last_updated_date > TIMESTAMP '2025-08-14 02:00:00'"
)

CONFORM_SALES_TYPES_SQL = f"SELECT * FROM {landed(source_as_of('sales', SALES_COLS, '2025-08-15'), SALES_COLS)}"

TRUNCATE_TIMESTAMPS_MS_SQL = """
SELECT DISTINCT change_seq, last_updated_date, date_trunc('millisecond', last_updated_date) AS last_updated_ms
FROM src_sales"""

FORMAT_TIMESTAMPS_TEXT_SQL = """
SELECT DISTINCT change_seq,
       strftime(date_trunc('millisecond', last_updated_date), '%Y-%m-%d %H:%M:%S.%g') AS mark_text,
       strftime(date_trunc('second', last_updated_date), '%Y-%m-%d %H:%M:%S') AS second_text
FROM src_sales"""

PARSE_WATERMARK_TEXT_SQL = """
SELECT DISTINCT change_seq,
       date_trunc('millisecond', last_updated_date) AS parsed_ms,
       date_trunc('second', last_updated_date) AS parsed_s
FROM src_sales"""

MAP_SOURCE_TYPES_SQL = """
SELECT table_name, column_name,
  CASE
    WHEN lower(data_type) IN ('int', 'bigint', 'smallint', 'tinyint') THEN 'bigint'
    WHEN lower(data_type) IN ('decimal', 'numeric')
      THEN 'decimal(' || coalesce(numeric_precision, 0) || ',' || coalesce(numeric_scale, 0) || ')'
    WHEN lower(data_type) IN ('float', 'real') THEN 'double'
    WHEN lower(data_type) = 'bit' THEN 'boolean'
    WHEN lower(data_type) = 'date' THEN 'date'
    WHEN lower(data_type) IN ('datetime', 'smalldatetime', 'datetime2') THEN 'timestamp_ntz'
    WHEN lower(data_type) = 'datetimeoffset' THEN 'timestamp'
    WHEN lower(data_type) = 'time' THEN 'string'
    WHEN lower(data_type) IN ('varchar', 'nvarchar', 'char', 'nchar')
         AND coalesce(character_maximum_length, 0) BETWEEN 1 AND 65535
      THEN 'varchar(' || character_maximum_length || ')'
    WHEN lower(data_type) IN ('varbinary', 'binary') THEN 'binary'
    ELSE 'string'
  END AS spark_type
FROM source_columns"""

DESCRIBE_SOURCE_COLUMNS_SQL = """
SELECT table_name, column_name, ordinal_position, data_type, character_maximum_length,
       numeric_precision, numeric_scale
FROM source_columns WHERE added_on <= DATE '2025-08-14'
ORDER BY table_name, ordinal_position"""

CONTROL_WATERMARK_SQL = f"""
SELECT s.table_name, coalesce(c.last_updated_date, {FLOOR}) AS mark
FROM load_specs s LEFT JOIN batch_control c ON upper(s.table_name) = c.table_name"""

_LANDED_SALES_LAST_DAY = landed(source_as_of("sales", SALES_COLS, "2025-09-28"), SALES_COLS)

CHECK_UNIQUE_SQL = f"""
SELECT saleid, count(*) AS rows FROM {_LANDED_SALES_LAST_DAY}
WHERE saleid IS NOT NULL GROUP BY saleid HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = f"SELECT * FROM {_LANDED_SALES_LAST_DAY} WHERE customerid IS NULL"


def _h(c: str) -> str:
    return f"sha256(CAST({c} AS VARCHAR))"


STG_CUSTOMER_SQL = f"""
SELECT {_h('customerid')} AS customer_key, customerid AS customer_id, customername AS customer_name, last_updated_date
FROM {landed(source_as_of('customer', CUSTOMER_COLS, '2025-09-28'), CUSTOMER_COLS)}"""

STG_PRODUCT_SQL = f"""
SELECT {_h('productid')} AS product_key, productid AS product_id, productname AS product_name, last_updated_date
FROM {landed(source_as_of('product', PRODUCT_COLS, '2025-09-28'), PRODUCT_COLS)}"""

STG_REGION_SQL = f"""
SELECT {_h('regionid')} AS region_key, regionid AS region_id, regionname AS region_name, last_updated_date
FROM {landed(source_as_of('region', REGION_COLS, '2025-09-28'), REGION_COLS)}"""

STG_SALES_SQL = f"""
SELECT {_h('saleid')} || {_h('customerid')} || {_h('productid')} || {_h('regionid')} || {_h('saledate')} AS fact_sales_key,
       {_h('saleid')} AS sale_key, {_h('customerid')} AS customer_key, {_h('productid')} AS product_key,
       {_h('regionid')} AS region_key, {_h('saledate')} AS sale_date_key,
       saleid AS sale_id, customerid AS customer_id, productid AS product_id, regionid AS region_id,
       saleamount AS sale_amount, saledate AS sale_date, last_updated_date
FROM {_LANDED_SALES_LAST_DAY}"""

FULL_LOAD_REPLACE_SQL = f"""
SELECT s.table_name,
       CASE WHEN n.table_name IS NULL THEN 'skipped' ELSE 'loaded' END AS status,
       n.rows AS rows_loaded
FROM load_specs s LEFT JOIN (
  SELECT 'customer' AS table_name, count(*) AS rows FROM {source_as_of('customer', CUSTOMER_COLS, '2025-08-15')}
  UNION ALL SELECT 'product', count(*) FROM {source_as_of('product', PRODUCT_COLS, '2025-08-15')}
  UNION ALL SELECT 'region', count(*) FROM {source_as_of('region', REGION_COLS, '2025-08-15')}
  UNION ALL SELECT 'sales', count(*) FROM {source_as_of('sales', SALES_COLS, '2025-08-15')}
) n ON n.table_name = s.table_name"""

TARGET_WATERMARK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, coalesce(max(date_trunc('millisecond', last_updated_date)), {FLOOR}) AS mark "
    f"FROM {source_as_of(t, cols, '2025-08-15')}"
    for t, cols in [("customer", CUSTOMER_COLS), ("product", PRODUCT_COLS), ("region", REGION_COLS), ("sales", SALES_COLS)]
)

LANDED_SALES_TARGET_MODE_SQL = _target_mode_run("sales", SALES_COLS, "saleid", "2025-08-14", "2025-08-15")
LANDED_PRODUCT_TARGET_MODE_SQL = _target_mode_run("product", PRODUCT_COLS, "productid", "2025-08-14", "2025-08-15")

UPSERT_BY_KEY_SQL = f"""
WITH l0 AS {landed(source_as_of('sales', SALES_COLS, '2025-08-14'), SALES_COLS)},
delta AS {landed(f'''(SELECT {SALES_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY src_row ORDER BY change_seq DESC) AS rn
    FROM src_sales WHERE extract_day <= DATE '2025-08-15')
  WHERE rn = 1 AND NOT is_deleted AND extract_day = DATE '2025-08-15')''', SALES_COLS)},
dup AS (SELECT count(*) AS n FROM (SELECT saleid FROM delta WHERE saleid IS NOT NULL GROUP BY saleid HAVING count(*) > 1))
SELECT * FROM {merge('l0', 'delta', 'saleid', SALES_COLS)} WHERE (SELECT n FROM dup) = 0
UNION ALL SELECT * FROM l0 WHERE (SELECT n FROM dup) > 0"""

LANDED_SALES_CONTROL_MODE_SQL = f"""
WITH l0 AS {landed(source_as_of('sales', SALES_COLS, '2025-08-14'), SALES_COLS)},
delta AS {landed(f'''(SELECT * FROM {source_as_of('sales', SALES_COLS, '2025-08-15')}
    WHERE last_updated_date > (SELECT coalesce(max(last_updated_date), {FLOOR}) FROM batch_control WHERE table_name = 'SALES'))''', SALES_COLS)},
dup AS (SELECT count(*) AS n FROM (SELECT saleid FROM delta WHERE saleid IS NOT NULL GROUP BY saleid HAVING count(*) > 1))
SELECT * FROM {merge('l0', 'delta', 'saleid', SALES_COLS)} WHERE (SELECT n FROM dup) = 0
UNION ALL SELECT * FROM l0 WHERE (SELECT n FROM dup) > 0"""

def _stg(template: str, relation: str) -> str:
    return "(" + template.replace("{src}", relation) + ")"


STG_CUSTOMER_OF = f"""SELECT {_h('customerid')} AS customer_key, customerid AS customer_id,
    customername AS customer_name, last_updated_date FROM {{src}}"""
STG_PRODUCT_OF = f"""SELECT {_h('productid')} AS product_key, productid AS product_id,
    productname AS product_name, last_updated_date FROM {{src}}"""
STG_REGION_OF = f"""SELECT {_h('regionid')} AS region_key, regionid AS region_id,
    regionname AS region_name, last_updated_date FROM {{src}}"""
FACT_OF = f"""SELECT {_h('saleid')} || {_h('customerid')} || {_h('productid')} || {_h('regionid')} || {_h('saledate')}
    AS fact_sales_key, {_h('saleid')} AS sale_key, {_h('customerid')} AS customer_key,
    {_h('productid')} AS product_key, {_h('regionid')} AS region_key, {_h('saledate')} AS sale_date_key,
    saledate AS sale_date, saleamount AS sale_amount, last_updated_date FROM {{src}}"""
FACT_COLUMN_LIST = ("fact_sales_key, sale_key, customer_key, product_key, region_key, sale_date_key, "
                    "sale_date, sale_amount, last_updated_date")


def _guarded_merge(target: str, delta: str, key: str, cols: str) -> str:
    """MERGE unless the delta holds a non-NULL key twice, in which case the target stays."""
    dup = f"(SELECT count(*) FROM (SELECT {key} FROM {delta} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))"
    return f"""(SELECT * FROM {merge(target, delta, key, cols)} WHERE {dup} = 0
      UNION ALL SELECT * FROM {target} WHERE {dup} > 0)"""


def two_builds(table: str, cols: str, key: str, stg: str, mart_cols: str, mart_key: str, d0: str, d1: str) -> str:
    """A mart after its first build on the landing of ``d0`` and one incremental build after a target-mode run on ``d1``."""
    return f"""WITH l0 AS {landed(source_as_of(table, cols, d0), cols)},
    ld AS {landed(f"(SELECT * FROM {source_as_of(table, cols, d1)} WHERE last_updated_date > (SELECT coalesce(max(last_updated_date), {FLOOR}) FROM l0))", cols)},
    l1 AS {_guarded_merge('l0', 'ld', key, cols)},
    m0 AS (SELECT {mart_cols} FROM {_stg(stg, 'l0')}),
    md AS (SELECT {mart_cols} FROM {_stg(stg, 'l1')}
           WHERE last_updated_date > (SELECT coalesce(max(last_updated_date), {FLOOR}) FROM m0))
    SELECT * FROM {_guarded_merge('m0', 'md', mart_key, mart_cols)}"""


DIM_CUSTOMER_SQL = two_builds("customer", CUSTOMER_COLS, "customerid", STG_CUSTOMER_OF,
                              "customer_key, customer_id, customer_name, last_updated_date", "customer_key",
                              "2025-08-14", "2025-08-15")
DIM_PRODUCT_SQL = two_builds("product", PRODUCT_COLS, "productid", STG_PRODUCT_OF,
                             "product_key, product_id, product_name, last_updated_date", "product_key",
                             "2025-08-14", "2025-08-15")
DIM_REGION_SQL = two_builds("region", REGION_COLS, "regionid", STG_REGION_OF,
                            "region_key, region_id, region_name, last_updated_date", "region_key",
                            "2025-07-20", "2025-07-21")
FCT_SALES_SQL = two_builds("sales", SALES_COLS, "saleid", FACT_OF, FACT_COLUMN_LIST, "fact_sales_key",
                           "2025-08-14", "2025-08-15")
FCT_SALES_ONE_ROW_PER_SALE_SQL = two_builds("sales", SALES_COLS, "saleid", FACT_OF, FACT_COLUMN_LIST, "sale_key",
                                            "2025-08-14", "2025-08-15")
NULL_FACT_KEYS_SQL = f"""
SELECT sale_key IS NULL AS null_sale, customer_key IS NULL AS null_customer, product_key IS NULL AS null_product,
       region_key IS NULL AS null_region, sale_date_key IS NULL AS null_date,
       count(*) AS rows, CAST(sum(sale_amount) AS DECIMAL(22,2)) AS amount_total
FROM ({FCT_SALES_SQL}) WHERE fact_sales_key IS NULL
GROUP BY ALL"""

def _check_rows(model: str, relation: str, column: str, unique: bool) -> str:
    nn = f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {relation}"
    if not unique:
        return nn
    un = (f"SELECT '{model}' AS model, '{column}' AS column_name, 'unique' AS test, count(*) AS failures "
          f"FROM (SELECT {column} FROM {relation} "
          f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)")
    return un + " UNION ALL " + nn


def _last_day(table: str, cols: str) -> str:
    return landed(source_as_of(table, cols, "2025-09-28"), cols)


# a first build of a dimension holds exactly the staging rows, so its checks read the same rows
RUN_DATA_TESTS_SQL = " UNION ALL ".join(
    [_check_rows(m, f"(SELECT customerid AS customer_id FROM {_last_day('customer', CUSTOMER_COLS)})", "customer_id", True)
     for m in ("stg_customer", "dim_customer")]
    + [_check_rows(m, f"(SELECT productid AS product_id FROM {_last_day('product', PRODUCT_COLS)})", "product_id", True)
       for m in ("stg_product", "dim_product")]
    + [_check_rows(m, f"(SELECT regionid AS region_id FROM {_last_day('region', REGION_COLS)})", "region_id", True)
       for m in ("stg_region", "dim_region")]
    + [_check_rows("stg_sales", f"(SELECT saleid AS sale_id, customerid AS customer_id, productid AS product_id, "
                  f"saledate AS sale_date FROM {_LANDED_SALES_LAST_DAY})", c, False)
       for c in ("sale_id", "customer_id", "product_id", "sale_date")]
)

_ARRIVALS = f"""(SELECT DISTINCT change_seq, {SALES_COLS.replace('last_updated_date', "date_trunc('millisecond', last_updated_date) AS last_updated_date")}
  FROM src_sales WHERE NOT is_deleted)"""

# every non-deleted arrival applied in change_seq order: the latest per key, NULL keys once per arrival
STREAM_UPSERT_SALES_SQL = f"""
WITH a AS {_ARRIVALS}
SELECT {SALES_COLS} FROM a WHERE saleid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY saleid ORDER BY change_seq DESC) = 1
UNION ALL SELECT {SALES_COLS} FROM a WHERE saleid IS NULL"""

STREAM_FCT_SALES_SQL = f"""
WITH a AS {_ARRIVALS},
f AS (SELECT change_seq, * EXCLUDE (change_seq) FROM ({FACT_OF.replace('SELECT', 'SELECT change_seq,', 1).replace('{src}', 'a')}))
SELECT {FACT_COLUMN_LIST} FROM f WHERE fact_sales_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fact_sales_key ORDER BY change_seq DESC) = 1
UNION ALL SELECT {FACT_COLUMN_LIST} FROM f WHERE fact_sales_key IS NULL"""

_PERIODS = """
  days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2025-07-01', DATE '2025-09-28', INTERVAL 1 DAY) t(d)),
  seen AS (SELECT d, v.*, row_number() OVER (PARTITION BY d, src_row ORDER BY change_seq DESC) AS newest
           FROM days JOIN src_customer v ON v.extract_day <= d),
  held AS (SELECT *, row_number() OVER (PARTITION BY d, customerid ORDER BY change_seq DESC) AS best
           FROM seen WHERE newest = 1 AND NOT is_deleted AND customerid IS NOT NULL),
  runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY customerid, customername, segment ORDER BY d) AS INTEGER) AS island
           FROM held WHERE best = 1),
  periods AS (SELECT sha256(CAST(customerid AS VARCHAR)) AS customer_key, customerid AS customer_id, customername AS customer_name, segment,
                     min(d) AS valid_from, CASE WHEN max(d) < DATE '2025-09-28' THEN max(d) + 1 END AS valid_to,
                     max(d) = DATE '2025-09-28' AS is_current
              FROM runs GROUP BY customerid, customername, segment, island)"""

DIM_CUSTOMER_HISTORY_SQL = f"WITH {_PERIODS} SELECT * FROM periods"

SALES_WITH_CUSTOMER_THEN_SQL = f"""WITH {_PERIODS},
  known AS (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY customer_id) AS is_first FROM periods)
SELECT sha256(CAST(saleid AS VARCHAR)) AS sale_key, sha256(CAST(customerid AS VARCHAR)) AS customer_key,
       saledate AS sale_date, saleamount AS sale_amount, customer_name, segment, valid_from
FROM {source_as_of('sales', SALES_COLS, '2025-09-28')} s LEFT JOIN known
  ON customer_id = customerid AND (is_first OR valid_from <= saledate) AND (valid_to > saledate OR (valid_to IS NULL AND saledate IS NOT NULL))"""


def _sales_level(level: str, month: str, region: str) -> str:
    """One level of the monthly sales report; ``month`` and ``region`` are what it groups by, or typed NULLs."""
    return f"""SELECT '{level}' AS level, {month} AS sale_month, {region} AS region_key, count(*) AS sales,
      count(DISTINCT customerid) AS customers, sum(saleamount) AS amount FROM s GROUP BY {month}, {region}"""


_MONTH, _REGION = "CAST(date_trunc('month', saledate) AS DATE)", "sha256(CAST(regionid AS VARCHAR))"
MONTHLY_REGION_SALES_SQL = f"""
WITH s AS {source_as_of('sales', SALES_COLS, '2025-09-28')},
  names AS (SELECT {_REGION} AS k, min(regionname) AS region_name FROM {source_as_of('region', REGION_COLS, '2025-09-28')} GROUP BY 1),
  levels AS ({_sales_level('month_region', _MONTH, _REGION)} UNION ALL {_sales_level('month', _MONTH, 'CAST(NULL AS VARCHAR)')}
    UNION ALL {_sales_level('region', 'CAST(NULL AS DATE)', _REGION)} UNION ALL {_sales_level('total', 'CAST(NULL AS DATE)', 'CAST(NULL AS VARCHAR)')})
SELECT level, sale_month, region_key, region_name, sales, customers, amount FROM levels LEFT JOIN names ON k = region_key"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH s AS (SELECT *, min(saledate) OVER (PARTITION BY customerid) AS first_date
           FROM {source_as_of('sales', SALES_COLS, '2025-09-28')} WHERE customerid IS NOT NULL AND saledate IS NOT NULL),
  sizes AS (SELECT date_trunc('month', first_date) AS m, count(DISTINCT customerid) AS n FROM s GROUP BY 1)
SELECT CAST(m AS DATE) AS cohort_month, date_diff('month', m, date_trunc('month', saledate)) AS months_since, any_value(n) AS cohort_size,
       count(DISTINCT customerid) AS active_customers, sum(saleamount) AS amount
FROM s JOIN sizes ON m = date_trunc('month', first_date) GROUP BY 1, 2"""

ORACLE_SQL: dict[str, str] = {
    "stream_upsert_sales": STREAM_UPSERT_SALES_SQL,
    "stream_fct_sales": STREAM_FCT_SALES_SQL,
    "run_data_tests": RUN_DATA_TESTS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_region": DIM_REGION_SQL,
    "fct_sales": FCT_SALES_SQL,
    "fct_sales_one_row_per_sale": FCT_SALES_ONE_ROW_PER_SALE_SQL,
    "null_fact_keys": NULL_FACT_KEYS_SQL,
    "read_source_as_of": READ_SOURCE_AS_OF_SQL,
    "incremental_scan": INCREMENTAL_SCAN_SQL,
    "conform_sales_types": CONFORM_SALES_TYPES_SQL,
    "truncate_timestamps_ms": TRUNCATE_TIMESTAMPS_MS_SQL,
    "format_timestamps_text": FORMAT_TIMESTAMPS_TEXT_SQL,
    "parse_watermark_text": PARSE_WATERMARK_TEXT_SQL,
    "map_source_types": MAP_SOURCE_TYPES_SQL,
    "describe_source_columns": DESCRIBE_SOURCE_COLUMNS_SQL,
    "control_watermark": CONTROL_WATERMARK_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "stg_customer": STG_CUSTOMER_SQL,
    "stg_product": STG_PRODUCT_SQL,
    "stg_region": STG_REGION_SQL,
    "stg_sales": STG_SALES_SQL,
    "full_load_replace": FULL_LOAD_REPLACE_SQL,
    "target_watermark": TARGET_WATERMARK_SQL,
    "landed_sales_target_mode": LANDED_SALES_TARGET_MODE_SQL,
    "landed_product_target_mode": LANDED_PRODUCT_TARGET_MODE_SQL,
    "upsert_by_key": UPSERT_BY_KEY_SQL,
    "landed_sales_control_mode": LANDED_SALES_CONTROL_MODE_SQL,
}
