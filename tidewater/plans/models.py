"""Staging views and mart tables of the star schema.

Staging models are SQL views over the landing tables: renamed columns plus
hashed surrogate keys (SHA-256 of the natural id's text).  The fact reaches
its dimensions through the same hashes, so staging needs no lookup join.

Marts are materialized incrementally: the first build writes every staging
row; each later build takes the mart's own mark (its greatest change stamp),
selects staging rows stamped after it and merges them on the mart's unique
key.  A delta that holds a non-NULL key twice fails the build and leaves the
mart as it was.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.watermarks import incremental_filter
from tidewater.warehouse import Layout, Warehouse


def _h(column: str) -> str:
    """Surrogate key in SQL: SHA-256 hex of the value's text form."""
    return f"sha2(CAST({column} AS STRING), 256)"


STG_CUSTOMER_SQL = f"""
SELECT {_h('customerid')} AS customer_key,
       customerid AS customer_id,
       customername AS customer_name,
       last_updated_date
FROM {{source}}
"""

STG_PRODUCT_SQL = f"""
SELECT {_h('productid')} AS product_key,
       productid AS product_id,
       productname AS product_name,
       last_updated_date
FROM {{source}}
"""

STG_REGION_SQL = f"""
SELECT {_h('regionid')} AS region_key,
       regionid AS region_id,
       regionname AS region_name,
       last_updated_date
FROM {{source}}
"""

STG_SALES_SQL = f"""
SELECT concat({_h('saleid')}, {_h('customerid')}, {_h('productid')},
              {_h('regionid')}, {_h('saledate')}) AS fact_sales_key,
       {_h('saleid')} AS sale_key,
       {_h('customerid')} AS customer_key,
       {_h('productid')} AS product_key,
       {_h('regionid')} AS region_key,
       {_h('saledate')} AS sale_date_key,
       saleid AS sale_id,
       customerid AS customer_id,
       productid AS product_id,
       regionid AS region_id,
       saleamount AS sale_amount,
       saledate AS sale_date,
       last_updated_date
FROM {{source}}
"""


@dataclass(frozen=True)
class StagingModel:
    name: str
    landing_table: str
    sql: str


@dataclass(frozen=True)
class MartModel:
    name: str
    staging: str
    unique_key: str
    columns: tuple[str, ...]
    stamp: str = "last_updated_date"
    layout: Layout | None = None
    landed_layout: str = ""  # the layout's SQL over landed columns


# The sale date is part of the composite fact key, so a merge on that key only
# touches the months of its delta rows; a NULL date makes the key NULL.
def _month(column: str) -> str:
    return f"coalesce(substr(CAST({column} AS STRING), 1, 7), 'none')"


SALE_MONTH = Layout(_month("sale_date"), aligned_keys=("fact_sales_key",))


STAGING_MODELS = [
    StagingModel("stg_customer", "customer", STG_CUSTOMER_SQL),
    StagingModel("stg_product", "product", STG_PRODUCT_SQL),
    StagingModel("stg_region", "region", STG_REGION_SQL),
    StagingModel("stg_sales", "sales", STG_SALES_SQL),
]
STAGING = {m.name: m for m in STAGING_MODELS}

FACT_COLUMNS = (
    "fact_sales_key",
    "sale_key",
    "customer_key",
    "product_key",
    "region_key",
    "sale_date_key",
    "sale_date",
    "sale_amount",
    "last_updated_date",
)

MART_MODELS = [
    MartModel("dim_customer", "stg_customer", "customer_key",
              ("customer_key", "customer_id", "customer_name", "last_updated_date")),
    MartModel("dim_product", "stg_product", "product_key",
              ("product_key", "product_id", "product_name", "last_updated_date")),
    MartModel("dim_region", "stg_region", "region_key",
              ("region_key", "region_id", "region_name", "last_updated_date")),
    MartModel("fct_sales", "stg_sales", "fact_sales_key", FACT_COLUMNS, layout=SALE_MONTH, landed_layout=_month("saledate")),
]
MARTS = {m.name: m for m in MART_MODELS}


def apply_staging(spark: SparkSession, model: str, landed: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Apply a staging model to any DataFrame in the landed shape (a batch or a stream).

    ``keep`` names extra input columns to carry ahead of the model's columns.
    """
    sql = STAGING[model].sql.replace("{source}", "{src}")
    if keep:
        sql = sql.replace("SELECT", "SELECT " + ", ".join(f"`{k}`" for k in keep) + ",", 1)
    # the DataFrame's own session: inside a stream's foreachBatch it differs from the caller's
    return landed.sparkSession.sql(sql, src=landed)


def stg_customer(landed: DataFrame) -> DataFrame:
    return apply_staging(landed.sparkSession, "stg_customer", landed)


def stg_product(landed: DataFrame) -> DataFrame:
    return apply_staging(landed.sparkSession, "stg_product", landed)


def stg_region(landed: DataFrame) -> DataFrame:
    return apply_staging(landed.sparkSession, "stg_region", landed)


def stg_sales(landed: DataFrame) -> DataFrame:
    return apply_staging(landed.sparkSession, "stg_sales", landed)


def publish_staging(wh: Warehouse, model: str) -> DataFrame:
    """Publish ``staging.<model>`` as a view over ``raw.<table>``; it stores no rows."""
    m = STAGING[model]
    return wh.publish_view(m.name, m.sql.replace("{source}", wh.qualified(wh.raw, m.landing_table)))


def dealt_staging(wh: Warehouse, model: MartModel) -> DataFrame:
    """The rows of the mart's staging view, dealt out by its partitions before their long hashed keys are made."""
    landed = wh.read(wh.raw, STAGING[model.staging].landing_table)
    return apply_staging(wh.spark, model.staging, landed.withColumn("__dealt", F.expr(model.landed_layout)).hint("rebalance", "__dealt"))


@dataclass(eq=False)
class BuildResult:
    model: str
    status: str  # 'created', 'merged', 'no_change', 'failed'
    rows_merged: int
    counter: Callable[[], int]  # gives the mart's rows after the build

    @property
    def row_count(self) -> int:
        return self.counter()

    def __eq__(self, other: object) -> bool:
        key = lambda r: (r.model, r.status, r.rows_merged, r.row_count)
        return isinstance(other, BuildResult) and key(self) == key(other)


def mart_layout(wh: Warehouse, model: MartModel) -> Layout:
    """The model's own layout, or for a dimension the key ranges of the table that it comes from."""
    staging = STAGING.get(model.staging)
    if model.layout or staging is None or not wh.exists(wh.raw, staging.landing_table):
        return model.layout or Layout()
    landed = wh.state(wh.raw, staging.landing_table).layout
    natural = model.columns[1]
    if not landed.aligned_keys:
        return Layout()
    return Layout(landed.expression.replace(f"`{landed.aligned_keys[0]}`", f"`{natural}`"), (natural, model.unique_key))


def materialize_incremental(wh: Warehouse, model: MartModel, source: DataFrame | None = None, unique_key: str | None = None) -> BuildResult:
    """First build writes every row; later builds merge rows stamped after the mart's mark.

    The rows are those of ``source``, or else of the mart's staging view.
    """
    key = unique_key or model.unique_key
    landing = STAGING[model.staging].landing_table if source is None else None
    if not wh.exists(wh.mart, model.name):
        dealt = source is None and bool(model.landed_layout)
        if source is None:
            source = dealt_staging(wh, model) if dealt else wh.spark.table(f"{wh.staging}.{model.staging}")
        m = wh.replace(wh.mart, model.name, source.select(*model.columns), mark_column=model.stamp, layout=mart_layout(wh, model), spread=not dealt)
        return BuildResult(model.name, "created", int(m["rows"]), wh.row_counter(wh.mart, model.name))

    mark, status, merged = wh.mark(wh.mart, model.name, model.stamp), "no_change", 0
    if landing and wh.mark(wh.raw, landing, model.stamp) <= mark:
        return BuildResult(model.name, status, merged, wh.row_counter(wh.mart, model.name))
    landed = wh.changed_since(wh.raw, landing, model.stamp, mark) if landing else None
    if landing and still_repeated(wh, model, key, landed):
        status = "failed"
    else:
        changed = apply_staging(wh.spark, model.staging, landed) if landing else incremental_filter(source, model.stamp, mark)
        m = wh.merge(wh.mart, model.name, changed.select(*model.columns), key, model.stamp, wh.most_rows(wh.raw, landing) if landing else None)
        status = "failed" if m["repeated"] else "merged" if m["rows"] else "no_change"
        merged = m["rows"] if status == "merged" else 0
        if landing and status == "failed":
            keep_repeated(wh, model, key, landed)
    return BuildResult(model.name, status, merged, wh.row_counter(wh.mart, model.name))


#: Landed columns that make up each hashed key.
KEY_PARTS = {
    "customer_key": ("customerid",), "product_key": ("productid",), "region_key": ("regionid",), "sale_key": ("saleid",),
    "fact_sales_key": ("saleid", "customerid", "productid", "regionid", "saledate"),
}


def keep_repeated(wh: Warehouse, model: MartModel, key: str, landed: DataFrame) -> None:
    """Remember one key that changed rows repeat: as long as it stays so, later builds fail without comparing all keys."""
    parts = KEY_PARTS[key]
    repeated = landed.dropna(subset=list(parts)).groupBy(*parts).count().where("count > 1").select(*parts).first()
    wh.repeated_keys[(model.name, key)] = repeated.asDict()


def still_repeated(wh: Warehouse, model: MartModel, key: str, landed: DataFrame) -> bool:
    """Whether the changed rows still hold the key twice that made the last build fail."""
    found = wh.repeated_keys.pop((model.name, key), None)
    if found is None:
        return False
    same = landed
    for column, value in found.items():
        same = same.where(F.col(column) == F.lit(value))
    if same.count() < 2:
        return False
    wh.repeated_keys[(model.name, key)] = found
    return True


def rebuild_full(wh: Warehouse, model: MartModel, source: DataFrame) -> BuildResult:
    """Drop the mart and build it from scratch: one row per staging row."""
    if wh.exists(wh.mart, model.name):
        wh.drop(wh.mart, model.name)
    return materialize_incremental(wh, model, source)
