"""Batch jobs over the stored source tables: enriched orders and lines, the
wide order table and everything read from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.operators import dimensions, orders, reports, search
from retailflow.plans import logs as log_plans
from retailflow.session import run_folder, use_utc
from retailflow.sinks.tables import rebuilt_by_day, upserted
from retailflow.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 10)
DEFAULT_KEYWORD = "pro"

_ORDER_COLUMNS = (
    "id", "user_id", "province_id", "order_status", "final_total_amount", "benefit_reduce_amount",
    "original_total_amount", "feight_fee", "create_time", "operate_time", "expire_time",
)


def _t(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, name, columns)


def sku_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored SKUs with brand, category and product family names."""
    skus = _t(spark, base_dir, "sku_info", ["id", "spu_id", "tm_id", "category3_id", "price", "sku_name", "create_time"])
    spus = _t(spark, base_dir, "spu_info", ["id", "spu_name"])
    tms = dimensions.trademark_names(_t(spark, base_dir, "base_trademark", ["tm_id", "tm_name"]))
    cats = _t(spark, base_dir, "base_category3", ["id", "name"])
    return dimensions.denormalize_sku(skus, spus, tms, cats)


def sku_denormalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SKU dimension in its output column order."""
    return sku_dimension(spark, base_dir).select(
        "id", "spu_id", "tm_id", "category3_id", "price", "sku_name", "create_time", "tm_name", "category3_name",
        "spu_name",
    )


def user_profile(spark: SparkSession, base_dir: str, as_of=dimensions.DEFAULT_AS_OF) -> DataFrame:
    """Stored users with age band and gender label as of a date."""
    users = _t(spark, base_dir, "user_info", ["id", "user_level", "birthday", "gender"])
    return dimensions.user_profile(users, as_of)


def enriched_orders(spark: SparkSession, base_dir: str, as_of=dimensions.DEFAULT_AS_OF) -> DataFrame:
    """Stored orders with time parts, first-order flag, province and user."""
    o = _t(spark, base_dir, "order_info", list(_ORDER_COLUMNS))
    prov = _t(spark, base_dir, "base_province", ["id", "name", "area_code", "iso_code"])
    users = _t(spark, base_dir, "user_info", ["id", "birthday", "gender"])
    return orders.enrich_orders(o, prov, users, as_of)


def order_enrich_backfill(spark: SparkSession, base_dir: str, as_of=dimensions.DEFAULT_AS_OF) -> DataFrame:
    """Enriched orders in their output column order."""
    return enriched_orders(spark, base_dir, as_of).select(*schemas.ENRICHED_ORDER_COLUMNS)


def enriched_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored lines with a whole quantity, with SKU, SPU, brand and category."""
    lines = _t(spark, base_dir, "order_detail", ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time"])
    good, _ = orders.valid_quantity_lines(lines)
    return orders.enrich_lines(good, sku_dimension(spark, base_dir))


def quantity_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored lines quarantined because their quantity is not a whole number."""
    lines = _t(spark, base_dir, "order_detail", ["id", "order_id", "sku_id", "sku_num"])
    return orders.valid_quantity_lines(lines)[1]


def order_detail_enrich_backfill(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Enriched lines in their output column order; lines without a whole quantity are written to ``quarantine``."""
    rejects = orders.valid_quantity_lines(_t(spark, base_dir, "order_detail"))[1]
    rejects.write.mode("overwrite").parquet(quarantine or run_folder(spark, "order_detail_quarantine"))
    return enriched_lines(spark, base_dir).select(*schemas.ENRICHED_LINE_COLUMNS)


def order_wide_table(spark: SparkSession, base_dir: str, as_of=dimensions.DEFAULT_AS_OF) -> DataFrame:
    """The wide order-by-line table with the amount paid allocated to the cent."""
    return orders.order_wide(enriched_orders(spark, base_dir, as_of), enriched_lines(spark, base_dir))


def order_wide_day(spark: SparkSession, base_dir: str, date) -> DataFrame:
    """The wide table of one day; an order's lines share its day, so only they are allocated."""
    headers = enriched_orders(spark, base_dir).where(F.col("create_date") == F.lit(str(date)).cast("date"))
    return orders.order_wide(headers, enriched_lines(spark, base_dir))


def allocated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the wide table with the columns that revenue needs, read from orders and lines alone."""
    headers = _t(spark, base_dir, "order_info", ["id", "province_id", "create_time", "original_total_amount",
                                                 "final_total_amount"])
    lines = _t(spark, base_dir, "order_detail", ["id", "order_id", "sku_id", "order_price", "sku_num"])
    good, _ = orders.valid_quantity_lines(lines)
    return orders.allocate_payment(
        good.withColumnsRenamed({"id": "order_detail_id", "order_price": "sku_price"})
        .join(headers.withColumnRenamed("id", "order_id"), "order_id").withColumn("dt", F.to_date("create_time")))


def order_wide_daily_compaction(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the wide facts that a stream appended batch by batch into one current row per
    day and line, stored by day; only the days at hand are replaced."""
    path = out_path or run_folder(spark, "order_wide_compacted")
    columns = [*schemas.ORDER_WIDE_COLUMNS, "batch_id"]
    return rebuilt_by_day(orders.current_facts(_t(spark, base_dir, "order_wide_deltas", columns)), path)


def order_wide_backfill(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Rebuild the day-partitioned wide fact table and read it back; only the
    rebuilt days are replaced."""
    path = out_path or run_folder(spark, "order_wide")
    return rebuilt_by_day(order_wide_table(spark, base_dir), path)


def first_order_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with its first-order flag."""
    o = _t(spark, base_dir, "order_info", ["id", "user_id", "create_time"])
    return orders.flag_first_orders(o).select("id", "user_id", "if_first_order")


def user_status_backfill(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Every buyer with their first order, put into the status table in ``out_path``; other users' rows stay."""
    status = orders.buyer_status(_t(spark, base_dir, "order_info", ["id", "user_id", "create_time"]))
    return upserted(status, out_path or run_folder(spark, "user_status"), "user_id")


def unpaid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored orders still unpaid, all columns."""
    return orders.unpaid_orders(_t(spark, base_dir, "order_info"))


def payment_facts(spark: SparkSession, base_dir: str, do_date=DEFAULT_DAY) -> DataFrame:
    """Payments of one day."""
    o = _t(spark, base_dir, "order_info", ["id", "out_trade_no", "user_id", "final_total_amount", "order_status",
                                           "create_time", "operate_time"])
    return orders.payment_facts(o, do_date)


def order_status_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order status history rebuilt from stored orders."""
    return orders.order_status_log(_t(spark, base_dir, "order_info", ["id", "order_status", "create_time", "operate_time"]))


def unmatched_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders without lines and lines without an order."""
    return orders.unmatched_order_lines(
        _t(spark, base_dir, "order_info", ["id"]), _t(spark, base_dir, "order_detail", ["id", "order_id"])
    )


def tag_holidays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar of every holiday year, each day tagged with its holiday."""
    return dimensions.tag_holidays(_t(spark, base_dir, "holiday_year"))


def spu_from_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product families rebuilt from the SKUs."""
    return dimensions.spu_from_skus(_t(spark, base_dir, "sku_info", ["spu_id", "sku_name", "category3_id", "tm_id"]))


def revenue_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocated revenue per day."""
    return reports.revenue_total(allocated_lines(spark, base_dir))


def revenue_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocated revenue per day and hour."""
    return reports.revenue_hourly(allocated_lines(spark, base_dir))


def revenue_hour_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly revenue beside the same hour of the day before."""
    wide = allocated_lines(spark, base_dir)
    hourly = reports.revenue_hourly(wide)
    days = wide.select("dt").distinct()
    return reports.hour_compare(hourly, days, "order_amount", F.lit(0).cast(reports.AMOUNT))


def headline_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: active devices, new devices and revenue, one row per metric."""
    starts = log_plans.start_logs(spark, base_dir).select("dt", "mid")
    return reports.headline_totals(
        reports.dau_total(starts), reports.new_devices(starts), revenue_total(spark, base_dir)
    )


def brand_revenue_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocated revenue per brand in 5-second windows of order time."""
    return reports.brand_revenue_series(
        orders.enrich_lines(allocated_lines(spark, base_dir), sku_dimension(spark, base_dir)))


def top_brands(spark: SparkSession, base_dir: str, n: int = 10, start_time=None, end_time=None) -> DataFrame:
    """The ``n`` brands with the most allocated revenue in a time range."""
    return reports.top_brands(brand_revenue_series(spark, base_dir), n, start_time, end_time)


def bought_together(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The SKUs most often bought in the same order as each SKU."""
    return reports.bought_together(_t(spark, base_dir, "order_detail", ["order_id", "sku_id"]), n)


def province_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and allocated revenue per province."""
    provinces = _t(spark, base_dir, "base_province", ["id", "name", "area_code", "iso_code"])
    return reports.province_sales(orders.enrich_province(allocated_lines(spark, base_dir), provinces))


def sale_detail(spark: SparkSession, base_dir: str, date=DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD,
                start: int = 0, size: int = 20) -> DataFrame:
    """One page of a day's keyword-matching order lines with the match count."""
    return search.sale_detail(order_wide_day(spark, base_dir, date), date, keyword, start, size)


def buyer_breakdown(spark: SparkSession, base_dir: str, date=DEFAULT_DAY, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Matches of a day's keyword search by buyer gender and age band."""
    return search.buyer_breakdown(order_wide_day(spark, base_dir, date), date, keyword)


def search_documents(spark: SparkSession, base_dir: str, text: str = DEFAULT_KEYWORD, sku_id: int = 1,
                     descending: bool = True, start: int = 0, size: int = 20) -> DataFrame:
    """Search product families by name words and a SKU in their list."""
    spus = _t(spark, base_dir, "spu_info", ["id", "spu_name"])
    skus = _t(spark, base_dir, "sku_info", ["id", "spu_id"])
    return search.search_documents(spus, skus, text, sku_id, descending, start, size)


def get_documents(spark: SparkSession, base_dir: str, ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Bulk fetch of enriched order documents by id.

    ``ids`` defaults to the order ids the stored lines refer to, with their
    repeats and ids of missing orders.
    """
    if ids is None:
        ids = _t(spark, base_dir, "order_detail", ["order_id"]).select(F.col("order_id").alias("id"))
    elif not isinstance(ids, DataFrame):
        ids = spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    docs = enriched_orders(spark, base_dir).select(
        "id", "user_id", "order_status", "final_total_amount", "create_time", "create_date", "if_first_order",
        "province_name", "user_age_group", "user_gender",
    )
    return search.get_documents(docs, ids)


# --- DuckDB statements stating what the batch jobs return --------------------
# Each runs over views named after the stored tables.

FIRST_ORDER_FLAGS_SQL = """
select id, user_id,
       case when user_id is not null and row_number() over (
              partition by user_id order by create_time nulls last, id) = 1 then '1' else '0' end as if_first_order
from order_info
"""

USER_STATUS_SQL = """
select user_id, '1' as if_consumed, arg_min(id, (create_time is null, create_time, id)) as first_order_id
from order_info where user_id is not null group by user_id
"""

USER_PROFILE_SQL = """
select id, user_level, birthday, gender,
       case when birthday is null then null
            when floor(date_diff('day', birthday, date '2024-03-15') / 365) < 20 then 'under_20'
            when floor(date_diff('day', birthday, date '2024-03-15') / 365) <= 30 then '20_to_30'
            else 'over_30' end as age_group,
       case when gender = 'M' then 'male' else 'female' end as gender_name
from user_info
"""

UNPAID_ORDERS_SQL = "select * from order_info where order_status = '1001'"

PAYMENT_FACTS_SQL = """
select id as order_id, out_trade_no, user_id, final_total_amount as total_amount,
       coalesce(operate_time, create_time) as payment_time
from order_info
where order_status = '1002'
  and (cast(timezone('UTC', create_time) as date) = date '2024-03-10'
       or cast(timezone('UTC', operate_time) as date) = date '2024-03-10')
"""

ORDER_STATUS_LOG_SQL = """
select id as order_id, '1001' as order_status, create_time as operate_time from order_info where create_time is not null
union all
select id, order_status, operate_time from order_info where operate_time is not null
"""

UNMATCHED_ORDER_LINES_SQL = """
select 'order' as side, o.id, o.id as order_id from order_info o
where not exists (select 1 from order_detail d where d.order_id = o.id)
union all
select 'line', d.id, d.order_id from order_detail d
where d.order_id is null or not exists (select 1 from order_info o where o.id = d.order_id)
"""

SPU_FROM_SKUS_SQL = """
with g as (
  select spu_id, count(*) as sku_count, max(sku_name) as m, max(category3_id) as category3_id, max(tm_id) as tm_id
  from sku_info group by spu_id
)
select spu_id,
       case when m is null then null
            when strpos(substr(m, 9), ' ') = 0 then ''
            else substr(m, 1, 8 + strpos(substr(m, 9), ' ')) end as spu_name,
       sku_count, category3_id, tm_id
from g
"""

SKU_DENORMALIZE_SQL = """
with tm as (select tm_id, min(tm_name) as tm_name from base_trademark group by tm_id)
select s.id, s.spu_id, s.tm_id, s.category3_id, s.price, s.sku_name, s.create_time,
       tm.tm_name, c.name as category3_name, p.spu_name
from sku_info s
left join tm on tm.tm_id = cast(s.tm_id as varchar)
left join base_category3 c on c.id = s.category3_id
left join spu_info p on p.id = s.spu_id
"""

ENRICHED_ORDERS_CTE = """
with prov as (
  select id, min(name) as name, arg_min(area_code, name) as area_code, arg_min(iso_code, name) as iso_code
  from base_province group by id
), users as (
  select id,
         case when birthday is null then null
              when floor(date_diff('day', birthday, date '2024-03-15') / 365) < 20 then 'under_20'
              when floor(date_diff('day', birthday, date '2024-03-15') / 365) <= 30 then '20_to_30'
              else 'over_30' end as age_group,
         case when gender = 'M' then 'male' else 'female' end as gender_name
  from user_info
), orders as (
  select o.id, o.user_id, o.province_id, o.order_status, o.final_total_amount, o.benefit_reduce_amount,
         o.original_total_amount, o.feight_fee, o.create_time, o.operate_time, o.expire_time,
         cast(timezone('UTC', o.create_time) as date) as create_date,
         strftime(timezone('UTC', o.create_time), '%H') as create_hour,
         case when o.user_id is not null and row_number() over (
                partition by o.user_id order by o.create_time nulls last, o.id) = 1 then '1' else '0' end
           as if_first_order,
         p.name as province_name, p.area_code as province_area_code, p.iso_code as province_iso_code,
         u.age_group as user_age_group, u.gender_name as user_gender
  from order_info o
  left join prov p on p.id = o.province_id
  left join users u on u.id = o.user_id
)
"""

ORDER_ENRICH_SQL = ENRICHED_ORDERS_CTE + "select * from orders"

ENRICHED_LINES_CTE = """
, tm as (select tm_id, min(tm_name) as tm_name from base_trademark group by tm_id),
skus as (
  select s.id, s.spu_id, s.tm_id, s.category3_id, tm.tm_name, c.name as category3_name, p.spu_name
  from sku_info s
  left join tm on tm.tm_id = cast(s.tm_id as varchar)
  left join base_category3 c on c.id = s.category3_id
  left join spu_info p on p.id = s.spu_id
), lines as (
  select d.id, d.order_id, d.sku_id, d.sku_name, d.order_price, cast(trim(d.sku_num) as bigint) as sku_num,
         d.create_time, k.spu_id, k.tm_id, k.category3_id, k.spu_name, k.tm_name, k.category3_name
  from order_detail d left join skus k on k.id = d.sku_id
  where regexp_full_match(trim(d.sku_num), '[0-9]+')
)
"""

ORDER_DETAIL_ENRICH_SQL = "with x as (select 1)" + ENRICHED_LINES_CTE + "select * from lines"

ORDER_WIDE_CTE = ENRICHED_ORDERS_CTE + ENRICHED_LINES_CTE + """
, joined as (
  select l.id as order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
         l.order_price as sku_price, l.sku_num, l.sku_name, o.benefit_reduce_amount, o.feight_fee,
         o.original_total_amount, o.final_total_amount, o.if_first_order, o.province_name, o.province_area_code,
         o.user_age_group, o.user_gender, o.create_date as dt, l.spu_id, l.tm_id, l.category3_id, l.spu_name,
         l.tm_name, l.category3_name,
         cast(round(l.order_price * 100) as hugeint) * l.sku_num as a,
         cast(round(o.original_total_amount * 100) as hugeint) as t,
         cast(round(o.final_total_amount * 100) as hugeint) as f
  from lines l join orders o on o.id = l.order_id
), staged as (
  select *,
         sum(a) over w_upto as run,
         case when t = 0 then 0 else (2 * f * a + t) // (2 * t) end as share
  from joined
  window w_upto as (partition by order_id order by order_detail_id rows between unbounded preceding and current row)
), marked as (
  select *,
         coalesce(run = t, false) as hit,
         sum(case when coalesce(run = t, false) then 1 else 0 end) over w_before as hits_before,
         sum(share) over w_before as shares_before
  from staged
  window w_before as (partition by order_id order by order_detail_id rows between unbounded preceding and 1 preceding)
), wide as (
  select order_detail_id, order_id, order_status, create_time, user_id, sku_id, sku_price, sku_num, sku_name,
         benefit_reduce_amount, feight_fee, original_total_amount, final_total_amount,
         cast(case when t is null or f is null then null
                   when hit and coalesce(hits_before, 0) = 0 then f - coalesce(shares_before, 0)
                   else share end / 100.0 as decimal(16,2)) as final_detail_amount,
         if_first_order, province_name, province_area_code, user_age_group, user_gender, dt, spu_id, tm_id,
         category3_id, spu_name, tm_name, category3_name
  from marked
)
"""

CURRENT_FACTS_SQL = f"""
select {", ".join(schemas.ORDER_WIDE_COLUMNS)}, batch_id from order_wide_deltas
qualify row_number() over (partition by dt, order_detail_id order by batch_id desc) = 1
"""

ORDER_WIDE_SQL = ORDER_WIDE_CTE + "select * from wide"

REVENUE_TOTAL_SQL = ORDER_WIDE_CTE + """
select dt, cast(coalesce(sum(final_detail_amount), 0) as decimal(38,2)) as order_amount from wide group by dt
"""

REVENUE_HOURLY_SQL = ORDER_WIDE_CTE + """
select dt, strftime(timezone('UTC', create_time), '%H') as hr,
       cast(coalesce(sum(final_detail_amount), 0) as decimal(38,2)) as order_amount
from wide group by 1, 2
"""

PROVINCE_SALES_SQL = ORDER_WIDE_CTE + """
select province_name, cast(sum(sku_num) as bigint) as units, cast(sum(final_detail_amount) as decimal(38,2)) as amount
from wide group by province_name
"""

BRAND_REVENUE_SERIES_SQL = ORDER_WIDE_CTE + """
select to_timestamp(floor(epoch(create_time) / 5) * 5) as stat_time, tm_id as trademark_id,
       tm_name as trademark_name, cast(coalesce(sum(final_detail_amount), 0) as decimal(38,2)) as amount
from wide group by 1, 2, 3
"""

TOP_BRANDS_SQL = ORDER_WIDE_CTE + """
select tm_id as trademark_id, tm_name as trademark_name, cast(sum(final_detail_amount) as decimal(38,2)) as amount
from wide group by 1, 2
order by amount desc nulls last, trademark_id asc nulls last, trademark_name asc nulls last
limit 10
"""

TAG_HOLIDAYS_SQL = """
with years as (select distinct year_id from holiday_year where year_id is not null),
days as (
  select cast(d as date) as d from years,
  generate_series(make_date(year_id, 1, 1), make_date(year_id, 12, 31), interval 1 day) g(d)
), cal as (
  select cast(strftime(d, '%Y%m%d') as int) as date_id, cast(weekofyear(d) as int) as week_id,
         cast(dayofweek(d) + 1 as int) as week_day, cast(day(d) as int) as day, cast(month(d) as int) as month,
         cast(quarter(d) as int) as quarter, cast(year(d) as int) as year,
         case when dayofweek(d) between 1 and 5 then 1 else 0 end as is_workday
  from days
)
select c.*, coalesce((select min(h.holiday_id) from holiday_year h
                      where h.year_id = c.year and c.date_id between h.start_date_id and h.end_date_id), 0)
         as holiday_id
from cal c
"""

REVENUE_HOUR_COMPARE_SQL = ORDER_WIDE_CTE + """
, hourly as (
  select dt, strftime(timezone('UTC', create_time), '%H') as hr, coalesce(sum(final_detail_amount), 0) as s
  from wide group by 1, 2
), axis as (
  select d.dt, lpad(cast(h.h as varchar), 2, '0') as hr from (select distinct dt from wide) d, range(24) h(h)
)
select a.dt, a.hr, cast(coalesce(t.s, 0) as decimal(38,2)) as today, cast(coalesce(y.s, 0) as decimal(38,2)) as yesterday
from axis a
left join hourly t on t.dt is not distinct from a.dt and t.hr = a.hr
left join hourly y on y.dt = a.dt - 1 and y.hr = a.hr
"""

GET_DOCUMENTS_SQL = ENRICHED_ORDERS_CTE + """
select id, user_id, order_status, final_total_amount, create_time, create_date, if_first_order, province_name,
       user_age_group, user_gender
from orders where id in (select order_id from order_detail)
"""

BOUGHT_TOGETHER_SQL = """
with items as (select distinct order_id, sku_id from order_detail where order_id is not null and sku_id is not null),
pairs as (
  select a.sku_id, b.sku_id as other_sku_id, count(*) as orders_together
  from items a join items b on a.order_id = b.order_id and a.sku_id <> b.sku_id group by 1, 2
), ranked as (
  select *, row_number() over (partition by sku_id order by orders_together desc, other_sku_id) as place from pairs
)
select r.sku_id, other_sku_id, place, orders_together,
       orders_together / (select count(*) from items i where i.sku_id = r.sku_id) as share
from ranked r where place <= 10
"""
