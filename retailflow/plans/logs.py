"""Batch jobs over the app log: daily active devices and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow import schemas
from retailflow.operators import events, identities, logs, reports
from retailflow.session import run_folder, use_utc
from retailflow.sinks.tables import read_back, rebuilt_by_day
from retailflow.sources.tables import app_log, read_table


def start_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid start logs of the stored app log."""
    use_utc(spark)
    return logs.valid_start_logs(app_log(spark, base_dir))


def dau_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily active device rows: earliest valid start per device and day."""
    return logs.first_daily_start(start_logs(spark, base_dir)).select(*schemas.DAU_COLUMNS)


def dau_info_backfill(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Rebuild the day-partitioned daily active device table and read it back.

    Only the days present in the rebuild are replaced in ``out_path``.
    """
    path = out_path or run_folder(spark, "dau_info")
    return rebuilt_by_day(dau_info(spark, base_dir), path)


def dau_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct active devices per day."""
    return reports.dau_total(start_logs(spark, base_dir))


def dau_total_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active devices per day."""
    return reports.dau_total_approx(start_logs(spark, base_dir))


def dau_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active devices per day and hour of their first start."""
    return reports.dau_hourly(start_logs(spark, base_dir))


def new_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices first seen on each day."""
    return reports.new_devices(start_logs(spark, base_dir))


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returning devices per first day and day since."""
    return reports.device_retention(start_logs(spark, base_dir))


def dau_hour_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly active devices beside the same hour of the day before."""
    starts = start_logs(spark, base_dir).select("dt", "mid", "ts")
    hourly = reports.dau_hourly(starts)
    days = starts.select("dt").distinct()
    return reports.hour_compare(hourly, days, "dau", F.lit(0).cast("bigint"))


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per day on the way from a visit to a paid order."""
    use_utc(spark)
    records = app_log(spark, base_dir)
    lines = events.read_lines(records).where("valid").select(F.to_date(F.timestamp_millis("ts")).alias("dt"), "uid")
    orders = read_table(spark, base_dir, "order_info", ["user_id", "create_time", "order_status"])
    return events.purchase_funnel(lines, events.flatten_events(records), orders)


def visit_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each device's visits with their length, page views, entry and exit page."""
    use_utc(spark)
    return events.visit_sessions(app_log(spark, base_dir), gap_minutes)


def device_user_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices and signed-in users grouped into persons."""
    use_utc(spark)
    return identities.identify_persons(events.read_lines(app_log(spark, base_dir)).where("valid"))


def active_devices_by_period(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Approximate devices per week and month, from stored summaries of each day.

    Summaries are added to ``out_path``, so that late lines only need their own day's.
    """
    path = out_path or run_folder(spark, "device_summaries")
    daily = reports.device_summaries(start_logs(spark, base_dir))
    daily.write.mode("append").parquet(path)
    return reports.devices_by_period(read_back(spark, path, daily.schema))


# DuckDB statement for the per-day distinct device count, over the app_log view.
VALID_START_LOGS_SQL = """
with recs as (
  select log_partition, log_offset, value from app_log
  where value is not null and json_valid(value) and json_type(value) = 'OBJECT'
), parsed as (
  select log_partition, log_offset,
         json_extract(value, '$.start') as st,
         json_extract_string(value, '$.common.mid') as mid,
         json_extract_string(value, '$.common.uid') as uid,
         json_extract_string(value, '$.common.ar') as ar,
         json_extract_string(value, '$.common.ch') as ch,
         json_extract_string(value, '$.common.vc') as vc,
         json_extract_string(value, '$.ts') as ts_text
  from recs
), starts as (
  select log_partition, log_offset, mid, uid, ar, ch, vc,
         cast(ts_text as bigint) as ts,
         cast(timezone('UTC', make_timestamp(cast(ts_text as bigint) * 1000)) as date) as dt,
         strftime(timezone('UTC', make_timestamp(cast(ts_text as bigint) * 1000)), '%H') as hr
  from parsed
  where st is not null and json_type(st) <> 'NULL' and mid is not null
    and regexp_full_match(ts_text, '-?[0-9]+')
)
"""

DAU_TOTAL_SQL = VALID_START_LOGS_SQL + """
select dt, count(distinct mid) as dau from starts group by dt
"""

DAU_HOURLY_SQL = VALID_START_LOGS_SQL + """
, firsts as (select dt, mid, min(ts) as ts from starts group by dt, mid)
select dt, strftime(timezone('UTC', make_timestamp(ts * 1000)), '%H') as hr, count(*) as dau
from firsts group by 1, 2
"""

DAU_INFO_SQL = VALID_START_LOGS_SQL + """
, ranked as (
  select *, row_number() over (partition by dt, mid order by ts, log_partition, log_offset) as rn
  from starts
)
select mid, uid, ar, ch, vc, dt, hr, '00' as mi, ts from ranked where rn = 1
"""

NEW_DEVICES_SQL = VALID_START_LOGS_SQL + """
, first_day as (select mid, min(dt) as dt from starts group by mid),
days as (select distinct dt from starts)
select d.dt, count(f.mid) as new_mid from days d left join first_day f on f.dt = d.dt group by d.dt
"""

DEVICE_RETENTION_SQL = VALID_START_LOGS_SQL + """
, active as (select distinct mid, dt from starts),
first_day as (select mid, min(dt) as first_dt from active group by mid),
new as (select first_dt, count(*) as n from first_day group by first_dt)
select f.first_dt, date_diff('day', f.first_dt, a.dt) as day_number, any_value(n.n) as new_devices,
       count(*) as active_devices, count(*) / any_value(n.n) as rate
from active a join first_day f on f.mid = a.mid join new n on n.first_dt = f.first_dt
group by 1, 2
"""

DAU_HOUR_COMPARE_SQL = VALID_START_LOGS_SQL + """
, firsts as (select dt, mid, min(ts) as ts from starts group by dt, mid),
hourly as (
  select dt, strftime(timezone('UTC', make_timestamp(ts * 1000)), '%H') as hr, count(*) as n
  from firsts group by 1, 2
),
axis as (select d.dt, lpad(cast(h.h as varchar), 2, '0') as hr
         from (select distinct dt from starts) d, range(24) h(h))
select a.dt, a.hr, coalesce(t.n, 0) as today, coalesce(y.n, 0) as yesterday
from axis a
left join hourly t on t.dt = a.dt and t.hr = a.hr
left join hourly y on y.dt = a.dt - interval 1 day and y.hr = a.hr
"""

VALID_LINES_SQL = """
with objects as (
  select value, value::json as j from app_log where value is not null and json_valid(value) and json_type(value) = 'OBJECT'
), lines as (
  select distinct value, j, j->>'$.common.mid' as mid, cast(j->>'$.ts' as bigint) as ts,
         try_cast(j->>'$.common.uid' as bigint) as uid, coalesce(json_type(j, '$.start'), 'NULL') = 'NULL' as is_event
  from objects where j->>'$.common.mid' is not null and regexp_full_match(j->>'$.ts', '-?[0-9]+')
)
"""

PURCHASE_FUNNEL_SQL = VALID_LINES_SQL + """
, visits as (select distinct cast(make_timestamp(ts * 1000) as date) as dt, uid from lines where uid is not null),
views as (
  select distinct cast(make_timestamp(ts * 1000) as date) as dt, uid from lines
  where is_event and json_type(j, '$.page') = 'OBJECT' and j->>'$.page.page_id' = 'good_detail'
), actions as (
  select ts, uid, unnest(cast(j->'$.actions' as json[])) as a from lines where is_event and json_type(j, '$.actions') = 'ARRAY'
), carts as (
  select distinct cast(make_timestamp(coalesce(try_cast(a->>'$.ts' as bigint), ts) * 1000) as date) as dt, uid from actions
  where a->>'$.action_id' = 'cart_add'
), bought as (
  select cast(create_time as date) as dt, user_id as uid, max(order_status in ('1002', '1004', '1005', '1006')) as paid
  from order_info group by 1, 2
)
select v.dt, count(*) as visitors, count(w.uid) as viewers, count(c.uid) as carters, count(b.uid) as buyers,
       count(case when b.paid then 1 end) as payers
from visits v left join views w on w.dt = v.dt and w.uid = v.uid
left join carts c on c.dt = w.dt and c.uid = w.uid left join bought b on b.dt = c.dt and b.uid = c.uid
group by v.dt
"""

VISIT_SESSIONS_SQL = VALID_LINES_SQL + """
, marked as (
  select *, is_event and coalesce(json_type(j, '$.page'), 'NULL') = 'OBJECT' as is_page,
         coalesce(ts - lag(ts) over (partition by mid order by ts) >= 1800000, true) as is_new
  from lines
), cut as (
  select *, sum(is_new::int) over (partition by mid order by ts range unbounded preceding) as visit,
         case when is_page then j->>'$.page.page_id' end as page_id
  from marked
)
select mid, min(ts) as start_ts, max(ts) as end_ts, cast(make_timestamp(min(ts) * 1000) as date) as dt,
       count(*) as log_lines, count(*) filter (is_page) as page_views,
       first(page_id order by ts, page_id) filter (page_id is not null) as entry_page,
       first(page_id order by ts desc, page_id desc) filter (page_id is not null) as exit_page
from cut group by mid, visit
"""
