"""DuckDB reference queries for the sales jobs."""

from tallyhouse.plans.customers_sql import CUSTOMER_PROFIT_RANKING, LOYAL_CUSTOMERS
from tallyhouse.plans.forecasts_sql import PRODUCT_DEMAND_FORECAST
from tallyhouse.plans.recommendations_sql import SIMILAR_PRODUCTS
from tallyhouse.plans.shared_sql import CATALOG_LINES, divide_to_cents

_CALENDAR = """
week (weekday, weekday_name) as (
  values (1, 'Segunda-feira'), (2, 'Terça-feira'), (3, 'Quarta-feira'), (4, 'Quinta-feira'),
    (5, 'Sexta-feira'), (6, 'Sábado'), (7, 'Domingo')
), days as (
  select unnest(generate_series(min(placed_at)::date, max(placed_at)::date, interval 1 day))::date
    as day
  from erp_orders
), calendar as (
  select * from days join week on weekday = isodow(day)
), store_orders as (
  select id, location_id, placed_at::date as day, total
  from erp_orders where channel = 'pos' and placed_at is not null
)"""

SALES_KPIS = f"""
select coalesce(sum(total), 0)::decimal(18,2) as revenue, count(*) as order_count,
  (select count(distinct id) from erp_customers) as customer_count,
  {divide_to_cents("revenue", "order_count")} as avg_order_value,
  min(placed_at)::date as first_day, max(placed_at)::date as last_day,
  coalesce(sum(total) filter (channel = 'pos'), 0)::decimal(18,2) as pos_revenue,
  count(*) filter (channel = 'pos') as pos_orders,
  coalesce(sum(total) filter (channel = 'ecommerce'), 0)::decimal(18,2) as ecommerce_revenue,
  count(*) filter (channel = 'ecommerce') as ecommerce_orders
from erp_orders
"""

MONTHLY_CHANNEL_REVENUE = """
select strftime(placed_at, '%Y-%m') as month,
  coalesce(sum(total) filter (channel = 'pos'), 0)::decimal(18,2) as pos_revenue,
  coalesce(sum(total) filter (channel = 'ecommerce'), 0)::decimal(18,2) as ecommerce_revenue
from erp_orders where placed_at is not null group by all
"""

CATEGORY_REVENUE = f"""
with {CATALOG_LINES}
select (row_number() over (order by sum(line_total) desc, name))::int as rank,
  name as category_name, sum(line_total)::decimal(18,2) as revenue, sum(quantity)::bigint as units
from catalog_lines join erp_categories on erp_categories.id = category_id group by name
"""

CATEGORY_TREE_ROLLUP = f"""
with recursive {CATALOG_LINES}, chains as (
  select id, id as ancestor, parent_category_id as next, [id] as chain from erp_categories
  union all
  select chains.id, up.id, up.parent_category_id, list_append(chain, up.id)
  from chains join erp_categories up on up.id = next where up.id not in chain
), own as (
  select c.id, coalesce(sum(line_total), 0)::decimal(18,2) as own_revenue
  from erp_categories c left join catalog_lines on category_id = c.id group by all
), rooted as (
  select id, ancestor as root_id, (len(chain) - 1)::int as depth
  from chains anti join erp_categories up on up.id = next
), subtrees as (
  select ancestor as id, count(*) as subtree_size,
    sum(own_revenue)::decimal(18,2) as subtree_revenue
  from chains join own using (id) group by ancestor
)
select id as category_id, root_id, depth, own_revenue, subtree_size, subtree_revenue
from own join subtrees using (id) left join rooted using (id)
"""

REFUND_LOSS_RANKING = f"""
with {CATALOG_LINES}, losses as (
  select product_name, sum(r.quantity * unit_refund_amount) as exact_loss
  from erp_return_items r join catalog_lines on catalog_lines.id = order_item_id group by all
)
select (row_number() over (order by exact_loss desc, product_name))::int as rank, product_name,
  round(exact_loss, 2)::decimal(18,2) as loss
from losses qualify rank <= 10
"""

PRODUCT_MARGIN_AND_RETURNS = f"""
with {CATALOG_LINES}, returned as (
  select order_item_id as id, sum(quantity) as back, sum(quantity * unit_refund_amount) as refund
  from erp_return_items group by order_item_id
)
select product_id, sum(quantity)::bigint as units, sum(line_total)::decimal(18,2) as revenue,
  sum((unit_price - cost_price) * quantity)::decimal(18,2) as profit,
  coalesce(sum(back), 0)::decimal(18,3) as returned_units,
  round(coalesce(sum(refund), 0), 2)::decimal(18,2) as refund_loss,
  case when units > 0 then returned_units::double / units end as return_rate
from catalog_lines left join returned using (id) group by product_id
"""

SALES_FACT_TABLE = f"""
with {CATALOG_LINES}
select catalog_lines.id as order_item_id, order_id, customer_id, channel, status,
  date_trunc('month', placed_at)::date as month, product_id, category_id, name as category_name,
  quantity, line_total::decimal(18,2) as line_total,
  ((unit_price - cost_price) * quantity)::decimal(18,2) as profit
from catalog_lines
join erp_orders on erp_orders.id = order_id
join erp_categories on erp_categories.id = category_id
"""

# The exact counts that `approx_distinct_buyers` estimates.
EXACT_DISTINCT_BUYERS = f"""
with {CATALOG_LINES}, dated as (
  select category_id, customer_id,
    unnest([strftime(placed_at, '%Y-%m'), strftime(placed_at, '%Y'), 'all']) as period
  from catalog_lines join erp_orders on erp_orders.id = order_id
  where customer_id is not null and placed_at is not null
)
select category_id, period, count(*) as line_count, count(distinct customer_id) as buyers
from dated group by all
"""

CALENDAR_DIMENSION = f"with {_CALENDAR} select * from calendar"

WEEKDAY_STORE_SALES = f"""
with {_CALENDAR}, daily as (
  select day, weekday, weekday_name, coalesce(sum(total), 0) as takings
  from calendar left join store_orders using (day) group by all
), weekdays as (
  select weekday, weekday_name, count(*) as day_count, sum(takings)::decimal(18,2) as revenue,
    {divide_to_cents("revenue", "day_count")} as mean_revenue,
    count(*) filter (takings = 0) as days_without_sales
  from daily group by weekday, weekday_name
)
select *, (row_number() over (order by mean_revenue, weekday))::int as rank from weekdays
"""

DAILY_STORE_SALES = f"""
with {_CALENDAR}
select location_id, day, count(id) as order_count, coalesce(sum(total), 0)::decimal(18,2) as revenue
from (select * from (select distinct location_id from store_orders), days)
left join store_orders using (location_id, day) group by all
"""

WEEKDAY_AVERAGE_BIAS = f"""
with {_CALENDAR}, weekdays as (
  select location_id, weekday, count(distinct day) as calendar_days,
    count(distinct day) filter (id is not null) as selling_days,
    coalesce(sum(total), 0)::decimal(18,2) as revenue
  from (select * from (select distinct location_id from store_orders), calendar)
  left join store_orders using (location_id, day) group by all
)
select *, revenue::double / calendar_days as calendar_mean,
  revenue::double / nullif(selling_days, 0) as selling_day_mean,
  row_number() over (
    partition by location_id order by (revenue * 100)::bigint / calendar_days, weekday
  ) = 1 as is_worst
from weekdays
"""

DASHBOARD_REPORT = f"""
with {_CALENDAR}, points (section, position, label, value) as (
  select 'sales_kpis', 1, 'revenue', revenue from ({SALES_KPIS})
  union all
  select 'monthly_channel_revenue', row_number() over (order by month), month,
    pos_revenue + ecommerce_revenue
  from ({MONTHLY_CHANNEL_REVENUE})
  union all
  select 'weekday_store_sales', weekday, week.weekday_name, coalesce(mean_revenue, 0)
  from week left join ({WEEKDAY_STORE_SALES}) using (weekday)
  union all
  select 'product_demand_forecast', row_number() over (order by month), strftime(month, '%Y-%m'),
    coalesce(forecast, units)
  from ({PRODUCT_DEMAND_FORECAST}) where month >= date '2025-01-01'
  union all
  select 'category_revenue', rank, category_name, revenue from ({CATEGORY_REVENUE})
  union all
  select 'refund_loss_ranking', rank, product_name, loss from ({REFUND_LOSS_RANKING})
  union all
  select 'customer_profit_ranking', row_number() over (order by rank), legal_name, profit
  from ({CUSTOMER_PROFIT_RANKING})
  union all
  select 'loyal_customers', rank, customer_id::varchar, avg_order_value from ({LOYAL_CUSTOMERS})
  union all
  select 'similar_products', row_number() over (order by rank), name, similarity
  from ({SIMILAR_PRODUCTS})
)
select section, position::int as position, label, value::decimal(20,4) as value from points
"""
