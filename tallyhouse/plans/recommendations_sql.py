"""Brute-force DuckDB reference queries for the recommendation jobs."""

from tallyhouse.plans.shared_sql import ORDERED_PRODUCTS

_PAIRS = f"""{ORDERED_PRODUCTS}, pairs as materialized (
  select distinct customer_id, product_id from ordered_products where customer_id is not null
)"""

# Like `_PAIRS`, but `pairs` holds only the training set; the holdout set is in `later_pairs`.
_TRAINING_PAIRS = f"""{ORDERED_PRODUCTS}, first_purchases as (
  select customer_id, product_id, min(placed_at) < date '2026-01-01' as is_early
  from ordered_products where customer_id is not null and placed_at is not null group by all
), pairs as materialized (
  select customer_id, product_id from first_purchases where is_early
), later_pairs as (
  select customer_id, product_id from first_purchases where not is_early
)"""

_SIMILARITIES = """
buyers as (
  select product_id, count(*) as buyer_count from pairs group by all
), overlap as (
  select a.product_id, b.product_id as neighbour_id, count(*) as shared_buyers
  from pairs a join pairs b using (customer_id) where a.product_id != b.product_id group by all
), similarities as (
  select overlap.*, shared_buyers / sqrt(a.buyer_count * b.buyer_count) as cosine,
    shared_buyers * shared_buyers / (a.buyer_count * b.buyer_count) as squared
  from overlap
  join buyers a on a.product_id = overlap.product_id
  join buyers b on b.product_id = neighbour_id
), neighbours as (
  select *,
    (row_number() over (partition by product_id order by squared desc, neighbour_id))::int as rank
  from similarities qualify rank <= 5
), votes as (
  select customer_id, neighbour_id as product_id, sum(cosine) as score
  from pairs join neighbours using (product_id) group by customer_id, neighbour_id
), cosine_lists as (
  select customer_id,
    (row_number() over (partition by customer_id order by round(score, 9) desc, product_id))::int
      as rank,
    product_id, score
  from votes anti join pairs using (customer_id, product_id) qualify rank <= 5
)"""

_ANCHOR = "(select min(id) from erp_products where name = 'Guincho Boreal 77')"

_BASKETS = f"""{ORDERED_PRODUCTS}, baskets as materialized (
  select distinct order_id, product_id from ordered_products
)"""

PURCHASE_INTERACTIONS = f"with {_PAIRS} select * from pairs"

INTERACTION_DENSITY = f"""
with {_PAIRS}
select count(distinct customer_id) as customer_count, count(distinct product_id) as product_count,
  count(*) as pair_count, pair_count / nullif(customer_count * product_count, 0) as density
from pairs
"""

SIMILAR_PRODUCTS = f"""
with {_PAIRS}, fans as (
  select customer_id from pairs where product_id = {_ANCHOR}
), overlap as (
  select product_id, count(fans.customer_id) as shared,
    count(*) * (select count(*) from fans) as sizes
  from pairs left join fans using (customer_id) where product_id != {_ANCHOR} group by product_id
), ranked as (
  select (row_number() over (order by shared * shared / sizes desc, product_id))::int as rank, *
  from overlap
)
select rank, product_id, name,
  (round_even(10000 * shared / sqrt(sizes), 0) / 10000)::decimal(5,4) as similarity
from ranked join erp_products on id = product_id where rank <= 5
"""

RANDOM_WALK_RECOMMENDATIONS = f"""
with recursive {_PAIRS}, edges as materialized (
  select *, count(*) over (partition by product_id) as buyer_count,
    count(*) over (partition by customer_id) as basket_size, product_id = {_ANCHOR} as is_anchor
  from pairs
), walk as (
  select 0 as step, {_ANCHOR} as product_id, 1::double as score
  union all
  select step + 1, product_id, 0.85 * sum(mass / basket_size) + if(is_anchor, 0.15, 0)
  from (
    select step, customer_id, sum(score / buyer_count) as mass
    from walk join edges using (product_id) where step < 10 group by all
  ) join edges using (customer_id)
  group by step, product_id, is_anchor
)
select product_id, score from walk where step = 10
"""

PRODUCT_SIMILARITY_PAIRS = f"""
with {_PAIRS}, {_SIMILARITIES}
select product_id as product_a, neighbour_id as product_b, shared_buyers, cosine
from similarities where product_id < neighbour_id
"""

APPROX_SIMILAR_PRODUCTS = (
    f"{PRODUCT_SIMILARITY_PAIRS} and shared_buyers >= 3 and squared >= 0.25"
)

PRODUCT_FAMILIES = f"""
with recursive {_PAIRS}, {_SIMILARITIES}, strong as materialized (
  select * from similarities where shared_buyers >= 3 and squared >= 0.25
), reached as (
  select product_id, product_id as origin from buyers
  union
  select neighbour_id, origin from reached join strong using (product_id)
  where origin < neighbour_id
)
select product_id, min(origin) as family_id, count(*) over (partition by min(origin)) as family_size
from reached group by product_id
"""

PRODUCT_NEIGHBOURS = f"""
with {_PAIRS}, {_SIMILARITIES}
select product_id, rank, neighbour_id, shared_buyers, cosine from neighbours
"""

COLD_START_FALLBACK = f"""
with {_PAIRS}, {_SIMILARITIES}
select cold.id as product_id,
  (row_number() over (partition by cold.id order by buyer_count desc, sold.id))::int as rank,
  sold.id as suggested_id, buyer_count
from erp_products cold
join erp_products sold using (category_id)
join buyers on buyers.product_id = sold.id
where cold.id not in (select product_id from buyers)
qualify rank <= 5
"""

CUSTOMER_RECOMMENDATIONS = f"with {_PAIRS}, {_SIMILARITIES} select * from cosine_lists"

RECOMMENDER_HOLDOUT = f"""
with {_TRAINING_PAIRS}, {_SIMILARITIES}, judged as (
  select customer_id from pairs intersect select customer_id from later_pairs
), lists as (
  select 'cosine' as method, customer_id, product_id from cosine_lists
  union all
  select 'popular', customer_id, product_id
  from (select * from judged, buyers) anti join pairs using (customer_id, product_id)
  qualify row_number() over (partition by customer_id order by buyer_count desc, product_id) <= 5
), hits as (
  select * from lists semi join later_pairs using (customer_id, product_id)
), methods as (
  select unnest(['popular', 'cosine']) as method, count(*) as customer_count from judged
)
select method, customer_count, count(distinct customer_id) as hit_count,
  hit_count / nullif(customer_count, 0) as hit_rate
from methods left join hits using (method) group by method, customer_count
"""

# The training and holdout pairs for `learned_recommendations`.
FIRST_PURCHASES = f"with {_TRAINING_PAIRS} select * from first_purchases"

BASKET_RULES = f"""
with {_BASKETS}, held as (
  select *, count(*) over (partition by product_id) as holders from baskets
)
select a.product_id, b.product_id as other_id, count(*) as shared_orders,
  count(*) / a.holders as confidence,
  count(*) / a.holders / (b.holders / (select count(distinct order_id) from baskets)) as lift
from held a join held b using (order_id) where a.product_id != b.product_id
group by a.product_id, b.product_id, a.holders, b.holders having count(*) >= 5
"""

FREQUENT_PRODUCT_SETS = f"""
with recursive {_BASKETS}, grown as (
  select order_id, [product_id] as members from baskets
  union all
  select order_id, list_append(members, product_id)
  from grown join baskets using (order_id)
  where product_id > members[-1] and len(members) < 4
  qualify count(*) over (partition by members, product_id) >= 5
)
select array_to_string(members, ',') as product_ids, len(members)::int as set_size,
  count(*) as order_count
from grown where len(members) > 1 group by members
"""
