"""Short-term interest: seven-day dwell time per brand, and customer and brand eligibility."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandloom.functions.days import WINDOW_DAYS, Days
from brandloom.operators.events import branded_events
from brandloom.operators.joins import look_up
from brandloom.operators.ordering import number_dimension, top_per_group
from brandloom.operators.partitions import in_bounded_tasks
from brandloom.operators.recall import RECALL_LENGTH


@dataclass(frozen=True)
class Eligibility:
    """Eligibility thresholds: `min_visitors` per brand and `min_brands` per customer.

    If `min_visitors` is unset, a brand needs 1,000 visitors or 1% of the window's customers.
    """

    min_visitors: int | None = None
    min_brands: int = 3

    @property
    def brand_condition(self) -> str:
        if self.min_visitors is None:
            return "visitors >= 1000 OR 100 * visitors >= window_customers"
        return f"visitors >= {self.min_visitors}"


def with_view_metrics(events: DataFrame) -> DataFrame:
    """Add `views` (1 per event) and `dwell` (seconds, or 0 if null or negative)."""
    return events.selectExpr("*", "1L AS views", "greatest(dwell_sec, 0) AS dwell")


def sum_dwell(df: DataFrame, *keys: str) -> DataFrame:
    """Sum `views` and `dwell` by `keys`."""
    return df.groupBy(*keys).agg(
        F.sum("views").alias("views"), F.sum("dwell").alias("dwell")
    )


def explode_target_dates(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `target_date` whose window contains its `day`."""
    dates = F.array(
        *(F.date_add("day", days_ahead) for days_ahead in range(WINDOW_DAYS))
    )
    return df.withColumn("target_date", F.explode(dates)).drop("day")


def aggregate_window_dwell(
    events: DataFrame, products: DataFrame, target_dates: Days
) -> DataFrame:
    """Aggregate views and dwell per target_date, userid and brand, in one scan for all dates."""
    start_date = target_dates.first
    end_date = target_dates.last
    events = events.filter(
        Days(Days.ending(start_date).first, end_date).holds_instant("event_ts")
    )
    views = with_view_metrics(
        branded_events(events, products, ["view"], "day", "pcid", "dwell_sec")
    )
    views = views.withColumnsRenamed({"pcid": "userid", "brd_id": "brand"})
    if start_date == end_date:
        return sum_dwell(views, "userid", "brand").select(
            F.lit(end_date).alias("target_date"), "*"
        )
    # Repartition by customer before exploding, so the exploded rows aren't shuffled.
    per_day = in_bounded_tasks(sum_dwell(views, "day", "userid", "brand"), "userid")
    exploded = explode_target_dates(per_day).filter(
        F.col("target_date").between(start_date, end_date)
    )
    return sum_dwell(exploded, "target_date", "userid", "brand")


def with_customer_brand_count(pairs: DataFrame) -> DataFrame:
    """Add each customer's brand count per window to the output of `aggregate_window_dwell`."""
    customer_window = Window.partitionBy("userid", "target_date")
    return pairs.withColumn("customer_brands", F.count("*").over(customer_window))


def compute_brand_eligibility(
    pairs: DataFrame, rule: Eligibility = Eligibility()
) -> DataFrame:
    """Compute visitors, dwell, window_customers and eligible per target_date and brand from the
    output of `with_customer_brand_count`.
    """
    # A customer with n brands has n rows, so customers can be counted without their IDs.
    customer_counts = (
        pairs.groupBy("target_date", "customer_brands")
        .agg(F.expr("count(*) DIV customer_brands AS customers"))
        .groupBy("target_date")
        .agg(F.sum("customers").alias("window_customers"))
    )
    return (
        pairs.groupBy("target_date", "brand")
        .agg(F.count("*").alias("visitors"), F.sum("dwell").alias("dwell"))
        .join(customer_counts, "target_date")
        .withColumn("eligible", F.expr(rule.brand_condition))
    )


def eligible_pairs(
    pairs: DataFrame, brands: DataFrame, rule: Eligibility = Eligibility()
) -> DataFrame:
    """Keep pairs whose customer and brand are both eligible, and add `brand_visitors`.

    `pairs` comes from `with_customer_brand_count` and `brands` from `compute_brand_eligibility`.
    Both criteria are evaluated on the unfiltered pairs.
    """
    eligible_brands = brands.filter("eligible").selectExpr(
        "target_date", "brand", "visitors brand_visitors"
    )
    active_pairs = pairs.filter(f"customer_brands >= {rule.min_brands}")
    return look_up(active_pairs, eligible_brands, "brand", also=["target_date"]).select(
        "target_date", "userid", "brand", "dwell", "brand_visitors", "customer_brands"
    )


def top_unvisited_by_mean_dwell(pairs: DataFrame, k: int = RECALL_LENGTH) -> DataFrame:
    """userid, brand and score of each customer's `k` unvisited brands with the longest mean dwell.

    Brands have one order for everybody, so a customer who visited v brands finds theirs
    among its first v + k places. The work grows with the visits, not customers times brands.
    """
    mean_dwell = pairs.groupBy("brand").agg(F.expr("sum(dwell) / count(*) AS score"))
    ranked_brands, num_brands = number_dimension(
        mean_dwell, [F.desc("score"), "brand"], "place"
    )
    unvisited_expr = f"array_except(sequence(0L, least(size(taken) + {k}, {num_brands}L) - 1), taken)"
    unvisited_ranks = (
        look_up(pairs, ranked_brands, "brand")
        .groupBy("userid")
        .agg(F.collect_list("place").alias("taken"))
        .selectExpr("userid", f"explode(slice({unvisited_expr}, 1, {k})) AS place")
    )
    return look_up(unvisited_ranks, ranked_brands, "place").select(
        "userid", "brand", "score"
    )


def hybrid_recall(
    pairs: DataFrame, unvisited: DataFrame, k: int = RECALL_LENGTH
) -> DataFrame:
    """Rank observed dwell times and unvisited brand scores together; keep each customer's top `k`."""
    observed = pairs.selectExpr(
        "userid", "brand", "double(dwell) AS score", "true AS visited"
    )
    candidates = observed.unionByName(
        unvisited.selectExpr("userid", "brand", "score", "false visited")
    )
    top_k = top_per_group(candidates, "userid", [F.desc("score"), "brand"], k)
    return top_k.select("userid", "rnk", "brand", "score", "visited")


def to_candidate_lists(ranked: DataFrame) -> DataFrame:
    """Collect each userid's brand codes into a comma-separated `brand` string in rank order."""
    brand_list_expr = (
        "array_join(sort_array(collect_list(struct(rnk, brand))).brand, ',')"
    )
    return ranked.groupBy("userid").agg(F.expr(f"{brand_list_expr} AS brand"))
