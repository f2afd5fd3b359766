import random
from collections import defaultdict

from ridgeline.functions.names import plain
from ridgeline.operators.nearest import nearest
from ridgeline.plans.comparable_sales import comparable_sales
from ridgeline.plans.training import kept_rows


def by_hand(wanted, others, k):
    """Compare every wanted row with all others of its group; rows are (key, group..., number)."""
    groups = defaultdict(list)
    for key, *group, number in others:
        groups[tuple(group)].append((number, key))
    found = set()
    for key, *group, number in wanted:
        if number is not None and None not in group:
            near = sorted((abs(number - n), other) for n, other in groups[tuple(group)] if n is not None)[:k]
            found |= {(key, rank, other, gap) for rank, (gap, other) in enumerate(near, 1)}
    return found


def test_nearest_equals_comparing_all(spark):
    rng = random.Random(9)

    def rows(n):  # one group has half of the rows, and numbers repeat
        return [(i, rng.choice(["hot", "hot", "a", "b", None]), rng.choice([*range(0, 60, 5), 33, None])) for i in range(n)]

    wanted, others = rows(300), rows(200)
    schema = "id bigint, name string, km bigint"
    tables = [spark.createDataFrame(t, schema).repartition(3) for t in (wanted, others)]
    found = nearest(*tables, ["name"], "km", "id", 5)
    assert {tuple(r) for r in found.collect()} == by_hand(wanted, others, 5)
    assert nearest(tables[0], tables[1].limit(0), ["name"], "km", "id", 5).count() == 0


def test_names_match_however_they_are_typed():
    assert plain(" Élan  GT\t") == plain("élan gt") != plain("elan gt")
    assert plain(None) is None


def test_comparable_sales_equal_comparing_all(spark, sf001):
    columns = ["row_id", "name", "year", "km_driven"]
    sold = kept_rows(spark.read.parquet(f"{sf001}/train_listings.parquet")).filter("selling_price is not null")
    prices = {r["row_id"]: r["selling_price"] for r in sold.collect()}
    sold = [(k, plain(n), y, km) for k, n, y, km in sold.select(*columns).collect()]
    listings = [(k, plain(n), y, km) for k, n, y, km in spark.read.parquet(f"{sf001}/score_listings.parquet").select(*columns).collect()]
    found = comparable_sales(spark, sf001).collect()
    assert {(r["row_id"], r["rank"], r["sold_row_id"], r["km_difference"]) for r in found} == by_hand(listings, sold, 5)
    assert all(r["sold_price"] == prices[r["sold_row_id"]] for r in found)
