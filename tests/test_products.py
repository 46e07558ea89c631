"""Product jobs against DuckDB statements of the same rules."""

import collections

import pytest

from rivulet.plans import products
from tests.oracle import assert_same, duck, rows_of

T = ["products"]


def test_category_price_stats(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(products.category_price_stats_job(spark, d), d, products.CATEGORY_PRICE_STATS_SQL, T)


def _rank_groups(rows, cat, val, rank):
    out = collections.defaultdict(list)
    for r in rows:
        out[(r[cat], r[val])].append(r[rank])
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("text_order", [False, True])
def test_ranking_via_csv(spark, odd, tmp_path, text_order):
    src = str(tmp_path / "csv")
    (spark.read.parquet(f"{odd}/products.parquet").write.option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(src))
    got = products.rank_products_csv(spark, src, str(tmp_path / "out"), text_order)
    sql = products.PRODUCT_RANKING_TEXT_ORDER_SQL if text_order else products.PRODUCT_RANKING_SQL
    assert_same(got, odd, sql, T, ["product", "category", "price", "min_price", "max_price", "avg_price"])
    _, exp = duck(odd, sql, T)
    assert _rank_groups([tuple(r) for r in got.collect()], 1, 2, 3) == _rank_groups(exp, 1, 2, 3)


def test_top_priced_and_top3(spark, odd):
    _, priced = duck(odd, products.PRICED_PRODUCTS_SQL + "SELECT product, category, price FROM priced", T)
    prices = sorted((p for _, _, p in priced if p is not None), reverse=True)
    top = rows_of(products.top_priced_products_job(spark, odd))
    assert len(top) == 20 and all(r[2] >= prices[19] for r in top)

    top3 = products.category_top3_products_job(spark, odd).collect()
    per = collections.defaultdict(list)
    for p in priced:
        per[p[1]].append(p[2])
    got = collections.defaultdict(list)
    for r in top3:
        got[r.category].append((r.price_rank, r.price))
    assert set(got) == set(per)
    for cat, vals in per.items():
        ordered = sorted(vals, key=lambda v: (v is None, -(v or 0)))[:3]
        mine = sorted(got[cat])
        assert [rk for rk, _ in mine] == list(range(1, len(ordered) + 1))
        assert [v for _, v in mine] == ordered


def test_running_values_with_ties(spark):
    df = spark.createDataFrame([("a", "c", "9"), ("b", "c", "5"), ("c", "c", "5"), ("d", "c", "1"),
                                ("e", "d", "80"), ("f", "d", "1200"), ("g", "d", None)],
                               "product string, category string, price string")
    num = {r.product: r for r in products.rank_products(df).collect()}
    assert [num[p].price_rank for p in "ad"] == [1, 4] and {num["b"].price_rank, num["c"].price_rank} == {2, 3}
    assert [num[p].min_price for p in "abcd"] == [9, 5, 5, 1]
    assert all(num[p].max_price == 9 for p in "abcd")
    assert abs(num["b"].avg_price - 19 / 3) < 1e-9 and abs(num["d"].avg_price - 5) < 1e-9
    assert num["f"].price_rank == 1 and num["g"].price_rank == 3 and num["g"].min_price == 80
    text = {r.product: r for r in products.rank_products(df, text_order=True).collect()}
    assert text["e"].price_rank == 1 and text["f"].price_rank == 2 and text["g"].min_price == "1200"
