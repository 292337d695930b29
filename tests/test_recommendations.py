"""Recommendations keep to a client's taste; product pairs match brute force, very large invoices included."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cityflow.plans import recommendations
from cityflow.plans.report_sql import PRODUCTS_BOUGHT_TOGETHER_SQL
from tests.compare import assert_same
from tests.conftest import data_root, duck


def test_recommendations_keep_to_the_clients_taste(spark, monkeypatch):
    draw = random.Random(1)
    rows = [(f"c{g}{i}", f"p{g}{p}") for g in range(2) for i in range(200) for p in draw.sample(range(40), 10)]
    table = spark.createDataFrame(rows + rows[:50], "client_id string, stock_code string")
    got = recommendations.recommend(table).collect()
    assert len(got) == 400 * 5 and not {(r.client_id, r.stock_code) for r in got} & set(rows)
    assert sum(r.client_id[1] == r.stock_code[1] for r in got) >= 0.95 * len(got)
    monkeypatch.setattr(recommendations, "PRODUCTS_AT_ONCE", 30)
    blocks = recommendations.recommend(table).collect()
    same = {tuple(r)[:3] for r in got} & {tuple(r)[:3] for r in blocks}
    assert len(blocks) == len(got) and len(same) >= 0.99 * len(got)


def test_recommendations_of_clients_with_few_products_left(spark):
    rows = [("all", p) for p in "abcdefg"] + [("most", p) for p in "abcde"] + [("one", "a")]
    got = recommendations.recommend(spark.createDataFrame(rows, "client_id string, stock_code string")).collect()
    assert Counter(r.client_id for r in got) == Counter({"most": 2, "one": 5})
    assert recommendations.recommend(spark.createDataFrame([], "client_id string, stock_code string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_of_invoices(spark, folder):
    tables = str(data_root() / folder)
    got = defaultdict(list)
    for r in recommendations.product_recommendations(spark, tables).collect():
        got[r.client_id].append((r.recommendation_rank, r.stock_code, r.score))
    bought = defaultdict(set)
    for client, code in duck(tables).sql("SELECT _c0, StockCode FROM invoice_lines WHERE _c0 IS NOT NULL AND StockCode IS NOT "
                                         "NULL AND InvoiceNo IS NOT NULL AND InvoiceNo NOT LIKE 'C%'").fetchall():
        bought[client].add(code)
    products = set().union(*bought.values())
    assert set(got) == set(bought)
    for client, rows in got.items():
        ranks, codes, scores = zip(*sorted(rows))
        assert ranks == (1, 2, 3, 4, 5) and len(set(codes)) == 5 and set(codes) <= products - bought[client]
        assert list(scores) == sorted(scores, reverse=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_bought_together_match_their_sql(spark, folder):
    tables = str(data_root() / folder)
    assert_same(recommendations.products_bought_together(spark, tables), duck(tables), PRODUCTS_BOUGHT_TOGETHER_SQL)


@pytest.mark.parametrize(("least", "large"), [(2, 1000), (2, 6), (3, 5), (1, 4)])
def test_pairs_of_very_large_invoices(spark, least, large):
    draw = random.Random(2)
    baskets = {i: set(draw.sample(range(60), draw.choice([1, 2, 4, 5, 6, 9, 50]))) for i in range(40)}
    baskets["all"] = set(range(300))
    rows = [(str(i), f"p{p:03}") for i, basket in baskets.items() for p in basket]
    got = recommendations.bought_together(spark.createDataFrame(rows + rows[:99], "invoice string, product string"), least, large)
    times = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    want = {(f"p{a:03}", f"p{b:03}", n) for (a, b), n in times.items() if n >= least}
    found = got.select("product_a", "product_b", "invoices_together").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
