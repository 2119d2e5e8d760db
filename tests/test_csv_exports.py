"""Loading from CSV exports. All lines are made up for the tests."""

import json

import pytest

from tests import fixtures as fx
from tillroll.plans.star import build_star_schema

PRODUCTS = '''product_id,name,category,price
1,Lamp,Toys,10.0
2,"Desk, ""wide""",Toys,25.50
3,"two
lines",Toys,4.25
4,NA,Toys,9.0
5,Na,"null",3.0
6,Kite,Toys,cheap
7,Cup
'''
CUSTOMERS = """customer_id,name,city,state,join_date,segment
1, Ann ,Akron,Ohio,2023-01-01,Basic
2,Bob,Provo,Utah,2024-06-31,Basic
3,Cy,"n/a",Ohio,2025-04-10,Gold
"""
SALES = """transaction_id,product_id,customer_id,quantity,transaction_date,received_at
1,1,1,2,2024-12-15,2025-01-01T00:00:00.000001Z
2,2,1,1,2025-03-31,2025-04-01T00:00:00Z
3,3,1,-4,2024-12-31,2025-01-01T00:00:00Z
4,4,1,1,2024-12-31,2025-01-01T00:00:00Z
5,1,2,1,2024-12-31,2025-01-01T00:00:00Z
6,1,1,two,2024-12-31,2025-01-01T00:00:00Z
"""


@pytest.fixture()
def exports(tmp_path):
    for name, text in (("products", PRODUCTS), ("customers", CUSTOMERS), ("transactions", SALES)):
        (tmp_path / f"{name}.csv").write_text(text)
    return str(tmp_path)


def test_the_quarantine_holds_every_version_of_a_rejected_sale(spark):
    sales = fx.sales(spark, [(1, 1, 1, 2, "2024-12-15"), (1, 1, 1, 3, "2024-12-15"), (2, 1, 1, 1, "2024-12-15")])
    rows = build_star_schema(fx.products(spark), fx.customers(spark), sales).quarantine.collect()
    assert {(r.table_name, r.id, r.reason, json.loads(r.row)["quantity"]) for r in rows} == {("transactions", 1, "several_versions", n) for n in (2, 3)}
