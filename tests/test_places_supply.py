import pytest
from tideline.plans.supply import scores


def test_basket_score_example(spark):
    # Two pieces of caliber 200/400 scoring 3, plus 400 g without a score.
    items = spark.createDataFrame(
        [("o1", "box", "piece", 2.0, "200/400", "Bar", None, None),
         ("o1", "box", "g", 400.0, None, "Unknown", None, None)],
        "order_id string, sale_type string, portion_unit string, portion_quantity double, caliber string, "
        "product_name string, method string, preparation string")
    table = spark.createDataFrame([(" bar ", "Note Nageoire", 3.0)], "product string, type string, score double")
    row = scores.basket_scores_of(items, table).collect()[0]
    assert row.product_score == 1.8
    assert row.method_score is None and row.total_score is None
