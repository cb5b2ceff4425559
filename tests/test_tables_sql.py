"""Batch jobs compared with the same result stated in SQL."""

import pytest

from eventide.plans import items, orders, words
from compare import assert_same, data_dir

CASES = [
    (orders.order_table_load, orders.ORDER_TABLE_LOAD_SQL),
    (orders.order_product_lines, orders.ORDER_PRODUCT_LINES_SQL),
    (orders.product_quantity_totals, orders.PRODUCT_QUANTITY_TOTALS_SQL),
    (orders.top_products, orders.TOP_PRODUCTS_EXPORT_SQL),
    (words.batch_word_count, words.BATCH_WORD_COUNT_SQL),
    (words.sql_word_count, words.SQL_WORD_COUNT_SQL),
    (words.line_tokens, words.LINE_TOKENS_SQL),
    (words.running_word_count_batch, words.RUNNING_WORD_COUNT_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (items.item_parity_split, items.ITEM_PARITY_SPLIT_SQL),
    (items.item_char_explode, items.ITEM_CHAR_EXPLODE_SQL),
    (items.item_parity_join_batch, items.ITEM_PARITY_JOIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert assert_same(job(spark, base), base, sql) > 0
