"""A five-order marketplace made up for the tests, covering the awkward cases.

o1 is delivered in the last second of its promised day, o2 has a padded status,
two reviews and a one-second-late handover, o3 has no delivery time and hands
over before approval, o4 is canceled without items, o5 has an unreadable
purchase time and an item of an unknown seller with an unreadable price.
"""

from __future__ import annotations

from supplyscore.settings import Settings
from supplyscore.sources.raw import RawTables

ORDER_COLS = (
    "order_id customer_id order_status order_purchase_timestamp order_approved_at "
    "order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date"
).split()
ORDERS = [
    ("o1", "c1", "delivered", "2017-01-10 23:50:00", "2017-01-11 00:10:00", "2017-01-12 10:00:00",
     "2017-01-20 23:59:59", "2017-01-20 00:00:00"),
    ("o2", "c2", " Delivered ", "2017-02-01 08:00:00", "2017-02-01 09:00:00", "2017-02-06 09:00:01",
     "2017-02-16 00:00:01", "2017-02-15 00:00:00"),
    ("o3", "c1", "delivered", "2018-01-05 10:00:00", "2018-01-06 10:00:00", "2018-01-04 10:00:00",
     None, "2018-01-25 00:00:00"),
    ("o4", "c2", "canceled", "2018-01-07 10:00:00", None, None, None, "2018-01-30 00:00:00"),
    ("o5", "c2", "shipped", "n/a", "2018-02-01 10:00:00", "2018-02-05 10:00:00", "2018-02-04 10:00:00",
     "2018-02-20 00:00:00"),
]
ITEM_COLS = "order_id order_item_id product_id seller_id shipping_limit_date price freight_value".split()
ITEMS = [
    ("o1", "1", "p1", "s1", "2017-01-12 10:00:00", "50.00", "5.00"),
    ("o1", "2", "p2", "s2", "2017-01-12 09:59:59", "15.00", "2.00"),
    ("o2", "1", "p3", "s3", "2017-02-06 09:00:00", "15.00", "3.00"),
    ("o3", "1", "p4", "s4", "2018-01-10 00:00:00", "14.00", "4.00"),
    ("o5", "1", "p1", "s5", None, "6.00", "1.00"),
    ("o5", "2", "p1", "sX", "2018-02-06 00:00:00", "abc", "0.00"),
]
REVIEW_COLS = (
    "review_id order_id review_score review_comment_title review_comment_message "
    "review_creation_date review_answer_timestamp"
).split()
REVIEWS = [
    ("r1", "o1", "5", None, None, "2017-01-21 00:00:00", "2017-01-22 00:00:00"),
    ("r2", "o2", "4", None, None, "2017-02-17 00:00:00", "2017-02-18 00:00:00"),
    ("r3", "o2", "1", None, "late, and \"broken\"", "2017-02-17 00:00:00", "2017-02-18 00:00:00"),
    ("r1", "o3", "3", None, None, "2018-01-26 00:00:00", "2018-01-27 00:00:00"),
]
PRODUCT_COLS = (
    "product_id product_category_name product_name_lenght product_description_lenght product_photos_qty "
    "product_weight_g product_length_cm product_height_cm product_width_cm"
).split()
PRODUCTS = [
    ("p1", "livros", "10", "100", "1", "500", "10", "10", "10"),
    ("p2", "rare_a", "10", "100", "1", " 1200 ", "10", "10", "10"),
    ("p3", "rare_b", "10", "100", "1", "1.5kg", "10", "10", "10"),
    ("p4", None, None, None, None, None, "10", "10", "10"),
]
SELLER_COLS = "seller_id seller_zip_code_prefix seller_city seller_state".split()
SELLERS = [(f"s{i}", f"0{i}000", f"city{i}", "sp") for i in range(1, 7)]
CUSTOMER_COLS = "customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state".split()
CUSTOMERS = [("c1", "u1", "01000", "Sao Paulo", "sp"), ("c2", "u2", "20000", "Rio", "rj")]
TRANSLATION_COLS = ["product_category_name", "product_category_name_english"]
TRANSLATION = [("livros", "books")]
PAYMENT_COLS = "order_id payment_sequential payment_type payment_installments payment_value".split()
PAYMENTS = [("o1", "1", "credit_card", "1", "72.00")]

FIXTURE_SETTINGS = Settings(category_overrides=(("rare_a", "rare_a_en"),))


def frame(spark, cols, rows):
    schema = ", ".join(f"{c} string" for c in cols)
    return spark.createDataFrame(rows, schema)


def five_orders(spark, **replace) -> RawTables:
    tables = {
        "purchase_orders": frame(spark, ORDER_COLS, ORDERS),
        "order_items": frame(spark, ITEM_COLS, ITEMS),
        "order_reviews": frame(spark, REVIEW_COLS, REVIEWS),
        "products": frame(spark, PRODUCT_COLS, PRODUCTS),
        "sellers": frame(spark, SELLER_COLS, SELLERS),
        "shop_customers": frame(spark, CUSTOMER_COLS, CUSTOMERS),
        "category_translation": frame(spark, TRANSLATION_COLS, TRANSLATION),
        "order_payments": frame(spark, PAYMENT_COLS, PAYMENTS),
    }
    tables.update(replace)
    return RawTables.from_frames(spark, **tables)
