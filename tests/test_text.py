from pyspark.sql import functions as F

from ferrule.functions import text as T


def _one(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_normalize_sku_examples(spark):
    # "1с_" below uses a Cyrillic с; "1C_" a Latin C.
    got = _one(spark, T.normalize_sku, [" erp-ab_12 ", "1с_x__y", "1C_x", "OLD-ART-5", "erp_7", "ART-", "", "  ", None])
    assert got == ["AB-12", "X-Y", "1C-X", "ART-5", "ERP-7", None, None, None, None]


def test_normalize_sku_unicode_space_and_case(spark):
    got = _one(spark, T.normalize_sku, [" art-x ", "\x1cerp-Z\x1f", "Old-a"])
    assert got == ["X", "Z", "A"]


def test_normalize_name_examples(spark):
    got = _one(spark, T.normalize_name, ["  ЗАМОК   дверной ", "FAN IP65 A mIxed", "USB-C 3D", "", "  ", None, "A B"])
    assert got == ["Замок дверной", "Fan Ip65 A mIxed", "Usb-c 3d", None, "", None, "A B"]


def test_normalize_category_examples(spark):
    got = _one(
        spark,
        T.normalize_category,
        ["Fan grille", "Решетки для вентиляторов", "Grille", "Terminal Block", "Contactor", "IZGARASI", "", " ", None],
    )
    assert got == [
        "вентиляторы",
        "вентиляторы",
        "решетки для вентиляторов",
        "промышленная фурнитура",
        "уплотнители",
        "izgarasi",
        "other",
        "",
        "other",
    ]


def test_pack_specifications(spark):
    import datetime
    import json

    df = spark.createDataFrame(
        [("Main", "5", "", datetime.date(2024, 3, 20)), (None, None, None, datetime.date(2024, 3, 20))],
        "warehouse string, quantity string, operation_type string, load_date date",
    )
    got = [json.loads(r.s) for r in df.select(T.pack_specifications(["warehouse", "quantity", "operation_type", "load_date"]).alias("s")).collect()]
    assert got == [{"warehouse": "Main", "quantity": "5", "load_date": "2024-03-20"}, {"load_date": "2024-03-20"}]
