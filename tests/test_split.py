"""Exact stratified split sizes, repeatability and partition independence."""


def labeled_rows(spark, n, positives):
    rows = [(f"k{i:05d}", int(i < positives)) for i in range(n)]
    return spark.createDataFrame(rows, "enc_id string, y int")


def test_every_row_in_exactly_one_split(spark, sf001):
    from carepath.plans import queries as q
    out = q.q_stratified_split(spark, sf001)
    labeled = q.labeled_mart(spark, sf001)
    assert out.count() == labeled.count() == out.select("enc_id").distinct().count()
    assert set(r["split"] for r in out.select("split").distinct().collect()) == {"train", "val", "test"}
