import pytest

from retailspark.operators.segmentation import elbow

# Inertia curves with the k the elbow rule must choose.
CURVES = [
    ([100, 80, 60, 45, 35, 30, 28, 27, 26, 25], 7),
    ([200, 170, 143, 121, 104, 92, 80, 69, 58, 47], 7),
    ([664529.5198954025, 466028.2616076853, 356288.1337344104, 295577.86117329565, 266924.61340523657,
      249437.99099700275, 242715.77065293532, 139137.65738338124, 124541.91543760864, 116520.76974287428], 8),
    ([100, 60, 35, 25, 20, 18, 17, 16.5, 16, 15.8], 6),
    ([100, 80, 65, 55, 47, 40, 35, 32, 30, 28], 8),
    ([100, 50, 30, 25, 15, 14, 13.5, 13, 12.8, 12.6], 5),
    ([100, 40, 20, 18, 17, 16.5, 16.2, 16, 15.9, 15.8], 3),
    ([100, 90, 80, 70, 60, 50, 40, 30, 22, 15], 8),
    ([100, 85, 70, 55, 40, 35, 30, 28, 27.5, 27], 8),
    ([100, 50, 30, 28, 27, 26.5, 26, 25.8, 25.7, 25.6], 3),
    ([100, 40, 20, 19.5, 19.2, 19, 18.8, 18.7, 18.6, 18.5], 3),
    ([100, 90, 80, 70, 60, 50, 40, 30, 20, 10], 10),
    ([100, 70, 41, 14], 2),
]


def test_all_curves_in_one_pass(spark):
    rows = [(cid, k + 1, float(v)) for cid, (curve, _) in enumerate(CURVES) for k, v in enumerate(curve)]
    df = spark.createDataFrame(rows, "curve_id int, k int, inertia double")
    got = {r["curve_id"]: r["k"] for r in elbow(df).collect()}
    assert got == {cid: expected for cid, (_, expected) in enumerate(CURVES)}


def test_short_curve_is_an_error(spark):
    df = spark.createDataFrame([(0, 1, 10.0), (0, 2, 5.0)], "curve_id int, k int, inertia double")
    with pytest.raises(Exception):
        elbow(df).collect()
