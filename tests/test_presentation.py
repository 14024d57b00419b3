import datetime as dt

from geovisits.operators import presentation, spatial
from tests.fixtures import FEB, pings, places, ts


def test_labels_and_orders(spark):
    p = [(2, ts(1, 1), 0.0, 0.0, 1, FEB), (1, ts(1, 1), 0.0, 0.0, 1, FEB)]
    q = [(1, 0.0, 0.1, 1, FEB), (2, 0.0, 0.2, 1, dt.date(2024, 3, 1))]
    report = spatial.nearest_places(pings(spark, p), places(spark, q))
    labelled = presentation.label_report(report)
    assert labelled.columns[0] == "Идентификатор персоны" and labelled.columns[-1] == "Дата"
    top = presentation.order_by_position(spatial.top_n_nearest(pings(spark, p), places(spark, q), 2))
    assert [(r.person_id, r.rank) for r in top.collect()] == [(1, 1), (1, 2), (2, 1), (2, 2)]
    s = spark.createDataFrame([(1, 5, 0.9), (1, 4, 0.7), (0, 3, 1.0)], "person_id long, place_id long, score double")
    assert [r.place_id for r in presentation.order_recommendations(s).collect()] == [3, 4, 5]
