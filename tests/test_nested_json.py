from pathlib import Path

from geovisits.sources import nested_json
from tests.fixtures import FEB, ts


def test_documents_are_stored_compressed_and_read_back(spark, out_dir):
    row = (1, ts(3, 8), 0.1, 0.2, 5, FEB, 10, 0.03, 1)
    schema = "person_id long, ts timestamp_ntz, lat double, lon double, region_id long, month_start date, place_id long, distance double, rank int"
    nested_json.write_pairs(spark.createDataFrame([row] * 3, schema), f"{out_dir}/pairs")
    assert [tuple(r) for r in nested_json.read_pairs(spark, f"{out_dir}/pairs").collect()] == [row] * 3
    files = list(Path(out_dir, "pairs").glob("part-*"))
    assert files and all(f.name.endswith(".json.gz") for f in files)
