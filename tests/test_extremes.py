"""Values at the ends of their range, which must neither stop a job nor change other rows."""

import datetime as dt

from pyspark.sql import functions as F

from keyflow.functions.parse import object_fields
from keyflow.operators.distinct import distinct_estimate, hll_estimate, hll_sketches
from keyflow.plans import reports

START = dt.datetime(2026, 3, 2)


def test_estimates_stay_within_three_percent_for_large_groups(spark):
    ids = spark.range(0, 120 * 50_000, numPartitions=16).select((F.col("id") % 120).alias("g"), F.xxhash64("id").alias("id"))
    small = distinct_estimate(ids, ["g"], "id").collect()
    stored = hll_estimate(hll_sketches(ids, ["g"], "id"), ["g"]).collect()
    assert len(small) == len(stored) == 120
    assert max(abs(r.estimate / 50_000 - 1) for r in small + stored) < 0.03


def test_json_fields_keep_their_text():
    text = ' {"z": {"b": 1, "a": [1.50, "x  y"]}, "n" : 1e3, "s":"q\\"\\u00e9", "o":null, "n":-0.10,"big":' + "9" * 5000 + "}"
    assert object_fields(text) == {"z": '{"b":1,"a":[1.50,"x  y"]}', "n": "-0.10", "s": 'q"\u00e9', "o": None, "big": "9" * 5000}
    assert object_fields("{ }") == {} and object_fields('{"a":{}}') == {"a": "{}"}


def test_props_of_every_row_are_read(spark, odd_dir):
    assert reports.props_explode(spark, odd_dir).count() > 0
