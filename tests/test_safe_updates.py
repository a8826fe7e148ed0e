"""Tables keep every row over repeated loads and survive failed writes; models
and metadata parsing hold on inputs that broke them once."""

import datetime as dt
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from farelens.functions.metadata import meta_shape
from farelens.operators.components import connected_components
from farelens.plans.event_audit import ingest_events
from farelens.plans.lake import publish, read_current
from farelens.plans.models import assignment_propensity_model
from farelens.sources.schemas import SCHEMAS
from farelens.streaming.sinks import read_keyed, upsert


def _event(number, received):
    when = dt.datetime(2025, 6, 2, 10)
    row = {"_id": f"{number:024x}", "booking_id": "BK1", "driver_id": 1, "event_name": "map_open", "event_time": when, "meta_data": "{}",
           "received_at": received}
    return tuple(row[f.name] for f in SCHEMAS["booking_impression"])


def test_loads_of_one_day_add_up(spark, scratch):
    table = f"{scratch}/events"
    noon = dt.datetime(2025, 6, 2, 12)
    loads = [[_event(1, noon)], [_event(2, noon), _event(2, noon)], [_event(1, noon), _event(3, noon + dt.timedelta(days=1))]]
    for load in loads + loads:
        ingest_events(spark.createDataFrame(load, SCHEMAS["booking_impression"]), table)
    assert sorted(int(r._id, 16) for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def _break_newest(folder):
    """Leave a pointer behind as a writer that died before its commit would."""
    os.makedirs(f"{folder}/{99:012d}/_temporary/0")


def test_failed_pointer_write_keeps_the_last_version(spark, scratch):
    publish(spark.range(3), f"{scratch}/t")
    _break_newest(f"{scratch}/t/_current")
    assert read_current(spark, f"{scratch}/t").count() == 3
    publish(spark.range(5), f"{scratch}/t")
    assert read_current(spark, f"{scratch}/t").count() == 5


def test_failed_pointer_write_keeps_keyed_rows(spark, scratch):
    rows = spark.range(20).withColumn("n", F.lit(1))
    upsert(rows, f"{scratch}/k", ["id"])
    _break_newest(f"{scratch}/k/_buckets")
    assert read_keyed(spark, f"{scratch}/k").count() == 20
    upsert(rows.filter("id < 5").withColumn("n", F.lit(2)), f"{scratch}/k", ["id"])
    assert read_keyed(spark, f"{scratch}/k").agg(F.sum("n")).first()[0] == 25


def test_model_runs_after_an_observation(spark, sf001):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    scores = [r.score for r in assignment_propensity_model(spark, sf001).collect()]
    assert scores and all(0 < s < 1 for s in scores)


def test_text_after_a_json_value_is_invalid(spark):
    texts = ['{"pf":0} x', '{"pf":0}', ' {"pf":0} ', "{},{}", "", "null", "[1,2]", '{"a":1,"a":2}', None]
    shapes = [r.s for r in spark.createDataFrame([(t,) for t in texts], "t string").select(meta_shape(F.col("t")).alias("s")).collect()]
    assert shapes == ["invalid", "object", "object", "invalid", "invalid", "null", "array", "invalid", "null_field"]


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1000)] + [(5000, 5001), (5001, 5000), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(1001)} | {5000: 5000, 5001: 5000}
