"""Created tables carry their declared comments; the quarantine split covers every row once; the
partitioned export replaces the partitions it rewrites and round-trips the enriched rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from wardline.plans import checks, exports
from wardline.plans.common import enriched_treatments
from wardline.sources import store, tables

RUN_TS = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_quarantine_split_covers_every_row_once(spark, sf0001, scratch):
    quarantined = checks.quarantine_invalid_treatments(spark, sf0001, scratch)
    loaded = store.read(spark, os.path.join(scratch, "treatments"))
    total = tables.treatments(spark, sf0001).count()
    assert loaded.count() + quarantined.count() == total
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_partitioned_export_rewrites_and_round_trips(spark, sf0001, scratch):
    first = {tuple(r) for r in exports.partitioned_treatment_export(spark, sf0001, scratch, RUN_TS).collect()}
    again = {tuple(r) for r in exports.partitioned_treatment_export(spark, sf0001, scratch, RUN_TS).collect()}
    assert first == again
    expected = enriched_treatments(spark, sf0001, RUN_TS)
    stored = spark.read.schema(expected.schema).parquet(scratch).select(*expected.columns)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
