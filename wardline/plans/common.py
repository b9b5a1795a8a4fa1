"""Inputs shared by the jobs: the three datasets read, typed and cleaned once per call."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import enrich
from wardline.session import resolve_run_ts
from wardline.sources import tables


def enriched_patients(spark: SparkSession, input_dir: str, run_ts: _dt.datetime | str | None = None) -> DataFrame:
    return enrich.enrich_patients(tables.patients(spark, input_dir), resolve_run_ts(spark, run_ts))


def enriched_treatments(spark: SparkSession, input_dir: str, run_ts: _dt.datetime | str | None = None) -> DataFrame:
    return enrich.enrich_treatments(tables.treatments(spark, input_dir), resolve_run_ts(spark, run_ts))


def cleaned_analysis(spark: SparkSession, input_dir: str, run_ts: _dt.datetime | str | None = None) -> DataFrame:
    return enrich.clean_analysis(tables.hospital_analysis(spark, input_dir), resolve_run_ts(spark, run_ts))
