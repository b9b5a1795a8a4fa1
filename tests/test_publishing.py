"""Datasets published by name: formats, labels, descriptions, reruns and failed writes."""

import uuid

import pytest

from wardline.plans import loads, publishing


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


def test_overwriting_again_adds_no_rows(spark, sf0001, database):
    first = sorted(publishing.overwrite_stored_table(spark, sf0001, database).collect())
    assert first == sorted(publishing.overwrite_stored_table(spark, sf0001, database).collect())
