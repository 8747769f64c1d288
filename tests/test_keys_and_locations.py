"""Storage keys, slugs and location resolution."""

from __future__ import annotations

import datetime as dt

from pluvio.operators import extraction, locations


def test_storage_key_layout(spark):
    fetched = dt.datetime(2030, 6, 4, 10, 30, 0, 654321)
    df = spark.createDataFrame(
        [("r", "Port Selvam", "current", 200, "{}", fetched),
         ("r", "Varāgudi", "forecast", 200, "{}", fetched),
         ("r", "Port Selvam", "current", 200, "{}", fetched)],
        "run_id string, city string, endpoint string, http_status int, body string, "
        "fetched_at timestamp")
    keys = sorted(r["storage_key"] for r in extraction.storage_keys(df).collect())
    assert keys == [
        "raw/owm/current/city=port_selvam/year=2030/month=06/day=04/hour=10/"
        "port_selvam_20300604T103000Z.json",
        "raw/owm/forecast/city=varāgudi/year=2030/month=06/day=04/hour=10/"
        "varāgudi_20300604T103000Z.json",
    ]


def test_resolve_locations(spark):
    df = spark.createDataFrame([("New Testpur", "IN", None), ("Oldtown", "IN", "Oldtown West")],
                               "name string, country string, owm_query string")
    rows = {r["name"]: r for r in locations.resolve_locations(df).collect()}
    assert rows["New Testpur"]["slug"] == "new_testpur"
    assert rows["New Testpur"]["request"] == "New Testpur,IN"
    assert rows["Oldtown"]["query_name"] == "Oldtown West"
    assert [r["name"] for r in locations.resolve_locations(df, "oldTOWN").collect()] == ["Oldtown"]
    assert locations.resolve_locations(df, "nowhere").count() == 0


def test_stamp_keeps_fields(spark):
    import json
    fetched = dt.datetime(2030, 6, 29, 6, 0, 4, 123456)
    body = '{"a": {"b": [1, 2.5]}, "ingested_at": "old", "name": "API name"}'
    responses = spark.createDataFrame(
        [("r", "Testpur", "current", 200, body, fetched)] * 2,
        "run_id string, city string, endpoint string, http_status int, body string, "
        "fetched_at timestamp")
    registry = spark.createDataFrame([("Testpur", "IN", None)],
                                     "name string, country string, owm_query string")
    rows = extraction.stamp_payloads(responses, registry).collect()
    assert len(rows) == 1
    payload = json.loads(rows[0]["payload"])
    assert payload == {"a": {"b": [1, 2.5]}, "name": "API name",
                       "ingested_at": "2030-06-29T06:00:04.123456+00:00",
                       "pipeline_city_query": "Testpur"}
