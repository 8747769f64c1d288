"""Time bounds in any zone, repeated runs, and copies that land in the wrong order."""

from __future__ import annotations

import json
import os
import time

import pytest

from pluvio.plans import marts, observe
from pluvio.session import ensure_utc


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_bounds_do_not_depend_on_the_machine(spark, small_dir, zone, monkeypatch):
    def answers():
        return (marts.forecast_next24h(spark, small_dir).count(),
                observe.freshness(spark, small_dir).first()["age_minutes"],
                sorted(r["current_rows"] for r in observe.health_raw(spark, small_dir).collect()))

    utc = answers()
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        assert answers() == utc
    finally:
        monkeypatch.undo()
        time.tzset()


def _land(base, root, day, text):
    name = f"current/city=nebelhafen/year=2030/month=06/day={day}/hour=12/nebelhafen_203006{day}T120100Z.json"
    path = base / root / name
    os.makedirs(path.parent)
    path.write_text(text)
    return f"{root}{name}"


def test_folders_are_listed_in_few_tasks(spark, tmp_path):
    ensure_utc(spark)
    for n in range(100):
        os.makedirs(tmp_path / f"city={n}")
        (tmp_path / f"city={n}" / "lines.txt").write_text("{}")
    spark.sparkContext.setJobGroup("listing", "")
    try:
        assert spark.read.text(str(tmp_path)).count() == 100
        status = spark.sparkContext.statusTracker()
        jobs = [status.getJobInfo(job) for job in status.getJobIdsForGroup("listing")]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(status.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds
               if status.getStageInfo(stage)) <= 64
