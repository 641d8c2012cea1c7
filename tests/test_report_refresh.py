"""Reports kept up to date by deliveries, against a full run over the same feeds."""

from __future__ import annotations

import os
import random

import pytest

from crashlens.plans import report_refresh
from crashlens.plans.report_job import run_crash_report
from crashlens.plans.report_refresh import add_crashes, refresh_reports, stored_feeds
from crashlens.sinks.reports import read_report_lines
from tests.helpers import damages_df, persons_df, units_df


def made_up_feeds(crashes, seed):
    """Made-up rows of some crashes, with repeats and missing values."""
    rng, persons, units, damages = random.Random(seed), [], [], []
    for crash in crashes:
        for unit in range(1, rng.randint(2, 4)):
            units.append({"crash_id": crash, "unit_nbr": unit, "unit_desc_id": rng.choice(["MOTOR VEHICLE", "PEDALCYCLIST"]),
                          "veh_make_id": rng.choice(["NA", None, *"ABCDEFGH"]), "veh_color_id": rng.choice(["RED", "BLU", None]),
                          "veh_lic_state_id": rng.choice(["TX", "LA", "NA", None]), "veh_body_styl_id": rng.choice(["CAR", "VAN"]),
                          "contrib_factr_1_id": rng.choice(["UNSAFE SPEED", "UNDER INFLUENCE - ALCOHOL", None]),
                          "veh_dmag_scl_1_id": rng.choice(["DAMAGED 6", "DAMAGED 1 MINIMUM", None]),
                          "tot_injry_cnt": rng.choice([0, 1, 2, None]), "death_cnt": rng.choice([0, 1])})
            persons.append({"crash_id": crash, "unit_nbr": unit, "prsn_nbr": 1, "prsn_gndr_id": rng.choice(["MALE", "FEMALE"]),
                            "prsn_injry_sev_id": rng.choice(["KILLED", "NOT INJURED"]), "drvr_zip": rng.choice([75001, 75002, None]),
                            "prsn_ethnicity_id": rng.choice(["GROUP A", "GROUP B", None]),
                            "drvr_lic_type_id": rng.choice(["DRIVER LICENSE", "NA"]), "drvr_lic_state_id": rng.choice(["TX", "LA", None])})
        damages += [{"crash_id": rng.choice([str(crash), f" 0{crash}"]), "damaged_property": rng.choice(["FENCE", None])}] * rng.randint(0, 2)
    return persons + persons[:2], units + units[:2], damages


def frames(spark, feeds):
    return tuple(make(spark, rows) for make, rows in zip((persons_df, units_df, damages_df), feeds, strict=True))


def lines(spark, root):
    return sorted(map(tuple, read_report_lines(spark, root).collect()))


def test_refreshed_reports_equal_a_full_run(spark, tmp_path):
    store, root, full = (str(tmp_path / name) for name in ("store", "reports", "full"))
    first, second = made_up_feeds(range(100, 140), 1), made_up_feeds(range(130, 150), 2)
    first[2].append({"crash_id": "N/A", "damaged_property": "WALL"})
    add_crashes(spark, store, *frames(spark, first))
    refresh_reports(spark, store, root)
    run_crash_report(spark, *frames(spark, first), full)
    assert lines(spark, root) == lines(spark, full)

    settled = spark.createDataFrame([(n,) for n in range(125, 150)], "crash_id long")  # 125 to 129 are gone
    kept = [[row for row in rows if not str(row["crash_id"]).strip().lstrip("0").isdigit() or int(row["crash_id"]) < 125]
            for rows in first]
    run_crash_report(spark, *frames(spark, [a + b for a, b in zip(kept, second, strict=True)]), full)
    for _ in range(2):  # the same delivery again changes nothing
        add_crashes(spark, store, *frames(spark, second), settled)
        refresh_reports(spark, store, root)
        assert lines(spark, root) == lines(spark, full)
    for found, old, new in zip(stored_feeds(spark, store), kept, second, strict=True):
        assert found.count() == len(old) + len(new)


def test_a_stopped_delivery_or_refresh_changes_nothing(spark, tmp_path, monkeypatch):
    store, root = str(tmp_path / "store"), str(tmp_path / "reports")
    feeds = frames(spark, made_up_feeds(range(100, 110), 3))
    add_crashes(spark, store, *feeds)
    refresh_reports(spark, store, root)
    before = lines(spark, root)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(report_refresh, "report_counts", stop)
        add_crashes(spark, store, *frames(spark, made_up_feeds(range(105, 120), 4)))
    assert os.path.isdir(f"{store}/units/batch=1")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(report_refresh, "answers", stop)
        refresh_reports(spark, store, root)
    assert lines(spark, root) == before
    refresh_reports(spark, store, root)
    assert lines(spark, root) == before
    add_crashes(spark, store, *feeds)
    assert [found.count() for found in stored_feeds(spark, store)] == [feed.count() for feed in feeds]


def test_stored_rows_of_delivered_crashes_are_not_shuffled(spark, tmp_path):
    store, broadcast = str(tmp_path / "store"), "spark.sql.autoBroadcastJoinThreshold"
    feeds = frames(spark, made_up_feeds(range(100, 140), 5))
    add_crashes(spark, store, *feeds)
    delivered, before = spark.createDataFrame([(n,) for n in range(95, 120)], "number long"), spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        for feed, rows in zip(feeds, stored_feeds(spark, store, delivered), strict=True):
            assert len(rows.collect()) == feed.where("cast(trim(crash_id) as long) < 120").count() > 0
            plan = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
            assert "isFinalPlan=true" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set(broadcast, before)
