"""Tests for report jobs on small inputs with hand-computed expected values."""

from datetime import date, datetime

from editpulse import jobs
from tests.tables import (
    make_changeset,
    make_country,
    make_member,
    make_rectangle,
    stat,
    version,
    write_tables,
)


def result(job, spark, data_dir, options=None, **tables) -> list[tuple]:
    rows = job(spark, write_tables(data_dir, **tables), **(options or {})).collect()
    return sorted(map(tuple, rows), key=str)


def test_period_report(spark, tmp_path):
    rows = [
        stat(1, date(2023, 12, 31), new_features=50),
        stat(
            1, date(2024, 1, 1), new_features=1500, new_buildings=1200, new_highways=100
        ),
        stat(
            2, date(2024, 8, 17), chapter_id=11, edited_features=7, edited_amenities=3
        ),
        stat(3, date(2024, 8, 18), chapter_id=12),
        stat(3, date(2024, 8, 19), chapter_id=12),
        stat(4, centroid=None),
    ]
    lines = result(
        jobs.period_report, spark, tmp_path, {"min_days": 2}, daily_stats=rows
    )
    assert [text for _, text in lines] == [
        "From 2024-01-01 through 2024-08-17",
        "Mappers: 2 of 3 ever",
        "Chapters: 2 of 3 ever",
        "First-time mappers: 1",
        "Mappers with 2 days or more: 1 of 2",
        "Buildings: 1,200 new, 0 edited",
        "Highways: 100 new, 0 edited",
        "Amenities: 0 new, 3 edited",
        "Other: 201 new, 4 edited",
    ]


def test_snapshot_quality_checks(spark, tmp_path):
    violations = {
        "no_centroid": {"centroid": None},
        "centroid_outside_box": {"min_lon": 5.0005},
        "no_chapter": {"chapter_id": None},
        "wrong_sample_size": {"total_changesets": 2},
        "more_tools_than_changesets": {"tools": {"Sketcher": 1, "Plotter": 1}},
        "part_exceeds_whole": {"deleted_nodes": 1},
        "wrong_distance": {"km_to_university": 0.002},
        "day_after_snapshot": {},
    }
    days = {
        check: date(2024, 10, day) for day, check in enumerate(violations, start=14)
    }
    valid_values = {"km_to_university": 0.0}
    rows = [
        stat(**valid_values),
        *(stat(day=days[x], **valid_values | violations[x]) for x in violations),
    ]
    actual = result(jobs.snapshot_quality_checks, spark, tmp_path, daily_stats=rows)
    assert actual == [
        ("2024-10-20", check, 9, 1, days[check]) for check in sorted(violations)
    ]


def test_member_share_by_country(spark, tmp_path):
    tables = {
        "countries": [
            make_country("Westland", "Africa", make_rectangle(0, 0, 10, 10)),
            make_country("Eastland", "Africa", make_rectangle(10, 0, 20, 10)),
        ],
        "members": [make_member(1, 10), make_member(1, 11)],
        "changesets": [
            make_changeset(1, uid=1, num_changes=30),
            make_changeset(2, uid=2, num_changes=60, lon=10.0),
            make_changeset(3, uid=None, num_changes=10),
            make_changeset(4, uid=1, num_changes=0, created_at=datetime(2023, 1, 1)),
            make_changeset(5, uid=1, lon=50.0),
        ],
    }
    assert result(jobs.member_share_by_country, spark, tmp_path, **tables) == [
        ("EAS", 2024, 1, 1, 60, 0, 0, 0, 0.0),
        ("WES", 2023, 1, 1, 0, 1, 1, 0, None),
        ("WES", 2024, 2, 3, 100, 1, 1, 30, 0.3),
    ]


def test_campus_surroundings(spark, tmp_path):
    """0.1 degrees of latitude is 11.1 km. The campus is the location shared by two of three members."""
    members = [
        make_member(1),
        make_member(2),
        make_member(3, chapter_lat=40.0),
        make_member(4, 11, chapter_lat=5.4),
    ]
    edit_locations = [
        (1, 5.0),
        (4, 5.2),
        (8, 4.8),
        (8, 4.9),
        (None, 5.0),
        (9, 4.7),
        (3, 40.0),
    ]
    changesets = [
        make_changeset(id, uid, lat=lat) for id, (uid, lat) in enumerate(edit_locations)
    ]
    actual = result(
        jobs.campus_surroundings,
        spark,
        tmp_path,
        members=members,
        changesets=changesets,
    )
    assert actual == [(10, 5, 1, 1, 3, 1), (11, 1, 1, 0, 0, 0)]


def test_chapter_engagement(spark, tmp_path):
    """The latest changeset, by a non-member, is on 31 March, so the 90-day window starts on 2 January."""
    members = [
        make_member(1),
        make_member(1),
        make_member(2),
        make_member(3),
        make_member(3, 11),
    ]
    created_at_by_uid = {
        1: datetime(2024, 1, 2),
        2: datetime(2024, 1, 1, 23),
        9: datetime(2024, 3, 31),
    }
    changesets = [
        make_changeset(uid, uid, created_at=created_at)
        for uid, created_at in created_at_by_uid.items()
    ]
    actual = result(
        jobs.chapter_engagement, spark, tmp_path, members=members, changesets=changesets
    )
    assert actual == [(10, 3, 1, 1, 1, date(2024, 1, 2)), (11, 1, 0, 0, 1, None)]


def test_member_tag_changes(spark, tmp_path):
    history = [
        version(
            1, 1, 1, uid=None, tags={"building": "yes", "name": "Mill", "note": ""}
        ),
        *[version(1, 2, 2, tags={"building": "Yes", "name": "Mill", "levels": ""})] * 2,
        version(1, 3, 4, tags={}),
        version(1, 4, 5, uid=9),
        version(1, 5, 6, visible=False, tags={}),
        version(1, 6, 7),
        version(1, 7, 2, element_type="node"),
    ]
    tables = {"planet_history": history, "members": [make_member()]}
    assert result(jobs.member_tag_changes, spark, tmp_path, **tables) == [
        (2024, "building", "altered", 1, 1, 1),
        (2024, "levels", "added", 1, 1, 1),
        (2024, "note", "removed", 1, 1, 1),
    ]


def test_map_state_extract(spark, tmp_path):
    restored = [
        version(1, 1, 1),
        version(1, 2, 2, visible=False),
        version(1, 3, 3, uid=None),
    ]
    deleted = [version(2, 1, 1), version(2, 2, 2, visible=False)]
    after_cutoff = version(3, 5, 5, visible=False, edited_at=datetime(2024, 8, 18))
    history = [*restored, *restored, *deleted, version(3, 4, 4), after_cutoff]
    data_dir = write_tables(
        tmp_path, planet_history=history, members=[make_member(), make_member(1, 11)]
    )
    for _ in range(2):
        state_df = jobs.map_state_extract(spark, data_dir, output=str(tmp_path))
    result_df = state_df.select(
        "id", "element_version", "versions", "last_by_member", "created_by_member"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 3, 3, False, True),
        (3, 4, 1, True, None),
    ]
