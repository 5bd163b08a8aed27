"""A small synthetic dataset in which nearly every row is an edge case.

It covers nulls in all nullable columns, duplicate rows, ties, boundary dates, special characters,
and points on borders, in polygon holes and at the coordinate limits.
"""

import random
from datetime import date, datetime, timedelta
from functools import cache

from editpulse.sources.schemas import BOUNDS, COUNTERS
from tests.tables import (
    make_changeset,
    make_country,
    make_member,
    make_rectangle,
    stat,
    version,
)

COUNTRIES = [
    make_country(
        "Westland", "Africa", make_rectangle(0, 0, 10, 10), make_rectangle(2, 2, 4, 4)
    ),
    make_country('Eastland, "the Fair"', "Africa", make_rectangle(10, 0, 20, 10)[::-1]),
    make_country("Île Enclavée", "Europe", make_rectangle(2, 2, 3, 3)),
    make_country("Claimant", "Asia", [(8, 8), (14.5, 8), (14.5, 14.5), (8, 8)]),
    make_country(
        "Dateline",
        "Oceania",
        make_rectangle(175, -5, 180, 5),
        make_rectangle(-180, -5, -175, 5),
    ),
]

PLACES = [
    *((5 + step / 2**12, 5 + step * step / 2**14) for step in range(5)),
    *[
        (10, 5),
        (10, 10),
        (0, 0),
        (2, 2),
        (2.5, 2.5),
        (3.5, 3.5),
        (9, 8.5),
        (12, 12),
        (15, 3),
    ],
    *[(180, 0), (-180, 5), (-60, -30), (5, 90), (5, -90), (20.000001, 5)],
]

TEXTS = [
    None,
    "",
    " ",
    "Mappers",
    "Mappers ",
    'The "A", B',
    "line\nbreak",
    "地図会",
    "]",
    "a\\b[",
]
GENDERS = [None, "", "Female", "FEMALE", "male", "male ", "FÉMININ", 'said "no", twice']
HASHTAGS = ["#aid", "#AID", " #aid ", "", "#café", "#café", "#task-1", "\t#aid"]
EDITORS = [None, "", " Sketcher 1", "Sketcher 2.0", "sketcher", "Plotter/1 (en)"]
ELEMENT_TAGS = [
    {},
    {},
    {"building": ""},
    {"Building": "yes", "building:levels": "2"},
    {"highway": "path", "amenity": "bench", "building": "yes"},
    {"amenity": "school", "name": "Made-up School"},
]

TIMESTAMPS = [
    datetime(2014, 12, 31, 23, 30),
    datetime(2015, 1, 1),
    datetime(2021, 6, 30, 23, 30),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 16, 11),
    datetime(2024, 7, 1),
    datetime(2024, 10, 20, 20),
]
TIME_GAPS = [
    timedelta(seconds=s) for s in (0, 0, 0.5, 1800, 3600, 3600.000001, 7200, 10_900)
]
DAYS = [
    *(date(2018, 1, day) for day in (1, 2)),
    *(
        date(year, month, 1)
        for year, month in [(2021, 6), (2021, 7), (2023, 9), (2023, 10)]
    ),
    *(
        date(year, 1, 1) - timedelta(offset)
        for year in (2023, 2024)
        for offset in (0, 1)
    ),
    *(
        date(2024, *day)
        for day in [(6, 30), (7, 1), (8, 17), (8, 18), (9, 30), (10, 1), (10, 20)]
    ),
]
ACCOUNTS = [1, 1, 1, 1, 2, 3, 4, 5, 2**62]


@cache
def tables() -> dict[str, list[dict]]:
    pick = random.Random(7).choice

    def random_member(uid: int, chapter_id: int | None) -> dict:
        return make_member(
            uid,
            chapter_id,
            **{name: pick(TEXTS) for name in ("chapter", "city", "university")},
            country=pick([None, "Westland", "Île Enclavée", "westland"]),
            chapter_lon=pick([None, 5.0, 170.0]),
            chapter_lat=pick([None, 5.0, -3.0, 5.0]),
            gender=pick(GENDERS),
        )

    def random_changeset(changeset_id: int | None) -> dict:
        hashtags = pick(
            [None, *(";".join(pick(HASHTAGS) for _ in range(n)) for n in (1, 4))]
        )
        tags = {"hashtags": hashtags, "created_by": pick(EDITORS)}
        row = make_changeset(
            changeset_id,
            pick([None, 99, *ACCOUNTS]),
            *pick(PLACES[:5] * 4 + PLACES),
            reach=pick([0, 2**-10, 2**-10, 1, 8]),
            created_at=pick(TIMESTAMPS) + pick(TIME_GAPS),
            closed_at=pick([None, TIMESTAMPS[-1]]),
            num_changes=pick(range(5)),
            tags={key: value for key, value in tags.items() if value is not None},
        )
        bbox_edge_cases = [
            dict.fromkeys(BOUNDS),
            {"max_lat": None},
            {"min_lon": -180, "max_lon": 179.9},
        ]
        return row | pick([{}] * 15 + bbox_edge_cases)

    def random_element_version(
        element_type: str, element_id: int, version_number: int
    ) -> dict:
        visible = pick([True, True, True, False])
        lon, lat = (
            pick([*PLACES, (None, 5)])
            if visible and element_type == "node"
            else (None, None)
        )
        return version(
            element_id,
            pick(range(330)),
            version_number,
            element_type=element_type,
            visible=visible,
            uid=pick([None, 99, *ACCOUNTS]),
            edited_at=pick(TIMESTAMPS),
            lon=lon,
            lat=lat,
            tags=pick(ELEMENT_TAGS),
        )

    def random_snapshot_row() -> dict:
        uid = pick(ACCOUNTS)
        row = stat(
            uid,
            pick(DAYS) - timedelta(pick([0, 0, pick(range(90))])),
            *pick(PLACES),
            reach=pick([0, 2**-10, 7]),
            **{name: pick(range(3)) for name in COUNTERS},
            tools=pick([None, {}, {"": 1}, {"Sketcher": 2, "sketcher": 0}]),
            hashtags=pick(
                [None, [], [pick(HASHTAGS) for _ in range(pick(range(1, 7)))]]
            ),
            km_to_university=pick([None, 0.0, 1.5, 1.5, pick(range(9000)) / 7]),
            ds=pick(["2023-12-11", "2024-06-09", "2024-06-09", *["2024-10-20"] * 5]),
        )
        row |= random_member(uid, pick([None, 10, 11, 12]))
        return row | pick([{"centroid": None}, *[{}] * 9])

    def random_feed_record(seq: int) -> dict:
        invalid_fields = [
            {"created_at": None},
            {"num_changes": None},
            {"num_changes": -1},
        ]
        invalid_fields += [{"min_lat": 91, "max_lat": 92}, {"min_lon": 9, "max_lon": 8}]
        row = random_changeset(pick([None, *range(290, 320)])) | pick(
            [{}] * 12 + invalid_fields
        )
        return row | {"seq": seq, "received_at": pick(TIMESTAMPS)}

    def random_member_update(seq: int) -> dict:
        row = random_member(pick(range(1, 8)), pick([None, 10, 11]))
        return row | {
            "seq": seq,
            "pulled_at": pick(TIMESTAMPS),
            "removed": pick([True, False, False]),
        }

    membership_keys = [
        (1, 10),
        (1, 11),
        (2, None),
        (3, 10),
        (3, None),
        (4, 12),
        (6, 10),
        (2**62, 11),
    ]
    rows_by_table = {
        "members": [random_member(*key) for key in membership_keys],
        "planet_history": [
            random_element_version(element_type, element_id, version_number)
            for element_type in ("node", "way", "relation")
            for element_id in range(80)
            for version_number in pick([[1], [1, 2], [1, 2, 3, 4], [2, 3], [1, 3]])
        ],
        "daily_stats": [random_snapshot_row() for _ in range(700)],
        "changeset_feed": [random_feed_record(seq) for seq in range(150)],
        "member_updates": [random_member_update(seq) for seq in range(30)],
    }
    rows_by_table = {name: rows + rows[::7] for name, rows in rows_by_table.items()}
    rows_by_table["changesets"] = [
        random_changeset(changeset_id) for changeset_id in range(300)
    ]
    for rows in rows_by_table.values():
        random.Random(1).shuffle(rows)
    return rows_by_table | {"countries": COUNTRIES}
