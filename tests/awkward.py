"""Generate a small synthetic e-commerce dataset with a high rate of edge cases.

Values are drawn from small pools, so ties, duplicates and boundary values are frequent, and many
are deliberately malformed. The data is skewed: one session accounts for about a third of the visit
log, and one user for about a third of the ad log.
"""

from random import Random

from shoptrail.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tests.builders import (
    NOON_MS,
    make_click,
    datetime_from_millis,
    make_record,
    make_visit,
)

_INVALID_DATES = [
    "",
    "2019/07/20",
    "2019-02-30",
    "2019-07-2",
    "2019-07-20 ",
    "2019-07-20\n",
]
_INVALID_TIMES = [
    "",
    "0000-00-00 00:00:00",
    "2019-07-22",
    "2019-07-22 12:00",
    "2019-07-22T12:00:01",
    "2019-07-22 24:00:00",
    "2019-07-22 12:00:60",
    "2019-07-22 12:00:01.5",
    "2019-06-31 12:00:00",
]
_MALFORMED_LINES = [
    None,
    "",
    ",,,,",
    "ts,area,city,user,ad",
    f"{NOON_MS},North,Alton,7",
    f"{NOON_MS},North,Alton,7,",
    f"{NOON_MS},North,Alton,7,,1",
    f"{NOON_MS};North;Alton;7;1",
    f"{NOON_MS}0,North,Alton,7,1",
    f" {NOON_MS // 10},North,Alton,7,1",
    "-5,North,Alton,7,1",
    "١٢٣,North,Alton,7,1",
]
_EDGE_CASE_ITEMS = ["", " 3", "03", "n/a", "é"]
_KEYWORDS = [
    "lamp",
    " Lamp ",
    "LAMP",
    "",
    "  ",
    "\tlamp",
    "Éclair",
    "éclair",
    "灯",
    "😀",
    "￮",
]
_WORDS = ["tea", "Tea", "a_1", "don't", "naïve", "灯", "😀", "-"]
_SEPARATORS = [
    " ",
    " ",
    "  ",
    "\t",
    "\n",
    "\v",
    "\f",
    "\r",
    ", ",
    "\u00a0",
    "\u3000",
    "\x85",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "user_visit_action": _with_duplicates(rng, _generate_visits(rng)),
        "user_info": _with_duplicates(rng, _generate_users(rng)),
        "product_info": _with_duplicates(rng, _generate_products(rng)),
        "city_info": _generate_cities(),
        "report_conditions": _generate_requests(rng),
        "ads_log": _with_duplicates(rng, _generate_ad_log(rng)),
        "blocked_users": [{"user_id": user} for user in ("3", "04", "20", "nobody")],
        "text_lines": _with_duplicates(rng, _generate_text_lines(rng)),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_visits(rng: Random) -> list[dict]:
    rows = []
    for i in range(150):
        session = rng.choice(["hot", "hot", "", f"s{i}", f"s{i}", f"s{i}"])
        user = 1 if session == "hot" else rng.choice([None, 99, *range(1, 15)])
        day = rng.choice([-8, -7, -2, -1, 0, 0, 1, 7, 8])
        second = day * 86_400 + rng.choice([0, 3_590, 43_190])
        page, last_order = 1, {}
        for _ in range(rng.choice([1, 2, 5, 12, 35])):
            row = make_visit(
                session, page, second, user_id=user, **_generate_action(rng, last_order)
            )
            row["city_id"] = rng.choice([None, 99, *range(8)])
            for column, invalid_values in (
                ("date", _INVALID_DATES),
                ("action_time", _INVALID_TIMES),
            ):
                if rng.random() < 0.03:
                    row[column] = rng.choice(invalid_values)
            rows.append(row)
            page = rng.choice([page % 8 + 1] * 4 + [page, rng.randint(1, 9), 70, -1])
            second += rng.choice([0, 0, 1, 1, 9, 10, 60, 61, 1_800, 1_801])
    return rows


def _generate_action(rng: Random, last_order: dict) -> dict:
    """Generate columns for one or two action types. Payments usually reuse ``last_order`` IDs."""

    def random_id_list() -> str | None:
        items = rng.choices(
            [*"112233456789", "12", *_EDGE_CASE_ITEMS], k=rng.randint(0, 5)
        )
        return ",".join(items) if rng.random() < 0.9 else None

    columns = {}
    for action_type in rng.choices("cccsopv", k=rng.choice([1, 1, 1, 2])):
        if action_type == "c":
            columns["click_category_id"] = rng.choice([None, -1, -2, *range(14)])
            columns["click_product_id"] = rng.choice([None, -1, -2, 99, *range(14)])
        elif action_type == "s":
            columns["search_keyword"] = rng.choice(_KEYWORDS)
        elif action_type == "o":
            last_order.update(
                category_ids=random_id_list(), product_ids=random_id_list()
            )
            columns.update({f"order_{field}": ids for field, ids in last_order.items()})
        elif action_type == "p":
            columns.update(
                {
                    f"pay_{field}": ids or random_id_list()
                    for field, ids in last_order.items()
                }
            )
    return columns


def _generate_users(rng: Random) -> list[dict]:
    accounts = [
        {
            "user_id": rng.randint(1, 13),
            "age": rng.choice([None, -1, 0, 19, 20, 20, 35, 50, 50, 51]),
            "professional": rng.choice([None, "cook", "Cook", " cook", "nurse"]),
            "gender": rng.choice([None, "", "F", "f", "M"]),
        }
        for _ in range(22)
    ]
    return [{"user_id": 1, "username": "walk-in", "age": 30}, *accounts]


def _generate_products(rng: Random) -> list[dict]:
    return [
        {
            "product_id": rng.randint(0, 12),
            "product_name": rng.choice(
                [None, "Kettle", "KETTLE", 'Lamp, "tall"', "Mug", "灯"]
            ),
            "extend_info": rng.choice([None, "own", "partner"]),
        }
        for _ in range(16)
    ]


def _generate_cities() -> list[dict]:
    names = ["Alton", "Alton", "Brig", "😀", "￮", "Alton", None, "Dale"]
    areas = ["North", "North", "North", "North", "North", "South", "West", None]
    return [
        {"city_id": city_id, "city_name": name, "area": area}
        for city_id, (name, area) in enumerate(zip(names, areas, strict=True))
    ]


def _generate_requests(rng: Random) -> list[dict]:
    def random_optional_filter(*values):
        return rng.choice([None, "", None, "", ",", *values])

    flows = [
        None,
        "",
        "1",
        "1,2,3,4,5,6,7",
        "2,3,2,3",
        "1,1,2",
        "3,,4,",
        "1, 2,3,4",
        "01,2,70,-1",
    ]
    return [
        {
            "condition_id": condition_id,
            "start_date": rng.choice([None, "", "2019-07-15", "2019-07-23"]),
            "end_date": rng.choice([None, "", "2019-07-22", "2019-07-29"]),
            "start_age": rng.choice([None, -1, 0, 20, 35]),
            "end_age": rng.choice([None, -1, 0, 30, 50]),
            "professionals": random_optional_filter("cook,,nurse", " cook"),
            "city": random_optional_filter("1,2,3", "01,99"),
            "gender": random_optional_filter("F", "M,f"),
            "keywords": random_optional_filter("amp,灯", " "),
            "category_ids": random_optional_filter("1,2,-2", "03,n/a"),
            "target_page_flow": flow,
        }
        for condition_id, flow in enumerate(flows)
    ]


def _generate_ad_log(rng: Random) -> list[dict]:
    users = ["", "04", " 5", "guest", *map(str, range(2, 24))]
    ads = ["1", "1", "2", "10", " 1", 'a"\\', "x:1", "1,extra"]
    gaps = [
        0,
        1,
        1_000,
        10_000,
        10_001,
        59_999,
        MINUTE_MS,
        30 * MINUTE_MS,
        30 * MINUTE_MS + 1,
    ]
    delays = [
        0,
        0,
        0.5,
        -1,
        1_999,
        2_000,
        11 * MINUTE_MS,
        11 * MINUTE_MS + 0.5,
        HOUR_MS,
        DAY_MS,
    ]
    start_offsets = [
        0,
        0,
        12 * HOUR_MS - 10_000,
        DAY_MS,
        3 * DAY_MS - 1,
        5 * DAY_MS,
        6 * DAY_MS,
    ]
    end_ms = NOON_MS + 6 * DAY_MS + HOUR_MS

    rows = [make_record(line, end_ms) for line in _MALFORMED_LINES]
    for _ in range(150):
        user, ad = rng.choice(["1", *rng.sample(users, 2)]), rng.choice(ads)
        ts = NOON_MS + rng.choice(start_offsets)
        for _ in range(rng.randint(1, 9)):
            area = rng.choice(["North", "North", "north", ""])
            city = rng.choice(["Alton", "Alton", "Alton:x", ""])
            rows.append(
                make_click(
                    user, ad, ts, min(ts + rng.choice(delays), end_ms), area, city
                )
            )
            ts += rng.choice(gaps)
            ad = rng.choice([ad, ad, rng.choice(ads)])
    # Add click bursts at and above the thresholds (one spans midnight) and a timestamp in seconds.
    for user, num_clicks in (
        ("30", 20),
        ("31", 85),
        ("32", 101),
        ("", 130),
        ("3", 110),
    ):
        rows += [make_click(user, "7", NOON_MS + 700 * i) for i in range(num_clicks)]
    rows += [
        make_click("33", "7", NOON_MS + 12 * HOUR_MS + 2_900 * i)
        for i in range(-60, 60)
    ]
    rows += [
        make_click("2", "1", NOON_MS // 1000, end_ms),
        make_click("2", "1", "0000000000007", end_ms),
    ]
    return [
        {**row, "log_shard": i % 3, "log_offset": 2**32 - 100 + i // 3}
        for i, row in enumerate(rows)
    ]


def _generate_text_lines(rng: Random) -> list[dict]:
    def random_line() -> str | None:
        fragments = [rng.choice(rng.choice([_WORDS, _SEPARATORS])) for _ in range(12)]
        return rng.choice([None, "", *["".join(fragments)] * 8])

    offsets = [0, 0.001, 1_999.999, 2_000, 3_999.999, 4_000, 6_000, 12_000, 60_000]
    return [
        {
            "arrival_time": datetime_from_millis(NOON_MS + rng.choice(offsets)),
            "line": random_line(),
        }
        for _ in range(80)
    ]
