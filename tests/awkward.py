"""A small edge-case dataset that exercises every rule. All data, including the corrupted text, is synthetic.

Values have low cardinality and timestamps are coarse-grained, so ties and exact boundary values are common. The data
is skewed: one session, one user and one ad-clicking user each account for a third or more of their log.
"""

import random
from datetime import timedelta

from tests.support import EPOCH, action, ms, record, write_source

INVALID_TIMESTAMPS = [
    None,
    "",
    "2019-02-30 10:00:00",
    "2019-07-24 24:00:00",
    "2019-07-24 23:59:60",
    "2019-07-24T10:00:00",
    "2019-7-24 10:00:00",
    "2019-07-24 10:00:00\n",
    " 2019-07-24 10:00:00",
    "2019-07-24 10:00:00.0",
    "２０１９-07-24 10:00:00",
]
EDGE_CASE_TIMESTAMPS = [
    "1969-12-31 23:59:59",
    "2019-03-10 02:30:00",
    "1582-10-10 12:00:00",
]
EDGE_CASE_ID_LISTS = [
    "",
    ",",
    "1,",
    ",2,,2",
    "07,7",
    " 1",
    "x,１",
    "-1",
    "99999999999999999999",
    "1,2,3,4,5,6,7,8,9,10,11,12",
]
KEYWORDS = [
    "pen",
    " Pen ",
    "PEN",
    "ink",
    "in k",
    "",
    "  ",
    "\tpen",
    "É",
    "e\u0301",
    "墨",
    'a"b',
    "🛒",
    "\uffee",
    "z",
    "y",
]
MALFORMED_LINES = [
    None,
    "",
    "1,a,b,c",
    ",,,,",
    "x,a,b,c,d",
    "1,a,,c,d",
    "1,a,b,c,",
    "-1,a,b,c,d",
    "12345678901234,a,b,c,d",
    "１,a,b,c,d",
]
LOCATIONS = [
    ("north", "c1"),
    ("north", "c2"),
    ("南", "null"),
    ("a:b", "c"),
    ("a", "b:c"),
    (" north", "c\n1"),
]
ADS = ["1", "2", "10", "9", 'q"\\', "广告", "01"]


def _generate_actions(rng):
    def generate_id_list():
        return (
            rng.choice(EDGE_CASE_ID_LISTS)
            if rng.random() < 0.3
            else ",".join(map(str, sorted(rng.sample(range(1, 5), rng.randint(1, 3)))))
        )

    rows, session_starts = [], {}
    for event_id in rng.sample(range(-50, 5_000), 1_200):
        session_id = (
            "hot"
            if rng.random() < 0.33
            else rng.choice([None, "", "S1", *(f"s{n}" for n in range(90))])
        )
        start = session_starts.setdefault(
            session_id,
            rng.choice(
                [
                    "2019-07-16 23:00",
                    "2019-07-24 23:00",
                    "2019-07-25 23:30",
                    "2019-07-27 23:30",
                ]
            ),
        )
        offset_seconds = rng.choice(
            [
                0,
                1,
                1_800,
                1_801,
                3_600,
                3_601,
                5_402,
                86_400,
                86_401,
                rng.randrange(4_000),
            ]
        )
        action_time = str(
            EPOCH + timedelta(milliseconds=ms(start), seconds=offset_seconds)
        )
        row = action(
            event_id,
            (
                rng.choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.08
                else action_time
            ),
            action_date=(
                rng.choice([None, "", "2019-7-18"])
                if rng.random() < 0.05
                else action_time[:10]
            ),
            session_id=session_id,
            user_id=1 if rng.random() < 0.33 else rng.randrange(-1, 14),
            page_id=rng.choice([1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 99, -3]),
            city_id=rng.randrange(1, 10),
        )
        for kind in rng.sample(
            ["search", "click", "click", "click", "order", "pay"],
            rng.choice([0, 1, 1, 1, 1, 2]),
        ):
            if kind == "search":
                row["search_keyword"] = rng.choice(KEYWORDS)
            elif kind == "click":
                row.update(
                    click_category_id=rng.randrange(-2, 14),
                    click_product_id=rng.randrange(-2, 10),
                )
            else:
                row.update(
                    {
                        f"{kind}_{entity}_ids": generate_id_list()
                        for entity in ("category", "product")
                        if rng.random() < 0.9
                    }
                )
        rows += [row] * rng.choice([1] * 12 + [2, 3])
    rows += [
        action(
            9_000,
            session_id="copies",
            page_id=2,
            click_category_id=1,
            click_product_id=1,
        )
    ] * 40
    rows += [
        action(
            9_001,
            session_id=None,
            page_id=2,
            order_product_ids="5",
            pay_product_ids="5",
        )
    ] * 20
    # Products whose audiences overlap by exactly 30 percent, by a little less, and by more.
    audiences = {20: range(13), 21: range(7, 20), 22: range(8, 21), 23: range(9)}
    rows += [
        action(100 * product + n + 9_000, session_id=f"s{n}", click_product_id=product)
        for product in audiences
        for n in audiences[product]
    ]
    rng.shuffle(rows)
    return rows


def _generate_ad_log(rng):
    lines = []
    for start_ms in map(
        ms, ["2019-07-24 23:00", "2019-07-25 23:00", "2019-07-26 23:00"]
    ):
        for _ in range(500):
            received_ms = (
                start_ms
                + rng.randrange(12) * 600_000
                + rng.choice([0, 0, 1_999, 2_000, 6_000, 59_999, 60_000])
            )
            event_ms = received_ms - rng.choice(
                [0] * 12
                + [
                    -1,
                    60_001,
                    600_000,
                    -600_000,
                    600_001,
                    660_000,
                    86_400_000,
                    received_ms,
                ]
            )
            is_hot_key = rng.random() < 0.5
            user = (
                "1"
                if is_hot_key
                else rng.choice(
                    ["2", "3", "4", "5", "6", "-1", "07", " 2", "v1", "listed"]
                )
            )
            line = ",".join(
                [
                    str(event_ms),
                    *rng.choice(LOCATIONS),
                    user,
                    "1" if is_hot_key else rng.choice(ADS),
                ]
            ) + rng.choice(["", "", ",", ",x,y"])
            lines.append(
                (
                    received_ms + rng.choice([0, 0.999]),
                    rng.choice(MALFORMED_LINES) if rng.random() < 0.06 else line,
                )
            )
    # A chain of accounts with synchronized clicks, ending in three accounts with identical activity,
    # and a large group that co-occurs only twice.
    groups = [[f"ring{n}", f"ring{n + 1}"] for n in range(12)] + [
        ["ring12", "twin1", "twin2", "twin3"],
        ["pair1", "pair2"],
    ]
    for index, group in enumerate(groups * 3 + [[f"crowd{n}" for n in range(20)]] * 2):
        base_ms = ms("2019-07-26 12:00") + index * 1_000
        lines += [
            (base_ms + 900, f"{base_ms + rng.randrange(1_000)},north,c1,{user},2")
            for user in group
        ]
    lines += [(received_ms + 200_000, line) for received_ms, line in lines[:60]]
    lines.append((ms("2019-07-27 00:59:59"), None))
    return [
        record(record_id, *line)
        for record_id, line in zip(rng.sample(range(9_999), len(lines)), lines)
    ]


def write_edge_case_source(folder):
    rng = random.Random(7)
    ages = [35, 20, 50, 19, 51, 0, -1, 199, 119, 120, 1, 29]
    return write_source(
        folder,
        user_visit_action=_generate_actions(rng),
        user_info=[
            (
                user_id,
                "login",
                None,
                age,
                rng.choice(["cook", "Cook", "", None]),
                rng.choice(["F", "M", " F", None]),
            )
            for user_id, age in enumerate(ages, 1)
        ],
        product_info=[
            (product_id, name, None)
            for product_id, name in enumerate(
                ["none", "pen", "pen", "Pen", "pen ", None, "墨" * 3_000, "", None], -1
            )
        ],
        city_info=[
            (1, "c1", "north"),
            (2, "c2", "north"),
            (3, "c1", "north"),
            (4, None, "north"),
            (5, "城", "north"),
            (6, None, "unnamed"),
            (7, "c1", None),
            (8, "", ""),
        ],
        task_conditions=[
            ("open", '{targetPageFlow: "1,2,3,4,5,6,7"}'),
            ("empty", "{}"),
            (
                "loop",
                '{"startAge": 20, "endAge": "50", "targetPageFlow": "2,2,,3,2,2,-3"}',
            ),
            (
                "old",
                '{"startAge": 120, "endAge": 2147483647, "targetPageFlow": "1,02,2, 3,x,2,1"}',
            ),
            ("reversed", '{"startAge": 50, "endAge": 20, "targetPageFlow": "1,2"}'),
            (
                "dated",
                '{"startDate": "2019-07-25", "endDate": "2019-07-26", "targetPageFlow": "99,1", "city": "1,,02,3"}',
            ),
            (
                "narrow",
                '{"keywords": "pen,墨", "professionals": "cook,Cook", "targetPageFlow": "1"}',
            ),
            ("women", '{"gender": "F", "categoryIds": "-1,3"}'),
            ("nobody", '{"city": ","}'),
            ("words", '{"startAge": "ten"}'),
            ("cut", '{"startAge": 1'),
            ("none", None),
        ],
        ads_log=_generate_ad_log(rng),
        ads_blacklist=[("listed",), ("3",), ("nobody",)],
        ads_user_counters=[
            ("2019-07-24:2:1", 99),
            ("2019-07-26:4:9", 100),
            ("2019-07-20:5:1", 500),
            ("junk", -4),
        ],
        ads_result_store=[
            ("day:area:city:ads", "2019-07-24:north:c1:1", "5"),
            ("day:area:city:ads", "2019-07-01:a:b:c:d", "007"),
            ("day:area:city:ads", "too:few:colons", "1"),
            ("area:ads:top3:2019-07-01", "north", '[{"9":41},{"2":30}]'),
            ("area:ads:top3:", "south", '[{"9":41},{"2":-1}]'),
            ("last:hour:clcik", "1", '[{"11:05":3}]'),
            ("last:hour:clcik", "retired", '[{"11:05":3'),
            ("other", "", ""),
        ],
    )


def write_out_of_range_timestamps(folder):
    """Write an ad log with two valid clicks and three lines whose timestamps are far out of range."""
    now_ms = ms("2019-07-24 12:00")
    timestamps = (now_ms, now_ms * 10**6, -(2**63), 2**63 - 1, now_ms + 1)
    records = [
        record(record_id, now_ms, f"{event_ms},north,c1,u1,7")
        for record_id, event_ms in enumerate(timestamps)
    ]
    return write_source(
        folder, ads_log=records, ads_user_counters=[("2019-07-24:u1:7", 99)]
    )
