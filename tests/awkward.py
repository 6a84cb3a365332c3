"""A small synthetic ad network dataset, dominated by dirty data and boundary values."""

import random
from datetime import timedelta

from tests.support import (
    ad_unit,
    deal,
    make_delivery,
    make_calendar_event,
    make_timestamp,
    make_log_row,
    make_request,
    get_week_start,
)

UNITS = ["banner", "clip", "rail", "Rail", "ünit", "unlisted"]
SEGMENTS = [
    "readers",
    "young_PARENTS",
    "café regulars",
    " padded_",
    "",
    'a,"b"\nc',
    None,
]
DEVICES = ["mobile", "mobile", "desktop", "tv", "Mobile", "tablet ", None]


def make_edge_case_tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    log_rows = [
        _random_log_row(rng, log_id) for log_id in range(900)
    ] + _degenerate_group_rows()
    requests = [_random_request(rng, request_id) for request_id in range(700)]
    requests += [make_request(1000 + n, visitor_id=90 + n % 2) for n in range(801)]
    restatements = [
        _random_change(
            rng, _random_log_row(rng, choice(range(870, 920))), "log_id", "is_void"
        )
        | {
            "restatement_id": restatement_id,
            "restated_at": make_timestamp(choice(range(3))),
        }
        for restatement_id in range(90)
    ]
    changes = [
        _random_change(
            rng, _random_deal(rng, choice(range(100, 140))), "rfp_id", "is_cancel"
        )
        | {"change_id": change_id, "changed_at": make_timestamp(choice(range(-2, 2)))}
        for change_id in range(90)
    ]
    shares = [0, 0.05, 0.29, 0.3333, 0.57, 1]
    return {
        "inventory_log": log_rows + rng.choices(log_rows, k=90),
        "log_restatements": restatements + rng.choices(restatements, k=10),
        "log_export_lines": [
            {
                "line_id": 1,
                "file_name": "a.csv",
                "line_text": "1,2024-10-14,banner,,,,,,,,,",
            },
            {"line_id": 2, "file_name": "a.csv", "line_text": "cut off"},
        ],
        "ivt_audits": [
            {
                "log_id": log_id,
                "audited_on": get_week_start(9),
                "is_bot": choice([True, False, None]),
            }
            for log_id in range(800, 950)
        ],
        "ad_requests": requests + rng.choices(requests, k=70),
        "rfp_commitments": [
            _random_deal(rng, deal_number) for deal_number in range(130)
        ],
        "rfp_changes": changes + rng.choices(changes, k=10),
        "ad_units": [
            ad_unit("banner", weekly_capacity=100_000),
            ad_unit("clip", ad_format="video", base_fill_rate=0.9, base_cpm_inr=140.55),
            ad_unit("rail", market=None, weekly_capacity=0),
            ad_unit("Rail", market="south", base_cpm_inr=None, weekly_capacity=None),
            ad_unit("ünit", market="south", base_cpm_inr=0, base_fill_rate=None),
            ad_unit("idle", ad_format="native"),
        ],
        "device_shares": [
            {"ad_unit": unit, "device_type": device, "device_share": choice(shares)}
            for unit in [*UNITS, "idle"]
            for device in ["mobile", "tv"]
        ],
        "segment_shares": [
            {"ad_unit": unit, "user_segment": segment, "segment_share": choice(shares)}
            for unit in ["banner", "clip", "rail", "Rail", "idle", "unlisted"]
            for segment in ["readers", "", "never_seen"]
        ],
        "traffic_calendar": [
            make_calendar_event(
                n,
                get_week_start(choice(range(-9, 13))),
                choice([0.78, 1, 1.1, 1.2345]),
                market,
            )
            for n, market in enumerate(["north", "south", "nowhere"] * 14)
        ],
        "deal_deliveries": [
            _random_delivery(random.Random(n % 500), n % 500) for n in range(540)
        ],
    }


def _random_log_row(rng, log_id):
    choice = rng.choice
    return make_log_row(
        log_id,
        week_start=get_week_start(choice([n for n in range(-9, 7) if n != -3])),
        ad_unit=choice(UNITS),
        device_type=choice(DEVICES),
        user_segment=choice(SEGMENTS),
        impressions_available=choice(
            [0, 1000, 2000, 250_000, rng.randrange(10**6), None]
        ),
        impressions_served=choice([0, 1, 650, 780, rng.randrange(10**5), None]),
        revenue_inr=choice([0, -0.4, -2500.5, 0.5, 1.5, 25_000, 123_456.78, None]),
        cpm_inr=choice([0, -4.5, 1, 1.01, 62.5, 85, rng.randrange(20_000) / 100, None]),
        sell_through_rate=choice(
            [0, 0.0001, 0.65, 0.78, rng.randrange(10_000) / 10_000, None]
        ),
        ctr_simulated=choice([0.01, 0.02, 0, 0.35, None] * 6 + [0.3501]),
        imp_velocity_per_hr=choice([12.5, 0.0, -1.0, 400.0, None] * 6 + [400.1]),
        logged_at=make_timestamp(choice([0, 431.999, 432, 900])),
    )


def _degenerate_group_rows():
    """Return rows for single-row, all-null, zero-variance and all-IVT groups, and the latest weeks."""
    null_metrics = dict.fromkeys(
        ["impressions_available", "impressions_served", "revenue_inr", "cpm_inr"]
    )
    return [
        make_log_row(
            2000, ad_unit="single", user_segment="new", week_start=get_week_start(1)
        ),
        make_log_row(
            2001,
            ad_unit="blank",
            user_segment="blank",
            sell_through_rate=None,
            **null_metrics,
        ),
        make_log_row(2002, ad_unit="flat", user_segment="flat", cpm_inr=10),
        make_log_row(2003, ad_unit="flat", user_segment="flat", cpm_inr=20.01),
        make_log_row(
            2004,
            ad_unit="bots",
            user_segment="bots",
            ctr_simulated=0.9,
            week_start=get_week_start(9),
        ),
        make_log_row(2005, user_segment=None, week_start=get_week_start(7)),
    ]


def _random_deal(rng, deal_number):
    choice = rng.choice
    start = get_week_start(-11) + timedelta(days=rng.randrange(170))
    return deal(
        f"{choice('Dd')}{deal_number}" if deal_number < 100 else f"É{deal_number}",
        advertiser=choice(
            ["", " spaced ", 'say "hi", \\ bye', "two\r\nlines", "冬の特集", None]
        ),
        target_segment=choice(
            [*SEGMENTS, "readers", "readers", "Readers ", "new", "bots"]
        ),
        target_device=choice([*DEVICES, "mobile", "watch"]),
        start_date=choice([start] * 15 + [None]),
        end_date=choice(
            [start + timedelta(days) for days in [-1, 0, 2, 3, 5, 41, 83] * 2] + [None]
        ),
        committed_impressions=choice(
            [0, 5, 600, 400_001, rng.randrange(3 * 10**6), None]
        ),
        agreed_cpm_inr=choice([0, 62.5, 85, 85, 120.25, None]),
        deal_type=choice(["PMP", "PG", None]),
        booked_at=make_timestamp(choice([0, 0, 1.0000001, 2])),
    )


def _random_request(rng, request_id):
    choice = rng.choice
    return make_request(
        request_id,
        requested_at=make_timestamp(
            choice([0, 0.6, 0.9999, 1, 23.9, 119.9, 120, 167.9, 168, 431.9, 432])
        ),
        visitor_id=choice([1, 1, 1, 2, 2, rng.randrange(50), None]),
        ad_unit=choice(UNITS),
        device_type=choice(DEVICES),
        user_segment=choice(SEGMENTS),
        is_served=rng.random() < 0.7,
        is_clicked=rng.random() < 0.35,
        cpm_inr=choice([0, 50, 50.01, 99.99, None]),
    )


def _random_delivery(rng, delivery_id):
    choice = rng.choice
    return make_delivery(
        delivery_id,
        reported_at=make_timestamp(choice([0, 167.9, 168, 900])),
        log_id=rng.randrange(980),
        rfp_id=f"{choice('Dd')}{rng.randrange(60)}",
        impressions_delivered=choice([0, 2, 5, 600, rng.randrange(200_000), None]),
    )


def _random_change(rng, record, key_col, delete_flag_col):
    if rng.random() < 0.25:
        return {key_col: record[key_col], delete_flag_col: True}
    return record | {delete_flag_col: False}
