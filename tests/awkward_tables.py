"""Generate small raw tables from edge-case values. All content, including the corrupt text, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta

TEXTS = [
    *(None, "", " ", "NA", "null", "Unknown", "#hash", "_x0041_", "<&>"),
    *("Ada", "ada", " Ada ", "ÅNOR o'vel-2nd", "PORT VELMORA", "\tpad\n", "灯😀", "～"),
    *('say "hi", twice', "back\\slash\\", "two\r\nlines", "one\rreturn"),
]
IDS = [None, 7, 7, 7, 7, 1, 2, 3, 4, 5, 6, -1, 0, 2**62 + 1]
ID_TEXTS = [
    None,
    "",
    "7",
    "7.0",
    " 7.0 ",
    "7",
    "007",
    "-3",
    "12",
    "7.00",
    "+7",
    "7\n",
    "\t7",
    "guest",
    "9" * 19,
    "٧",
]
AMOUNTS = [
    *(
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        0.01,
        0.1,
        -0.1,
        0.25,
        0.3,
        -0.3,
        2.5,
        19.99,
        100.0,
        100.01,
    ),
    *(200.0, 200.05, -250.0, -500.0, 1249.5, 10000.0, 10000.01, 150000.0, -1234567.89),
]
QUANTITIES = [None, -2, 0, 1, 1, 2, 3, 120]
DATES = [
    *(
        "2025-11-30",
        "2025-12-31",
        "2026-01-01",
        "2026-02-28 23:59:59",
        "2026-03-08T02:30:00",
        "2026-05-02",
    ),
    *(
        "2026-06-30",
        "2026-06-30 23:00:00",
        "2026-07-01",
        "2028-02-29",
        None,
        "",
        "tbd",
        "2026-02-30",
        "2026-3-4",
    ),
    *(
        "14/03/2026",
        " 2026-01-01",
        "2026-01-01\n",
        "2026-01-01 24:00:00",
        "2026-01-01T10:00:00Z",
        "0000-01-01",
    ),
]
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "pending",
        "2026-03-08",
        "31/02/2026 10:05",
        "3/4/2026 7:05",
        "2026-03-08T10:00:00",
    ),
    *(
        "2026-03-08 10:00:00Z",
        "2026-03-08T10:00:00.250Z",
        "2026-03-08 24:00:00",
        "2026-03-08 10:00:60",
    ),
    *(" 2026-03-08 10:00:00", "2026-03-08 10:00:00\n", "2026-03-08T10:00:00+02:00"),
]
TIMESTAMP_FORMATS = ["%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S", "%d/%m/%Y %H:%M"]
EVENT_TYPES = [
    *(None, "", "page_view", "Page View", " Cl-ik", "click\t"),
    *("SERACH", "double_clik", "Add to Cart", "purchase"),
]
MARKS = [
    None,
    "",
    "0",
    "35",
    "40",
    "60",
    "75",
    "90",
    "100",
    "100.0",
    "100.04",
    "89.95",
    "034.94",
    "-5",
    "5.",
    " 50",
]

# Daylight saving time starts in New York at 02:00 on 8 March 2026. The other two cover week and month boundaries.
BASE_TIMESTAMPS = [
    datetime(2026, 3, 8, 1),
    datetime(2026, 3, 15, 23),
    datetime(2026, 5, 31, 22),
]


def generate_tables(seed):
    """Return rows for every raw table. In tables without a unique key, a quarter are duplicates of one row."""
    rng = random.Random(seed)

    def random_timestamp():
        offset = timedelta(
            minutes=30 * rng.randrange(12), seconds=rng.choice([0, 0, 1])
        )
        return rng.choice(BASE_TIMESTAMPS) + offset

    def random_timestamp_micros():
        return rng.choice(
            [
                None,
                *[
                    random_timestamp()
                    + timedelta(microseconds=rng.choice([0, 0, 0, 999_999]))
                ]
                * 9,
            ]
        )

    def random_timestamp_string():
        return rng.choice(
            [
                rng.choice(INVALID_TIMESTAMPS),
                *(random_timestamp().strftime(fmt) for fmt in TIMESTAMP_FORMATS),
            ]
        )

    def random_text():
        words = [
            "The",
            "the",
            "THE,",
            "—",
            "Élan",
            "élan\t",
            "\u00a0élan",
            "a\tb",
            "",
            "\n",
            "\r\n",
            "x\ry",
            "don't",
        ]
        return rng.choice(
            [None, *[" ".join(rng.choices(words, k=rng.randrange(12)))] * 5]
        )

    def generate_rows(count, unique_key=None, **columns):
        rows = [
            {
                name: values() if callable(values) else rng.choice(values)
                for name, values in columns.items()
            }
            for _ in range(count)
        ]
        if unique_key:
            return [
                {unique_key: row_id, **row} for row_id, row in enumerate(rows, start=1)
            ]
        rows += [rows[0]] * (count // 3)
        rng.shuffle(rows)
        return rows

    return {
        "clickstream": generate_rows(
            600,
            event_id=ID_TEXTS,
            customer_id=ID_TEXTS,
            event_type=EVENT_TYPES,
            page_url=TEXTS,
            event_timestamp=random_timestamp_string,
            device_type=[
                None,
                "",
                "mobile",
                "MOBILE",
                "mobile ",
                "Desktop",
                "Unknown",
                "TÉLÉ",
            ],
        ),
        "shop_customers": generate_rows(
            45,
            customer_id=[1, 2, 3, 4, 7, 7, 2**62 + 1, *range(20, 30)],
            customer_name=TEXTS,
            email=[*TEXTS, " User42@Post9.Example ", "123"],
            city=TEXTS,
            signup_date=DATES,
            loyalty_points=AMOUNTS,
        ),
        "shop_products": generate_rows(
            30,
            product_id=[0, 1, 2, 3, 4, 5, 7, 30, 31],
            product_name=TEXTS,
            category=TEXTS,
            supplier_id=IDS,
            cost_price=AMOUNTS,
            selling_price=AMOUNTS,
        ),
        "shop_orders": generate_rows(
            400,
            order_id=[*range(900), 2**63 - 1, -(2**63)],
            customer_id=IDS,
            product_id=IDS,
            order_date=DATES,
            quantity=QUANTITIES,
            unit_price=AMOUNTS,
            payment_status=[
                None,
                "",
                "Paid",
                "PAID",
                "paid",
                "Paid",
                "Paid ",
                "Pending",
                "Refunded",
            ],
        ),
        "data_issues": generate_rows(
            120,
            run_id=["", "a/b=c", "run 1", "Run 1", *map(str, range(20))],
            detected_at=random_timestamp,
            stage=["validate", "transform", "build_gold"],
            severity=["ERROR", "WARNING", "WARNING", "INFO", "error", "DEBUG"],
            target=["orders.csv", "clickstream"],
            issue=TEXTS[1:],
            row_count=[0, 1, 2**40],
        ),
        "daily_sales": generate_rows(
            150,
            order_id=[None, *range(30)],
            product=[*TEXTS, *TEXTS[2:]],
            quantity=[None, *QUANTITIES[1:] * 4],
            price=[None, -1, *[0, 999, 50_000, 100_000] * 6],
            city=[*TEXTS, *TEXTS[2:]],
            file_date=lambda: date(2025, 12, 15) + timedelta(days=rng.randrange(40)),
        ),
        "order_book": generate_rows(
            400,
            order_id=[None, *range(60)],
            customer_id=[*IDS, *range(20, 40)],
            customer=TEXTS,
            product_id=IDS,
            product=TEXTS,
            amount=AMOUNTS,
            order_date=DATES,
            status=[
                None,
                "",
                "delivered",
                "delivered",
                "Delivered",
                "delivered ",
                "pending",
            ],
        ),
        "franchises": generate_rows(
            7, "franchise_id", name=[None, "Crumb", "Crumb", "Ovens"]
        ),
        "franchise_transactions": generate_rows(
            900,
            transaction_id=range(40),
            franchise_id=[None, 1, 2, 3, 4, 5, 99, *[7] * 12],
            customer_id=[*IDS, *[7] * 12],
            product=[None, "", "Tart", "tart", "Scone", "Éclair"],
            date_time=random_timestamp_micros,
            quantity=QUANTITIES,
            total_price=AMOUNTS,
        ),
        "taxi_trips": generate_rows(
            600,
            tpep_pickup_datetime=random_timestamp_micros,
            tpep_dropoff_datetime=random_timestamp_micros,
            trip_distance=[
                None,
                math.nan,
                math.inf,
                -0.4,
                0.0,
                0.01,
                0.2,
                1.5,
                2.25,
                7.0,
                30.0,
            ],
            fare_amount=[
                None,
                math.nan,
                math.inf,
                -5.0,
                0.0,
                60.0,
                900.0,
                *[9.5, 10.0, 10.01, 12.5] * 12,
            ],
            pickup_zip=[None, *range(61000, 61012)],
            dropoff_zip=[None, 61000, 61001],
        ),
        "departments": generate_rows(
            9,
            "department_id",
            department_name=[None, "IT", "IT", "it", "Audit"],
            location=[None, "Ostrevane"],
        ),
        "employees": generate_rows(
            200,
            "employee_id",
            first_name=[None, "", "Lanu", "lanu", " Lanu"],
            last_name=TEXTS,
            gender=[None, "Female", "Male"],
            age=[None, 29, 30, 31, 35],
            department_id=[None, 1, 1, 1, 2, 3, 4, 5, 6, 99],
            city=[*TEXTS, "Varnholt"],
            salary=[
                None,
                -10,
                45_710,
                45_714,
                47_999,
                48_000,
                50_000,
                50_010,
                60_000,
                75_000,
                2_000_000_000,
            ],
            mark_1=MARKS,
            mark_2=MARKS[2:10],
            mark_3=MARKS,
        ),
        "documents": generate_rows(60, "doc_id", text=random_text),
        "product_reviews": generate_rows(
            12,
            review_id=range(9),
            customer_id=[None, 1, 2, 99],
            product_id=IDS,
            rating=[None, 0, 1, 2, 4, 5, 5, 6],
        ),
    }
