"""Generate a complete set of small synthetic input tables covering the edge cases the schemas allow.

Values have low cardinality so that ties and collisions are common. Nullable columns often contain nulls,
rows are duplicated, and the data is skewed towards one product and one brand.
"""

import random
from datetime import datetime, timedelta, timezone

from tests.support import date_partition_values

# Synthetic, deliberately malformed strings.
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "'",
        '""',
        "null",
        "N/A",
        "a,b",
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        "#tag",
        "007",
    ),
    *(
        "  wide   gap\t",
        "\u3000Zoë®\u2003",
        "猫 (Co)™",
        "😀",
        "\uffef",
        "½ off?",
        "O'Lo",
        "OLo",
        "tide",
        "diet",
    ),
    "long title " * 30,
    "long title " * 29 + "end",
]
EDGE_CASE_SCORES = [
    "0.7",
    "0.95",
    "1",
    "1.0",
    "1.01",
    "85",
    ".5",
    "5.",
    " 0.9",
    "0.9\n",
    "0,9",
    "-1",
    "1e-1",
    "NaN",
    "٣",
    "",
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-01-02",
        "2024-01-02 00:00:00",
        "2024-01-03 12:00:00.5",
        "2024-01-09 23:59:59.123456",
        "2024-02-29",
    ),
    *(
        "2024-01-02",
        "2024-01-05",
        "2023-02-29",
        "2024-01-02 24:00:00",
        "2024-01-02 10:00:00.1234567",
        "2024-1-2",
    ),
    *("2024-01-02T10:00:00", "2024-01-02\n", ""),
]
EDGE_CASE_ID_TOKENS = [
    "",
    " ",
    "x",
    "-3",
    " 7 ",
    "007",
    "1 2",
    "9" * 18,
    "9" * 19,
    "4\n",
    "\t5",
]
EDGE_CASE_URLS = [
    "https://a.example/1",
    "https://a.example/2 ",
    'https://b.example/"3"',
    "",
]
STORES = ["north", "south", "east", "west"]
SEGMENTS = ["pets", "pets", "pets", "garden", "a/b=c %20 é"]
SNAPSHOT_DAYS = ["2023-12-18", "2023-12-25", "2024-01-01"]
DELIVERY_DAYS = ["2024-01-01", "2024-01-08", "2024-01-15"]
START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)


def generate_edge_case_tables(seed):
    """Return generated rows for every input table, keyed by table name."""
    generator = RowGenerator(seed)
    partition_columns = ("segment", "year", "month", "day")
    reports = add_row_numbers(
        generator.table(60, generator.rejection, ["reported_at"]), "report_id"
    )
    priorities = zip([*STORES, "west"], [1, 1, 2, 9, 0])
    return {
        "match_snapshots": generator.table(900, generator.snapshot, partition_columns),
        "match_deltas": generator.table(200, generator.delivery, partition_columns),
        "listed_products": generator.table(
            2000, generator.listing, ("id", *partition_columns)
        ),
        "match_rejections": reports + reports[:9],
        "crawled_products": generator.table(450, generator.crawl),
        "product_dim": generator.table(600, generator.product),
        "store_priorities": [
            {"store": store, "priority": priority} for store, priority in priorities
        ],
        "crawled_brands": generator.table(500, generator.dictionary_entry),
        "staged_matches": generator.table(
            330, generator.staged_match, ("sku_uuid_a", "sku_uuid_b")
        ),
        "brand_master": generator.table(330, generator.master_row),
        "pending_changes": add_row_numbers(
            generator.table(400, generator.change), "change_no"
        ),
        "brand_id_sets": generator.table(160, generator.id_set, ["vintage"]),
    }


def add_row_numbers(rows, column):
    return [{**row, column: row_number} for row_number, row in enumerate(rows)]


class RowGenerator(random.Random):
    """Random row generator. Product `n` usually has brand `n`, and matches pair products with nearby indices."""

    def __init__(self, seed):
        super().__init__(seed)
        stems = [
            "".join(self.choices("abdeklmnor", k=self.randint(4, 7))).title()
            for _ in range(40)
        ]
        self.brands = [
            variant
            for stem in stems
            for variant in (stem, f"{stem} Co", stem.upper(), f"{stem[:-1]}'s")
        ]
        self.brands += EDGE_CASE_STRINGS
        self.products = [
            f"{index}<>{STORES[index % 4]}" for index in range(len(self.brands))
        ]

    def table(self, count, make_row, non_nullable=()):
        rows = [
            {
                key: None if key not in non_nullable and self.random() < 0.05 else value
                for key, value in make_row().items()
            }
            for _ in range(count)
        ]
        return rows + self.choices(rows, k=count // 10)

    def anywhere(self):
        return 0 if self.random() < 0.15 else self.randrange(len(self.brands))

    def near(self, index):
        return (
            self.anywhere()
            if index == 0
            else (index + self.randint(-1, 2)) % len(self.brands)
        )

    def uuid(self, index):
        return self.choice(
            [f"sku<>{self.products[index]}"] * 12
            + [f"Sku<>{self.products[index]}", "bare", ""]
        )

    def brand(self, index):
        return self.brands[self.choice([index] * 9 + [self.near(index)])]

    def time(self):
        return START_TIME + timedelta(hours=12 * self.randint(-16, 30))

    def links(self, *columns):
        return {column: self.choice(EDGE_CASE_URLS) for column in columns}

    def match(self, days):
        index_a = self.anywhere()
        index_b = self.near(index_a)
        return {
            "uuid_a": self.uuid(index_a),
            "uuid_b": self.uuid(index_b),
            "sku_uuid_a": self.products[index_a],
            "sku_uuid_b": self.choice([self.products[index_b]] * 20 + [""]),
            "base_source_store": self.choice(STORES),
            "comp_source_store": self.choice(STORES),
            "segment": self.choice(SEGMENTS),
            **date_partition_values(self.choice(days)),
        }

    def snapshot(self):
        score = self.choice(
            [0.0, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0, 85.0, -1.0, float("nan")]
        )
        return {
            **self.match(SNAPSHOT_DAYS),
            "score": score,
            "match_source": self.choice(["fastlane"] * 3 + ["manual"]),
        }

    def delivery(self):
        return {
            **self.match(DELIVERY_DAYS),
            "score": self.choice(EDGE_CASE_SCORES),
            "matched_at": self.time(),
        }

    def listing(self):
        return {
            "id": self.randrange(99),
            "uuid": self.uuid(self.anywhere()),
            "segment": self.choice(SEGMENTS[:4]),
            **date_partition_values(self.choice(DELIVERY_DAYS)),
        }

    def rejection(self):
        index = self.anywhere()
        return {
            "sku_uuid_a": self.products[self.near(index)],
            "sku_uuid_b": self.products[index],
            "reported_at": self.time(),
        }

    def crawl(self):
        index = self.anywhere()
        return {
            **self.links("image_url", "product_url"),
            "sku": self.choice(["01", "1"]),
            "crawled_at": self.time(),
            "uuid": self.uuid(index),
            "store_name": self.choice([*STORES, "North"]),
            "brand": self.brand(index),
        }

    def product(self):
        index = self.anywhere()
        return {
            "uuid_n": self.products[index],
            "brand": self.brand(index) if index % 17 != 3 else None,
            "product_segment": self.choice(SEGMENTS),
            "source": self.choice([*STORES, "North"]),
        }

    def dictionary_entry(self):
        return {
            **self.links("product_url_1", "image_url_1", "product_url_2"),
            "crawled_name": self.brands[self.anywhere()],
            "store_list": self.choice([[], ["north", None, "north"]]),
        }

    def staged_match(self):
        index = self.anywhere()
        return {
            "sku_uuid_a": self.choice(self.products[:3]),
            "sku_uuid_b": self.choice(self.products[:3]),
            "brand_a": self.brands[index],
            "brand_b": self.brands[self.near(index)],
        }

    def master_row(self):
        index = self.anywhere()
        return {
            "source": (
                "BC"
                if index < 100 and index % 8
                else self.choice(["SC", "SC", "UC", "UC", "bc"])
            ),
            "cluster_id": self.choice(
                [3 if index < 70 else index // 2] * 12 + [-1, 0, index // 3 + 1]
            ),
            "crawled_name": self.choice(
                [self.brands[index].replace("'", "")] * 4 + [self.brands[index]]
            ),
            "standard_name": self.choice(
                [self.brands[index - index % 4]] * 3 + ["", "Other"]
            ),
            "status": self.choice(["IN_PROGRESS", "REVIEWED"]),
            "updated_date": self.time(),
            **self.links("product_url_1", "image_url", "product_url_2"),
            "user_id": "u1",
            "current_step": "done",
        }

    def change(self):
        return {
            "cluster_id": self.randint(-1, 9),
            "crawled_name": self.brands[self.anywhere()],
            "status": "IN_'PROGRESS",
            "source": self.choice(["BC", "SC", "UC", "EM"]),
            "updated_date": self.choice(EDGE_CASE_TIMESTAMPS),
            "query_type": self.choice([*"IIUUUu", "'I"]),
            **self.links("product_url_1", "image_url_1", "product_url_2"),
        }

    def id_set(self):
        base_id = self.randrange(70)
        tokens = [
            self.choice(
                [str(base_id + self.randrange(3))] * 4
                + [self.choice(EDGE_CASE_ID_TOKENS)]
            )
            for _ in range(self.randint(0, 3))
        ]
        vintage = self.choice(["old", "old", "new", "new", "NEW"])
        return {
            "id": base_id // 2 - 5,
            "brand_id_set": ",".join(tokens),
            "vintage": vintage,
        }
