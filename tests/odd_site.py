"""A small synthetic ratings dataset with a high proportion of edge cases.

Includes nulls, duplicates, ties, out-of-range values, IDs that are negative, zero or wider than
32 bits, and malformed CSV lines. It is also skewed: one movie is rated by nearly every user, and
one user rates nearly every movie.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

EPOCH = datetime(1970, 1, 1)
START = 1_730_000_000
DAY = 86_400

GENRES = [
    *["Comedy"] * 4,
    *["Drama"] * 3,
    "Comedy|Drama",
    "Drama|Sci-Fi",
    "Action|Sci-Fi|Action|",
    "Film-Noir",
    "Children's|Comedy",
    "comedy",
    "(no genres listed)",
    "",
    None,
]
TAGS = [
    *["Robots", "space opera", "heist", "dark comedy"] * 3,
    "the Café",
    "café",
    "The,",
    "the",
    " \t",
    "",
    None,
    "null",
    "ŁÓDŹ x_y",
    "line\nbreak 3d",
    "映画 🎬",
]
TITLES = [
    "Robot Tale (1995)",
    "Night, The (1950)",
    'Say "x" (2001)',
    " Café\nOrbit ",
    "",
    None,
]
SEARCHES = [
    "Robot",
    "robot",
    "^Night.*\\(19[0-9][0-9]\\)",
    "é.Orbit",
    "Tale|Say",
    "(",
    "[19",
    "",
    None,
]
RAW_LINES = {
    "ratings": [
        "1,2,4.5,1730000000",
        '"1","3","5",""',
        "007,2,0,0",
        "1,2,5.5,1",
        "1,2,NaN,1",
        "1,2,4,4102444800",
        "9223372036854775808,2,4,1",
        "9223372036854775807,2,4,4102444799",
        " 1,2,4,1",
        "1,2,4",
        "1,2,4,1,",
        "1;2;4;1",
        "",
    ],
    "tags": [
        '1,2,"say ""x"", ok",5',
        '1,2,"",',
        "1,2,back\\slash ,5",
        '1,2,"cut',
        '1,2,a"b,5',
        "١,2,x,5",
    ],
    "movies": [
        '5,"Night, The (1950)",Drama|War',
        "6,,",
        '7,"a"b,Drama',
        "x,Title,Drama",
        "8,Title",
    ],
    "links": ["1,2,3"],
}


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    movie_ids = [2, 0, -7, 2**40, *range(3, 120, 3)]
    user_ids = [1, 0, -3, 2**41, *range(2, 56)]

    def random_movie_id() -> int | None:
        return choice([*movie_ids[:-6], *movie_ids[:4] * 3, 999, None])

    def random_user_id() -> int | None:
        return choice([*user_ids, *user_ids[:8] * 3, None])

    def random_timestamp() -> datetime | None:
        seconds = START + rng.randrange(60) * DAY
        return choice(
            [EPOCH + timedelta(seconds=seconds, microseconds=choice([0, 0, 1, -1]))] * 9
            + [None]
        )

    def make_rating(user_id: int | None, movie_id: int | None) -> tuple:
        rating = choice(
            [1.0, 2.5, 3.0, 4.0, 4.0, 4.5, 5.0, 5.0] * 4
            + [0.0, None, -1.0, 45.0, float("nan")]
        )
        ts = (
            START
            + rng.randrange(0, 60, 7) * DAY
            + choice([0, 0, 900, 1800, 3600, 3601, 5402])
        )
        load_day = date(1970, 1, 1) + timedelta(
            ts // DAY + choice([0, 0, 0, 1, 7, 8, -1])
        )
        return (
            user_id,
            movie_id,
            rating,
            choice([ts] * 20 + [None, 0, 5, ts * 1000]),
            load_day,
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    ratings = [make_rating(random_user_id(), random_movie_id()) for _ in range(450)]
    ratings += [
        make_rating(user_id, movie_ids[0]) for user_id in [*user_ids, *range(100, 125)]
    ]
    ratings += [
        make_rating(user_ids[0], movie_id)
        for movie_id in [*movie_ids[:-3], *range(1000, 1025)]
    ]
    ratings += [
        (777, 888, 3.0, START, date(2024, 12, 1)),
        (778, None, 4.0, START, date(2024, 12, 1)),
    ]
    lines = [
        (f"{kind}.csv", kind, line_no, line)
        for kind in RAW_LINES
        for line_no, line in enumerate(["header", *RAW_LINES[kind]], 1)
    ]
    return {
        "movies": [
            (movie_id, choice(TITLES), choice(GENRES)) for movie_id in movie_ids
        ],
        "ratings": with_duplicates(ratings),
        "movie_tags": [
            (
                line_no,
                random_user_id(),
                choice(
                    [
                        random_movie_id(),
                        random_movie_id(),
                        *movie_ids[:2],
                        movie_ids[-1],
                    ]
                ),
                choice(TAGS),
                choice([START, None]),
            )
            for line_no in rng.sample(range(200), 70)
        ],
        "stop_words": [
            ("the", "clean"),
            ("no", "clean"),
            ("the", "vector"),
            ("dark", "vector"),
        ],
        "csv_lines": [
            (i, *line)
            for i, line in enumerate([*lines, ("bare.csv", "tags", 1, "header")])
        ],
        "movie_changes": with_duplicates(
            [
                (
                    i,
                    choice([*movie_ids[:9], 500, 501]),
                    choice(["upsert", "upsert", "delete", "UPSERT"]),
                    choice(TITLES),
                    choice(GENRES),
                    choice([random_timestamp(), EPOCH]),
                )
                for i in range(30)
            ]
        ),
        "prediction_requests": with_duplicates(
            [
                (
                    i,
                    *choice(
                        [(random_user_id(), random_movie_id()), choice(ratings)[:2]]
                    ),
                    random_timestamp(),
                )
                for i in range(200)
            ]
        ),
        "list_requests": with_duplicates(
            [
                (
                    i,
                    choice(["cf", "content", "similar"] * 4 + ["CF", None]),
                    choice([random_user_id(), *user_ids[:2], 5000]),
                    random_movie_id(),
                    choice([None, 0, 1, 3, 25, 2**31 - 1]),
                    choice([None, 0.0, 3.0, 5.0, 6.0, float("nan")]),
                    random_timestamp(),
                )
                for i in range(120)
            ]
        ),
        "title_searches": list(enumerate(SEARCHES * 2)),
        "movie_rules": [
            (
                i,
                choice(movie_ids[:20]),
                choice(["boost"] * 3 + ["block", "Block"]),
                choice([0.5, 2.0, 10.0, 0.0, 11.0, None]),
                random_timestamp(),
                choice([None, None, random_timestamp(), datetime(2025, 1, 1)]),
            )
            for i in range(50)
        ],
        "experiment_users": with_duplicates(
            [
                (
                    random_user_id(),
                    choice("ab"),
                    choice(["control", "control", "new", None]),
                    random_timestamp(),
                )
                for _ in range(90)
            ]
            + [
                (random_user_id(), "no control", "new", random_timestamp())
                for _ in range(5)
            ]
        ),
        "documents": [
            (0, None),
            (1, ""),
            *[(i, " ".join(filter(None, rng.sample(TAGS, i)))) for i in range(2, 12)],
        ],
    }
