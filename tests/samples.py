"""Builders for small test datasets. All learners, words and files here are synthetic."""

import random
import sqlite3
from contextlib import closing
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from recallhouse.language.labeller import NoteLabeller
from recallhouse.schemas import to_ddl
from recallhouse.settings import BROADCAST_ROWS, HOT_GROUP_ROWS
from recallhouse.sources.exports import TABLES

T = 1_700_000_000_000
MINUTE = 60_000
DAY = 86_400_000

# Settings that force small inputs through the code paths used for large datasets.
LARGE_SCALE_SETTINGS = {
    HOT_GROUP_ROWS.key: 4,
    BROADCAST_ROWS.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _to_arrow_table(schema, rows):
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.table(
        columns,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, given a schema mapping or an export table name."""
    schema = TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), to_ddl(schema))


def write_exports(folder, **tables):
    """Write every export table to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def read_export(folder, name):
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def review(id, cid, ease=3, ivl=1, lastivl=0, time=1000, type=1, collection=1):
    return (collection, id, cid, ease, ivl, lastivl, time, type)


def card(id, nid, mod=100, ivl=1, reps=1, collection=1):
    return (collection, id, nid, mod, 2, 5, ivl, 2500, reps, 0, 0)


def note(id, *fields, mod=100, collection=1):
    return (collection, id, mod, "\x1f".join(fields) if fields else None)


def feed_row(seq, day, row):
    return (seq, date(2026, 1, day), *row)


def copied_on(day):
    return datetime(2026, 1, day, tzinfo=timezone.utc)


class LookupDetector:
    """Stub language detector backed by a lookup table, with a default for unknown texts."""

    def __init__(self, known, otherwise=None):
        self.known, self.otherwise = known, otherwise

    def judge(self, df, text_columns):
        language_map = F.create_map(
            *[F.lit(item) for pair in self.known.items() for item in pair]
        )

        def detect_language(text):
            language = F.when(
                text.isNotNull(), F.coalesce(language_map[text], F.lit(self.otherwise))
            )
            return F.struct(language.alias("language"))

        return df.withColumns(
            {name: detect_language(text) for name, text in text_columns.items()}
        )


LABELLER = NoteLabeller(
    LookupDetector(
        {
            "gatto": "it",
            "il gatto nero": "it",
            "il gatto è nero": "it",
            "kot": "pl",
            "a": "pt",
            "o cão ": "pt",
            "casa": "es",
        },
        otherwise="en",
    ),
    LookupDetector({"casa": "pt"}),
)

_FILE_TABLES = {
    "revlog": "id integer primary key, cid, ease, ivl, lastIvl, time, type",
    "cards": "id integer primary key, nid, mod, type, due, ivl, factor, reps, lapses, `left`",
    "notes": "id integer primary key, mod, flds",
}


def build_database_file(then="", **tables):
    """Build a SQLite collection from source rows, run the SQL in ``then`` and return its bytes."""
    with closing(sqlite3.connect(":memory:")) as connection:
        for name, columns in _FILE_TABLES.items():
            connection.execute(f"CREATE TABLE {name} ({columns})")
            placeholders = ", ".join("?" for _ in columns.split(","))
            rows = [row[1:] for row in tables.get(name, [])]
            connection.executemany(f"INSERT INTO {name} VALUES ({placeholders})", rows)
        connection.executescript(then)
        return connection.serialize()


_FIELDS = [
    "gatto",
    " Gatto ",
    "<b>gatto</b>",
    "żółć",
    "żaba\u00a0 [sound:a.mp3]",
    "ação",
    "o  cão (m.)",
    "o cão",
    "the cat",
    "niño",
    "straße",
    "la gatta è sotto il letto",
    "żó" * 128,
    "ã" * 255 + "   ",
    "ΟΔΟΣ İki",
    "𠮷'a",
    "NULL",
    "qq",
    "a",
    "12",
    "",
]

_WEIGHTS = [
    ("primary", "tt", "it", 5),
    ("primary", "ż", "pl", 4),
    ("primary", "ã", "pt", 3),
    ("primary", "he ", "en", 2),
    ("primary", "ñ", "es", 2),
    ("primary", " c", "en", 3),
    ("primary", "ß", "de", -1),
    ("fallback", "ão", "pt", 1),
    ("fallback", "𠮷", "it", 0),
    ("fallback", "ς ", "el", 7),
    ("fallback", "at", "it", 1),
    ("fallback", "at", "en", 1),
]


def generate_edge_case_tables(seed):
    """Generate source tables with many nulls, ties, orphan rows, duplicates and extreme values."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def random_collection_id():
        return rng.choice([1, 1, 1, 2, 3, -4])

    def random_interval():
        return (
            choice_or_null(-600, -86400, 0, 1, 1, 3, 20, 21, 400)
            if rng.random() < 0.995
            else 24856
        )

    def make_review(collection_id, id):
        cid = choice_or_null(1, 1, 1, *range(1, 28))
        time = choice_or_null(-7, 0, 1, 4500, 60000, 2**31 - 1)
        ease = choice_or_null(0, 1, 1, 2, 3, 3, 4)
        review_type = choice_or_null(0, 1, 1, 1, 2, 3, 4)
        return (
            collection_id,
            id,
            cid,
            ease,
            random_interval(),
            random_interval(),
            time,
            review_type,
        )

    def make_card(collection_id, id):
        state = (
            choice_or_null(0, 1, 2, 2, 3, 9),
            choice_or_null(5),
            random_interval(),
            choice_or_null(0, 2500, 1300),
        )
        counters = (
            choice_or_null(0, 1, 5),
            choice_or_null(0, 1),
            choice_or_null(-1, 0, 2003),
        )
        return (
            collection_id,
            id,
            choice_or_null(1, 1, *range(1, 20)),
            random_mod_time(),
            *state,
            *counters,
        )

    def make_note(collection_id, id):
        fields = "\x1f".join(rng.choices(_FIELDS, k=rng.choice([1, 2, 2, 3, 3, 5])))
        return (collection_id, id, random_mod_time(), choice_or_null(fields))

    def random_mod_time():
        return choice_or_null(-1, 0, *range(100, 112))

    def random_review_id():
        day = rng.choice([0, 1, 2, 3, 5, 29, 30, 31, 70, 750, 751])
        step = rng.choice([1, MINUTE - 1, MINUTE, 30 * MINUTE, 30 * MINUTE + 1])
        start = T if rng.random() < 0.96 else -DAY
        return start + day * DAY + rng.randrange(8) * step

    def make_keys(count, make_id):
        return sorted({(random_collection_id(), make_id()) for _ in range(count)})

    def make_feed(make_row, existing_keys, new_keys):
        sampled_keys = rng.choices(existing_keys, k=25) + rng.choices(
            new_keys + [(9, 1), (9, 2)], k=25
        )
        rows = [
            feed_row(n, rng.randint(2, 4), make_row(*key))
            for n, key in enumerate(sampled_keys)
        ]
        return rows + rng.choices(rows, k=5)

    def with_later_mod_time(make_row, mod_index):
        def make_updated_row(*key):
            row = list(make_row(*key))
            row[mod_index] = row[mod_index] and row[mod_index] + 8
            return tuple(row)

        return make_updated_row

    review_keys = make_keys(500, random_review_id) + [(3, T + 4000 * DAY)]
    card_keys = make_keys(160, lambda: rng.randint(1, 25))
    note_keys = make_keys(130, lambda: rng.randint(1, 17))
    lapses = [review(T + n * DAY, 1, ease=1, collection=6) for n in range(8)]
    extreme_review = review(T, 1, ivl=2**31 - 1, lastivl=-(2**31), collection=5)
    extreme_cards = [card(1, 1, ivl=-(2**31), collection=5), card(1, 1, collection=6)]
    return {
        "revlog": [make_review(*key) for key in review_keys]
        + [*lapses, extreme_review],
        "cards": [make_card(*key) for key in card_keys] + extreme_cards,
        "notes": [make_note(*key) for key in note_keys]
        + [note(1, "żó" * 128, "", collection=6)],
        "revlog_feed": make_feed(
            make_review,
            review_keys,
            make_keys(20, lambda: random_review_id() + 750 * DAY),
        ),
        "cards_feed": make_feed(
            with_later_mod_time(make_card, 3),
            card_keys,
            make_keys(8, lambda: rng.randint(24, 28)),
        ),
        "notes_feed": make_feed(
            with_later_mod_time(make_note, 2),
            note_keys,
            make_keys(8, lambda: rng.randint(16, 20)),
        ),
        "high_watermarks": [
            (1, "revlog", T + 3 * DAY),
            (1, "cards", 105),
            (1, "notes", None),
            (2, "Cards", 500),
            (2, "notes", 10**12),
            (3, "cards", -5),
            (7, "decks", 3),
        ],
        "language_samples": [
            (
                n,
                choice_or_null(*_FIELDS),
                choice_or_null("it", "pl", "pt", "PT"),
                n % 4 == 0,
            )
            for n in range(60)
        ]
        + [(60, "ψψ", "it", True)],
        "detector_weights": _WEIGHTS,
    }
