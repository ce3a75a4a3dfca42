"""Sample rows and files for tests. All data is synthetic, including the corrupted text."""

import datetime as dt
import math
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchframe.schema import FEED_COLUMNS, MATCH_FIELDS, TABLE_SCHEMAS

LEAGUES = [
    {"league_name": "North", "folder": "north"},
    {"league_name": 'Süd, "A"', "folder": "south"},
    {"league_name": "Absent", "folder": "absent"},
]
VALID_TEAMS = ["Ash", "Birch", "Cedar", "Elm", "Fir", "Oak"]
EDGE_CASE_TEAMS = [
    "ASH",
    " Ash",
    "Málaga",
    "Ma\N{COMBINING ACUTE ACCENT}laga",
    "MÁLAGA",
    'St. Yew, "Reds"',
    "back\\slash",
    "two\nlines",
    "NA",
    "",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{TROPHY}",
    "Long " * 60,
    None,
]
EDGE_CASE_RESULTS = [None, "h", "H ", "P", ""]
EDGE_CASE_DATES = [
    None,
    "",
    "NA",
    " ",
    "31/02/2010",
    "1/2-2010",
    "2010/01/02",
    "31/12/2004",
    "1/1/26",
]
EDGE_CASE_COUNTS = [
    None,
    "",
    "NA",
    "null",
    "-",
    "-1",
    "1.5",
    "12,345",
    " 2",
    "2.00",
    "1234567890",
]


def make_match(
    match_id: int, iso_date: str, home: str | None, away: str | None, **overrides
) -> dict:
    """Build a match row, by default in league North. Derive ``ftr`` from the score if omitted."""
    row = {
        "fthg": 1,
        "ftag": 0,
        "league_name": "North",
        "source_file": "a.csv",
        **overrides,
    }
    if "ftr" not in row:
        row["ftr"] = (
            "D" if row["fthg"] == row["ftag"] else "HA"[row["fthg"] < row["ftag"]]
        )
    date = dt.date.fromisoformat(iso_date)
    return {
        "match_id": match_id,
        "match_date": date,
        "home_team": home,
        "away_team": away,
        **row,
    }


def make_message(
    message_id: int, hour: int, match: dict, is_void: bool = False, **overrides
) -> dict:
    """Build a feed message from ``match`` and overrides, published at ``hour`` on a fixed date."""
    return {
        "message_id": message_id,
        "match_id": match["match_id"],
        "published_at": dt.datetime(2025, 1, 1, hour),
        "is_void": is_void,
        **{name: match.get(name) for name in FEED_COLUMNS},
        **overrides,
    }


def make_season_file(path: str, content: str | bytes) -> dict:
    """Build a ``season_files`` row, encoding string content as UTF-8."""
    data = content.encode() if isinstance(content, str) else content
    return {
        "file_path": path,
        "modified_at": dt.datetime(2020, 1, 1),
        "file_bytes": data,
    }


def make_season_csv(matches: Iterable[dict], include_shots: bool = True) -> str:
    """Serialize the matches as a well-formed season CSV."""
    columns = [
        "home_team",
        "away_team",
        "fthg",
        "ftag",
        "ftr",
        *(["hst", "ast"] if include_shots else []),
    ]
    headers = {field.name: field.header for field in MATCH_FIELDS}
    lines = [
        [f"{m['match_date']:%d/%m/%y}", *[str(m[name]) for name in columns]]
        for m in matches
    ]
    return "".join(
        ",".join(line) + "\n" for line in [["Date", *map(headers.get, columns)], *lines]
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the given input table. Missing values are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_history_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the ``match_history`` schema."""
    return make_df(spark, "match_history", rows)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each table to ``folder`` as Parquet and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def valid_matches(count: int, seed: int = 0) -> list[dict]:
    """Generate valid matches from 2018 to 2023. Teams later in the alphabet tend to score more."""
    rng, rows = random.Random(seed), []
    for match_id in range(1, count + 1):
        home, away = rng.sample(VALID_TEAMS, 2)
        fthg, ftag = (
            rng.randint(0, 1 + VALID_TEAMS.index(team)) for team in (home, away)
        )
        day = dt.date(2018, 1, 1) + dt.timedelta(days=match_id * 2100 // count)
        hst, ast = (goals + rng.randint(0, 3) for goals in (fthg, ftag))
        values = {"division": "N1", "fthg": fthg, "ftag": ftag, "hst": hst, "ast": ast}
        rows.append(make_match(match_id, str(day), home, away, **values))
    return rows


def isolated_match_group(count: int, group_id: int) -> list[dict]:
    """Generate valid matches whose team names and match IDs are unique to ``group_id``."""
    return [
        {
            **m,
            "match_id": group_id * count + m["match_id"],
            **{team: f"{m[team]} {group_id}" for team in ("home_team", "away_team")},
        }
        for m in valid_matches(count, seed=group_id)
    ]


def edge_case_matches(count: int = 1_500, seed: int = 0) -> list[dict]:
    """Generate dirty, skewed matches. One team pair plays a third of them, many on one date."""
    rng, rows = random.Random(seed), []
    ids = rng.sample([*range(-50, 2 * count), 2**40, 2**62], count)
    for match_id in ids:
        day = dt.date(2019, 1, 1) + dt.timedelta(weeks=rng.randrange(250))
        teams = [rng.choice(VALID_TEAMS * 2 + EDGE_CASE_TEAMS) for _ in range(2)]
        if rng.random() < 1 / 3:
            teams = rng.sample(VALID_TEAMS[:2], 2)
            day = rng.choice([day, dt.date(2021, 12, 31)])
        int_fields = {
            field.name: None if rng.random() < 0.1 else rng.randint(0, 4)
            for field in MATCH_FIELDS
            if field.type == "int"
        }
        new_leagues = ["Newcomer"] if day.year >= 2022 else []
        string_fields = {
            "ftr": rng.choice([*"HHHDDAA" * 5, *EDGE_CASE_RESULTS]),
            "htr": rng.choice([*"HDA", *EDGE_CASE_RESULTS]),
            "division": rng.choice(["D1", "D2", None]),
            "referee": rng.choice(
                ["A Whistle", "Card, B.", " #", "", "null", '"\r\n"', None]
            ),
            "source_file": rng.choice([f"{day.year}.csv", "copy (1).csv"]),
            "league_name": rng.choice(
                ["North", "North", "north", 'Süd, "A"', *new_leagues]
            ),
        }
        rows.append(
            make_match(match_id, str(day), *teams, **int_fields, **string_fields)
        )
    null_result = {"fthg": None, "ftag": None, "ftr": None, "league_name": "Lone"}
    return [*rows, make_match(2 * count, "2010-05-05", "Solo", "Solo", **null_result)]


def edge_case_files() -> list[dict]:
    """Build season files with varied headers, encodings, line endings and malformed records."""
    header = "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,Referee"
    valid_csv = f"{header}\nN1,13/08/05,Málaga,Ash,2,1.0,H,NA\n"
    long_field = '"' + 'halted, ""lights""; ' * 3_000 + '"'
    reordered_csv = "FTAG,,HomeTeam,Date,HomeTeam,Avg>2.5,\n3,x,Ash,1/1/06,Elm,1.9,"
    ignored_paths = [
        "north/a.CSV",
        "north/a.txt",
        "north/old/a.csv",
        "other/a.csv",
        "north.csv",
    ]
    lines = [
        'N1,1/8/2005,"Elm, Old Town","St. ""Yew""",0,0,D,"A, B"',
        "N1,2005-8-14, Ash ,Birch,1,0,H,Ref,one too many",
        "N1,2005-8-14, Ash ,Birch,1,0,H,Ref,",
        "N1,15-08-05,Ash",
        "",
        " \t",
        ",,,,,,,",
        "N1,16/08/2005,,,x,-,H,",
        "N1,31/12/2004,Ash,Birch,1,0,H,",
        'N1,17/08/2005,5" nail,"never closed,1,0,H,',
        'N1,18/08/2005,"Ash"en,"","3","N/A",back\\,lone\rreturn',
        f"N1,19/08/2005,Ash,Birch,1,0,H,{long_field}",
    ]
    return [
        make_season_file("north/plain.csv", valid_csv),
        make_season_file("north/plain (1).csv", valid_csv),
        make_season_file("north/lines.csv", "\n".join([header, *lines])),
        make_season_file(
            "north/marked.csv", valid_csv.replace("\n", "\r\n").encode("utf-8-sig")
        ),
        make_season_file("north/late_header.csv", "\r\n \n" + valid_csv + "\n\n"),
        make_season_file("north/archive.csv", make_season_csv(valid_matches(2_500))),
        make_season_file("south/latin.csv", valid_csv.encode("latin-1")),
        make_season_file(
            "south/mixed.csv",
            valid_csv.encode("utf-8-sig") + b"N1,1/1/06,\xe9\x85,Ash\n",
        ),
        make_season_file("south/order.csv", reordered_csv),
        make_season_file(
            "south/aliases.csv", 'Date,"HomeTeam",hometeam,HG,Res\n1/1/06,Ash,Elm,1,H\n'
        ),
        make_season_file("south/no_date.csv", "HomeTeam,AwayTeam,HO\nAsh,Birch,4\n"),
        make_season_file(
            "south/error.csv", "<html>\n<p>Not found, sorry</p>\n</html>\n"
        ),
        make_season_file("south/all_wide.csv", "OnlyHere\n1,2\n"),
        make_season_file("south/header.csv", header + "\n"),
        make_season_file("south/blank.csv", "\n\r\n"),
        make_season_file("south/empty.csv", b""),
        *[make_season_file(path, valid_csv) for path in ignored_paths],
    ]


def edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables, based on :func:`edge_case_matches`."""
    rng = random.Random(seed)
    matches = edge_case_matches(seed=seed)
    new_matches = [
        {**m, "match_id": 10**6 + i}
        for i, m in enumerate(edge_case_matches(60, seed + 1))
    ]
    staged_matches = [m for m in matches + new_matches if m["source_file"] < "2021"]
    return {
        "leagues": LEAGUES,
        "season_files": edge_case_files(),
        "match_history": matches,
        "staged_rows": _make_staged_rows(rng, staged_matches),
        "result_feed": _make_feed(rng, matches[:120] + new_matches[:20], matches),
        "match_odds": _generate_odds(rng, matches + new_matches),
        "fixtures": _generate_fixtures(rng),
    }


def _make_staged_rows(rng: random.Random, matches: list[dict]) -> list[dict]:
    def to_raw_string(value: object) -> str | None:
        if isinstance(value, dt.date):
            formats = ["%d/%m/%Y", "%d/%m/%y", " %Y-%m-%d\t", "%d-%m-%Y", "%d-%m-%y"]
            return rng.choice([*map(value.strftime, formats * 8), *EDGE_CASE_DATES])
        if isinstance(value, int):
            return rng.choice([*[str(value), f"{value}.0"] * 20, *EDGE_CASE_COUNTS])
        return value

    rows = [
        {
            **{
                name: to_raw_string(value)
                for name, value in rng.choice(matches).items()
            },
            "hhw": None,
        }
        for _ in range(300)
    ]
    sparse_row = {
        "league_name": "Lone",
        "source_file": "a.csv",
        "match_date": "1/1/10",
        "hhw": "1",
    }
    return [{**row, "row_id": row_id} for row_id, row in enumerate([*rows, sparse_row])]


def _make_feed(
    rng: random.Random, target_matches: list[dict], matches: list[dict]
) -> list[dict]:
    messages = [make_message(0, 0, matches[-1], is_void=True)]
    for message_id in rng.sample(range(1, 1_000), 300):
        changes = {
            name: rng.choice(matches[:-1])[name] for name in rng.sample(FEED_COLUMNS, 2)
        }
        match = rng.choice(target_matches)
        is_void = rng.random() < 0.2
        messages.append(
            make_message(message_id, rng.randrange(3), match, is_void, **changes)
        )
    return messages + rng.sample(messages, 30)


def _generate_odds(rng: random.Random, matches: list[dict]) -> list[dict]:
    prices = [
        *[1.2, 1.5, 2.0, 3.0, 3.5, 7.0] * 4,
        None,
        0.0,
        1.0,
        1e18,
        math.inf,
        math.nan,
    ]
    quotes = [
        {
            "match_id": rng.choice(matches)["match_id"],
            "bookmaker": rng.choice(["Pine", "Ürbet"]),
            "is_closing": rng.random() < 0.5,
            "home_odds": rng.choice(prices),
            "away_odds": rng.choice(prices),
        }
        for _ in range(900)
    ]
    home_win = next(
        m for m in matches if m["ftr"] == "H" and m["match_date"].year >= 2022
    )
    single_class_quote = {
        "bookmaker": "Once",
        "is_closing": True,
        "home_odds": 1.5,
        "away_odds": 4.0,
    }
    return [
        *quotes,
        *quotes[:50],
        {**single_class_quote, "match_id": home_win["match_id"]},
    ]


def _generate_fixtures(rng: random.Random) -> list[dict]:
    team_names = [
        *VALID_TEAMS,
        *EDGE_CASE_TEAMS,
        "ash",
        "bIRCH",
        "málaga",
        "Nobody",
        "Solo",
    ]
    timestamps = [None, dt.datetime(2021, 12, 31, 23, 59), dt.datetime(2022, 1, 1)]
    return [
        {
            "fixture_id": fixture_id,
            "home_team": rng.choice(team_names),
            "away_team": rng.choice(team_names),
            "requested_at": rng.choice(
                [*timestamps, dt.datetime(rng.randint(2018, 2025), 2, 5, 12)]
            ),
        }
        for fixture_id in range(400)
    ]
