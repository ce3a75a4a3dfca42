"""Slow and plain versions of the operators, one row at a time, to check the real ones against."""

import csv
import datetime as dt
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import mean

from matchframe.schema import MATCH_FIELDS

MISSING = {"", "NA", "N/A", "NaN", "null"}
HOST_SCORE = {"H": 1.0, "D": 0.5, "A": 0.0}


@dataclass
class ParsedFile:
    """A season file with its data lines as line number, text and fields."""

    path: str
    league: str
    encoding: str
    header: list[str]
    lines: list[tuple[int, str, list[str]]]

    def records(self) -> Iterator[tuple[int, dict[str, str | None]]]:
        for line_no, _, fields in self.lines:
            if len(fields) <= len(self.header):
                padded = fields + [""] * (len(self.header) - len(fields))
                values = {name: padded[self.header.index(name)] for name in self.header}
                yield line_no, {
                    k: None if v in MISSING else v for k, v in values.items()
                }


def split_line(line: str) -> list[str]:
    stand_in = "\N{SYMBOL FOR CARRIAGE RETURN}"
    return [
        f.replace(stand_in, "\r")
        for f in next(csv.reader([line.replace("\r", stand_in)]))
    ]


def parse_files(files: list[dict], leagues: list[dict]) -> Iterator[ParsedFile]:
    league_of = {league["folder"]: league["league_name"] for league in leagues}
    for file in files:
        folder, _, name = file["file_path"].rpartition("/")
        if folder not in league_of or not name.endswith(".csv"):
            continue
        try:
            text, encoding = file["file_bytes"].decode("utf-8-sig"), "utf-8"
        except UnicodeDecodeError:
            text, encoding = file["file_bytes"].decode("latin-1"), "latin-1"
        numbered = enumerate(re.split("\r?\n", text), start=1)
        lines = [
            (n, line, split_line(line)) for n, line in numbered if line.strip(" \t")
        ]
        header = lines[0][2] if lines else []
        yield ParsedFile(
            file["file_path"], league_of[folder], encoding, header, lines[1:]
        )


def to_date(text: str | None) -> dt.date | None:
    found = re.fullmatch("([0-9]+)([/-])([0-9]{1,2})\\2([0-9]+)", (text or "").strip())
    if not found:
        return None
    first, mark, month, last = found.groups()
    if len(first) == 4 and mark == "-" and len(last) <= 2:
        year, day = int(first), int(last)
    elif len(first) <= 2 and len(last) == 4:
        year, day = int(last), int(first)
    elif len(first) <= 2 and len(last) == 2:
        year = 1951 + (int(last) - 51) % 100
        day = int(first)
    else:
        return None
    try:
        return dt.date(year, int(month), day)
    except ValueError:
        return None


def to_count(text: str | None) -> int | None:
    digits = (text or "").removesuffix(".0")
    return (
        int(digits)
        if digits.isascii() and digits.isdigit() and len(digits) <= 9
        else None
    )


def cleaned_matches(files: list[dict], leagues: list[dict]) -> Iterator[dict]:
    convert = {"date": to_date, "int": to_count, "string": lambda text: text}
    for file in parse_files(files, leagues):
        for line_no, record in file.records():
            row = {f.name: convert[f.type](record.get(f.header)) for f in MATCH_FIELDS}
            is_match = any(
                row[n] is not None for n in ("home_team", "away_team", "fthg", "ftag")
            )
            if (
                row["match_date"]
                and 2005 <= row["match_date"].year <= 2025
                and is_match
            ):
                name = file.path.rpartition("/")[2]
                yield {
                    "league_name": file.league,
                    "source_file": name,
                    "line_no": line_no,
                    **row,
                }


def _sorted_distinct_team_matches(matches: list[dict]) -> list[dict]:
    named = [m for m in matches if None not in (m["home_team"], m["away_team"])]
    different = [m for m in named if m["home_team"] != m["away_team"]]
    return sorted(different, key=lambda m: (m["match_date"], m["match_id"]))


def elo_ratings(matches: list[dict]) -> list[tuple]:
    trails = defaultdict(lambda: [1500.0])
    for m in _sorted_distinct_team_matches(matches):
        if m["ftr"] in HOST_SCORE:
            host, visitor = (
                trails[m["league_name"], m[t]] for t in ("home_team", "away_team")
            )
            gain = 20 * (
                HOST_SCORE[m["ftr"]] - 1 / (1 + 10 ** ((visitor[-1] - host[-1]) / 400))
            )
            host.append(host[-1] + gain)
            visitor.append(visitor[-1] - gain)
    return [
        (*key, len(trail) - 1, trail[-1], max(trail[1:]))
        for key, trail in trails.items()
    ]


def team_strengths(matches: list[dict]) -> list[tuple]:
    opponents, score = defaultdict(list), Counter()
    for m in _sorted_distinct_team_matches(matches):
        if m["ftr"] in HOST_SCORE:
            opponents[m["home_team"]].append(m["away_team"])
            opponents[m["away_team"]].append(m["home_team"])
            score[m["home_team"]] += HOST_SCORE[m["ftr"]]
            score[m["away_team"]] += 1 - HOST_SCORE[m["ftr"]]
    s = dict.fromkeys(opponents, 1.0)
    for _ in range(20):
        s = {
            t: (score[t] + 1)
            / (2 / (s[t] + 1) + sum(1 / (s[t] + s[o]) for o in opponents[t]))
            for t in s
        }
    return [(team, len(opponents[team]), score[team], s[team]) for team in s]


def attack_defence_ratings(matches: list[dict]) -> Iterator[tuple]:
    seasons = defaultdict(list)
    for m in _sorted_distinct_team_matches(matches):
        if all(m[goals] is not None and m[goals] >= 0 for goals in ("fthg", "ftag")):
            seasons[m["league_name"], m["match_date"].year].append(m)
    for key, season in seasons.items():
        base = {goals: mean(m[goals] for m in season) for goals in ("fthg", "ftag")}
        games = defaultdict(list)
        for m in season:
            games[m["home_team"]].append((m, m["away_team"], "fthg", "ftag"))
            games[m["away_team"]].append((m, m["home_team"], "ftag", "fthg"))
        attack, defence = dict.fromkeys(games, 1.0), dict.fromkeys(games, 1.0)
        for _ in range(10):
            for team, played in games.items():
                expected = sum(
                    base[own] * defence[opponent] for _, opponent, own, _ in played
                )
                attack[team] = (1 + sum(m[own] for m, _, own, _ in played)) / (
                    1 + expected
                )
            for team, played in games.items():
                expected = sum(
                    base[other] * attack[opponent] for _, opponent, _, other in played
                )
                defence[team] = (1 + sum(m[other] for m, _, _, other in played)) / (
                    1 + expected
                )
        yield from (
            (*key, team, len(games[team]), attack[team], defence[team])
            for team in games
        )


def connected_teams(matches: list[dict]) -> list[tuple]:
    groups: dict[str, set[str]] = {}
    for m in matches:
        host, visitor = m["home_team"], m["away_team"]
        if host is not None and visitor is not None:
            joined = groups.get(host, {host}) | groups.get(visitor, {visitor})
            groups.update(dict.fromkeys(joined, joined))
    return [(team, min(group), len(group)) for team, group in groups.items()]


def mean_recall(outcomes: list[tuple[str, str]]) -> float:
    """The mean over H and A of the share of those results that were predicted."""
    return mean(
        mean(pred == label for ftr, pred in outcomes if ftr == label) for label in "HA"
    )
