"""Pure-Python reference implementations of the summary queries. Each takes its input tables."""

import datetime as dt
import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from statistics import fmean, linear_regression, pstdev

from matchframe.operators.features import ALL_FEATURES

TEST_START = dt.date(2022, 1, 1)
POINTS = {"home": {"H": 3, "D": 1, "A": 0}, "away": {"H": 0, "D": 1, "A": 3}}
COLUMNS_BY_VENUE = {
    "home": "home_team fthg ftag home_shots hst hc hf hy hr".split(),
    "away": "away_team ftag fthg away_shots ast ac af ay ar".split(),
}
STATISTICS = ("shots", "on_target", "corners", "fouls", "yellow", "red")


def group_by(rows: Iterable[dict], *columns: str) -> Iterable[tuple[tuple, list[dict]]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row.get(column) for column in columns)].append(row)
    return groups.items()


def drop_nulls(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [row for row in rows if all(row[column] is not None for column in columns)]


def average(rows: list[dict], column: str, min_count: int = 1) -> float | None:
    values = [row[column] for row in drop_nulls(rows, column)]
    return fmean(values) if len(values) >= min_count else None


def total(rows: list[dict], column: str) -> int:
    return sum(row[column] for row in drop_nulls(rows, column))


def count(rows: list[dict], column: str, value: object) -> int:
    return sum(row[column] == value for row in rows)


def ratio(
    numerator: float, denominator: float, default: float | None = None
) -> float | None:
    return numerator / denominator if denominator else default


def min_max(rows: list[dict], column: str) -> tuple:
    return min(row[column] for row in rows), max(row[column] for row in rows)


def with_derived_fields(matches: list[dict]) -> list[dict]:
    return [
        m
        | {
            "year": (day := m["match_date"]).year,
            "month": day.month,
            "weekday": day.isoweekday(),
        }
        | {"goals": None if None in (m["fthg"], m["ftag"]) else m["fthg"] + m["ftag"]}
        for m in sorted(matches, key=lambda m: (m["match_date"], m["match_id"]))
    ]


def appearances(matches: list[dict]) -> list[dict]:
    aliases = ("team", "scored", "conceded", *STATISTICS)
    return [
        m
        | {alias: m[column] for alias, column in zip(aliases, columns, strict=True)}
        | {"venue": venue, "points": POINTS[venue].get(m["ftr"])}
        for m in with_derived_fields(matches)
        for venue, columns in COLUMNS_BY_VENUE.items()
    ]


def league_row_counts(match_history: list[dict]) -> Iterator[tuple]:
    for key, rows in group_by(match_history, "league_name"):
        yield *key, len(rows), *min_max(rows, "match_date")


def season_standings(match_history: list[dict]) -> Iterator[tuple]:
    played = drop_nulls(
        appearances(match_history), "home_team", "away_team", "goals", "points"
    )
    for season, season_rows in group_by(played, "league_name", "source_file"):
        teams = dict(group_by(season_rows, "team"))
        sum_columns = ("scored", "conceded", "points")
        sums = {
            team: [total(rows, name) for name in sum_columns]
            for team, rows in teams.items()
        }
        rank_keys = {
            team: (points, gf - ga, gf) for team, (gf, ga, points) in sums.items()
        }
        for team, rows in teams.items():
            outcomes = [count(rows, "points", points) for points in (3, 1, 0)]
            rank = 1 + sum(other > rank_keys[team] for other in rank_keys.values())
            yield *season, *team, len(rows), *outcomes, *sums[team], rank


def pair_records(match_history: list[dict]) -> Iterator[tuple]:
    valid_rows = drop_nulls(appearances(match_history), "home_team", "away_team")
    paired = [
        row | {"other": max(row["home_team"], row["away_team"])} for row in valid_rows
    ]
    for (team, opponent), rows in group_by(paired, "team", "other"):
        wins = count(rows, "points", 3)
        losses = count(rows, "points", 0)
        if team != opponent:
            record = len(rows), wins, losses, len(rows) - wins - losses
            yield team, opponent, *record, *min_max(rows, "match_date")


def referee_cards(match_history: list[dict]) -> Iterator[tuple]:
    booking_points = [
        m | {"home": 10 * m["hy"] + 25 * m["hr"], "away": 10 * m["ay"] + 25 * m["ar"]}
        for m in drop_nulls(match_history, "hy", "ay", "hr", "ar")
    ]
    for league, league_rows in group_by(booking_points, "league_name"):
        league_avg = average(league_rows, "home") + average(league_rows, "away")
        for referee, rows in group_by(drop_nulls(league_rows, "referee"), "referee"):
            home = average(rows, "home")
            away = average(rows, "away")
            yield *league, *referee, len(rows), home, away, ratio(
                home + away, league_avg
            )


def team_statistics(match_history: list[dict]) -> Iterator[tuple]:
    valid_rows = drop_nulls(appearances(match_history), "team")
    for key, rows in group_by(valid_rows, "league_name", "year", "team"):
        shot_rows = drop_nulls(rows, "scored", "on_target")
        conversion_rate = ratio(
            total(shot_rows, "scored"), total(shot_rows, "on_target")
        )
        yield *key, len(rows), *[
            average(rows, name) for name in STATISTICS
        ], conversion_rate


def team_home_advantage(match_history: list[dict]) -> Iterator[tuple]:
    def aggregate_by_venue(rows: list[dict]) -> tuple[list[int], list[float | None]]:
        groups = [[row for row in rows if row["venue"] == venue] for venue in POINTS]
        return [*map(len, groups)], [
            ratio(total(group, "points"), len(group)) for group in groups
        ]

    for league, league_rows in group_by(appearances(match_history), "league_name"):
        _, (league_home, league_away) = aggregate_by_venue(league_rows)
        for team, rows in group_by(drop_nulls(league_rows, "team"), "team"):
            played, (home, away) = aggregate_by_venue(rows)
            if len(rows) >= 30 and all(played):
                yield *league, *team, *played, home, away, home - away, league_home - league_away


def goals_stability(match_history: list[dict]) -> Iterator[tuple]:
    for league, rows in group_by(
        drop_nulls(with_derived_fields(match_history), "goals"), "league_name"
    ):
        yearly = {
            year: average(year_rows, "goals")
            for (year,), year_rows in group_by(rows, "year")
        }
        means = list(yearly.values())
        trend = linear_regression(list(yearly), means).slope if len(means) > 1 else None
        yield *league, len(means), fmean(means), pstdev(means), trend


def home_adv_by_year(match_history: list[dict]) -> Iterator[tuple]:
    for grouping_set in [
        ("league_name", "year"),
        ("league_name", "all"),
        ("all", "year"),
        ("all", "all"),
    ]:
        for key, rows in group_by(with_derived_fields(match_history), *grouping_set):
            home = count(rows, "ftr", "H")
            away = count(rows, "ftr", "A")
            n = len(rows)
            z_score = ratio(home - away, math.sqrt(home + away))
            yield *key, n, home, away, 100 * home / n, 3 * (home - away) / n, z_score


def month_weekday_profile(match_history: list[dict]) -> Iterator[tuple]:
    for date_part in ("month", "weekday"):
        for (league, value), rows in group_by(
            with_derived_fields(match_history), "league_name", date_part
        ):
            home_win_pct = 100 * count(rows, "ftr", "H") / len(rows)
            yield league, date_part, value, len(rows), average(
                rows, "goals"
            ), home_win_pct


def half_time_transitions(match_history: list[dict]) -> Iterator[tuple]:
    valid_rows = [m for m in match_history if {m["htr"], m["ftr"]} <= set("HDA")]
    for half_time_key, half_time_rows in group_by(valid_rows, "league_name", "htr"):
        for full_time_key, rows in group_by(half_time_rows, "ftr"):
            yield *half_time_key, *full_time_key, len(rows), len(rows) / len(
                half_time_rows
            )


def duplicate_matches(match_history: list[dict]) -> Iterator[tuple]:
    valid_rows = drop_nulls(match_history, "home_team", "away_team")
    for key, rows in group_by(
        valid_rows, "league_name", "match_date", "home_team", "away_team"
    ):
        files = group_by(rows, "source_file")
        outcomes = group_by(rows, "fthg", "ftag", "ftr")
        if len(rows) > 1:
            yield *key, len(rows), len(files), *min_max(rows, "match_id"), len(
                outcomes
            ) > 1


def team_name_variants(match_history: list[dict]) -> Iterator[tuple]:
    variants = defaultdict(Counter)
    for row in drop_nulls(appearances(match_history), "team"):
        variants[unicodedata.normalize("NFC", row["team"]).strip(" ").lower()][
            row["team"]
        ] += 1
    for key, counts in variants.items():
        if len(counts) > 1:
            yield from (
                (team, key, n, max(sorted(counts), key=counts.get))
                for team, n in counts.items()
            )


def fixture_form_as_of(
    fixtures: list[dict], match_history: list[dict]
) -> Iterator[tuple]:
    played = drop_nulls(appearances(match_history), "home_team", "away_team")
    histories = dict(
        group_by([r | {"name": r["team"].lower()} for r in played], "venue", "name")
    )
    for fixture in fixtures:
        values, as_of_date = [], (fixture["requested_at"] or dt.datetime.min).date()
        for venue in POINTS:
            team = fixture[f"{venue}_team"]
            history = histories.get((venue, team and team.lower()), [])
            rows = [row for row in history if row["match_date"] < as_of_date][-5:]
            values += [len(rows), rows[-1]["match_date"] if rows else None]
            values += [
                average(rows, metric, 3) for metric in ("scored", "conceded", "points")
            ]
        yield fixture["fixture_id"], *values


def snapshot_lookup(
    fixtures: list[dict], match_history: list[dict], features: list[dict]
) -> Iterator[tuple]:
    features_by_id = {row["match_id"]: row for row in features}
    snapshots = {}
    with_features = [
        row for row in appearances(match_history) if row["match_id"] in features_by_id
    ]
    latest_rows = [rows[-1] for _, rows in group_by(with_features, "venue", "team")]
    for row in sorted(
        latest_rows, key=lambda row: (row["match_date"], row["match_id"])
    ):
        columns = [
            f"{row['venue']}_{name}"
            for name in ("avg_gf", "avg_ga", "avg_pts", "win_rate")
        ]
        form = [
            row["team"],
            row["match_id"],
            *map(features_by_id[row["match_id"]].get, columns),
        ]
        snapshots.setdefault((row["venue"], row["team"].lower()), form)
    for fixture in fixtures:
        raw_names = {venue: fixture[f"{venue}_team"] for venue in POINTS}
        home, away = (
            snapshots.get((v, t and t.lower()), [None] * 6)
            for v, t in raw_names.items()
        )
        yield fixture["fixture_id"], *home, *away


def train_test_split(features: list[dict]) -> dict[str, list[dict]]:
    non_draws = [row for row in features if row["ftr"] in ("H", "A")]
    return {
        "train": [row for row in non_draws if row["match_date"] < TEST_START],
        "test": [row for row in non_draws if row["match_date"] >= TEST_START],
    }


def weighted_training_split(features: list[dict]) -> Iterator[tuple]:
    for split, rows in train_test_split(features).items():
        class_counts = Counter(row["ftr"] for row in rows)
        for row in rows:
            weight = (
                len(rows) / len(class_counts) / class_counts[row["ftr"]]
                if split == "train"
                else None
            )
            yield row["match_id"], row["match_date"], row["ftr"], split, weight


def encode_features(features: list[dict]) -> Iterator[tuple]:
    splits = train_test_split(features)
    leagues = sorted({row["league_name"] for row in splits["train"]})
    for split, rows in splits.items():
        for row in rows:
            one_hot = [float(league == row["league_name"]) for league in leagues]
            league_index = one_hot.index(1) if any(one_hot) else None
            values = [*map(row.get, ALL_FEATURES)]
            yield row["match_id"], split, int(
                row["ftr"] == "H"
            ), league_index, values + one_hot


def feature_drift(features: list[dict]) -> Iterator[tuple]:
    for name in ALL_FEATURES:
        train, test = (
            [row[name] for row in rows] for rows in train_test_split(features).values()
        )
        shift = ratio(fmean(test) - fmean(train), pstdev(train))
        yield name, fmean(train), fmean(test), pstdev(train), pstdev(test), shift


def forecasts(match_odds: list[dict], match_history: list[dict]) -> list[dict]:
    results = {
        m["match_id"]: m["ftr"] for m in match_history if m["match_date"] >= TEST_START
    }
    rows = []
    for quote in drop_nulls(match_odds, "home_odds", "away_odds"):
        home = quote["home_odds"]
        away = quote["away_odds"]
        result = results.get(quote["match_id"])
        if 1 < home < math.inf and 1 < away < math.inf and result in ("H", "A"):
            p = away / (home + away)
            pred = "H" if home < away else "A"
            rows.append(
                quote | {"ftr": result, "pred": pred, "p": p, "right": pred == result}
            )
    return rows


def class_scores(rows: list[dict]) -> dict[str, tuple[float, float, float, int]]:
    scores = {}
    for label in {row[name] for row in rows for name in ("ftr", "pred")}:
        actual = count(rows, "ftr", label)
        predicted = count(rows, "pred", label)
        tp = sum(row["ftr"] == row["pred"] == label for row in rows)
        f1 = 2 * tp / (actual + predicted)
        scores[label] = ratio(tp, predicted, 0.0), ratio(tp, actual, 0.0), f1, actual
    return scores


def forecast_metrics(
    match_odds: list[dict], match_history: list[dict]
) -> Iterator[tuple]:
    for key, rows in group_by(
        forecasts(match_odds, match_history), "bookmaker", "is_closing"
    ):
        likelihoods = [
            max(1e-15, row["p"] if row["ftr"] == "H" else 1 - row["p"]) for row in rows
        ]
        macro_f1 = fmean(scores[2] for scores in class_scores(rows).values())
        yield *key, len(rows), average(rows, "right"), macro_f1, -fmean(
            map(math.log, likelihoods)
        )


def forecast_class_report(
    match_odds: list[dict], match_history: list[dict]
) -> Iterator[tuple]:
    for key, rows in group_by(forecasts(match_odds, match_history), "bookmaker"):
        scores = class_scores(rows)
        *columns, supports = zip(*scores.values(), strict=True)
        yield from ((*key, label, *values) for label, values in scores.items())
        yield *key, "macro avg", *map(fmean, columns), len(rows)
        yield *key, "weighted avg", *[
            fmean(column, supports) for column in columns
        ], len(rows)


def forecast_calibration(
    match_odds: list[dict], match_history: list[dict]
) -> Iterator[tuple]:
    binned = [
        row | {"band": min(9, int(10 * row["p"] + 1e-9)), "won": row["ftr"] == "H"}
        for row in forecasts(match_odds, match_history)
    ]
    for key, rows in group_by(binned, "bookmaker", "band"):
        brier = fmean((row["p"] - row["won"]) ** 2 for row in rows)
        yield *key, len(rows), average(rows, "p"), average(rows, "won"), brier


QUERIES: list[Callable[..., Iterator[tuple]]] = [
    league_row_counts,
    season_standings,
    pair_records,
    referee_cards,
    team_statistics,
    team_home_advantage,
    goals_stability,
    home_adv_by_year,
    month_weekday_profile,
    half_time_transitions,
    duplicate_matches,
    team_name_variants,
    fixture_form_as_of,
    snapshot_lookup,
    weighted_training_split,
    encode_features,
    feature_drift,
    forecast_metrics,
    forecast_class_report,
    forecast_calibration,
]
