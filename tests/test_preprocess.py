"""Tests that season file cleaning avoids redundant per-field expression evaluation."""

from matchframe.plans import preprocess
from tests import samples
from tests.comparison import explain_plan


def test_field_lookup_is_evaluated_once_and_missing_values_become_null(spark):
    csv_text = "Date,HomeTeam,AwayTeam,FTHG,FTR\n01/05/20,Ash,NA,NaN,\nN/A,Ash\n02/05/20,null,,NA,H\n"
    lines_df = preprocess._classify_lines(
        samples.make_df(
            spark, "season_files", [samples.make_season_file("north/a.csv", csv_text)]
        ),
        samples.make_df(spark, "leagues", samples.LEAGUES),
        preprocess.STUDY_PERIOD,
    )
    assert explain_plan(lines_df).count("element_at(fields") == 1
    assert sorted(
        lines_df.select("verdict", "home_team", "away_team", "fthg", "ftr").collect()
    ) == [
        ("blank_match", None, None, None, "H"),
        ("no_date", "Ash", None, None, None),
        ("rows_kept", "Ash", None, None, None),
    ]
