"""Report jobs: standings-derived, fact-derived and rescoring reports.

Each job takes a Spark session and the folder holding the feed tables and
returns the report as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.jobs.layers import Layers
from pitwall.plans import careers, connections, corrections, deliveries, eras, form, odds, ratings, reports, titles
from pitwall.session import stored

# The race a classification page opens on when none is chosen.
DEFAULT_RACE = (2024, 1)
# The championship in progress whose title odds are shown, and its last round so far.
DEFAULT_ODDS = (2026, 12)
# The last day of each quarter, for which earlier standings are compared.
DEFAULT_DAYS = [date(year, month, day) for year in (2025, 2026) for month, day in ((3, 31), (6, 30), (9, 30), (12, 31))]


def season_top_n(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Driver standings rows ranked n or better, every season, ties included."""
    return reports.season_top_n(Layers(spark, tables_dir).driver_standings, n)


def season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers and constructors standing first in each season."""
    layers = Layers(spark, tables_dir)
    return reports.season_champions(layers.driver_standings, layers.constructor_standings)


def season_over_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's change in points and standing since its previous season."""
    return reports.season_over_season(Layers(spark, tables_dir).driver_standings)


def team_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's share of season points and gap to the leading team."""
    return reports.team_comparison(Layers(spark, tables_dir).constructor_standings)


def career_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's running career totals, season by season."""
    return reports.career_history(Layers(spark, tables_dir).driver_standings)


def constructor_season_top_n(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Constructor standings rows ranked n or better, every season, ties included."""
    return reports.season_top_n(Layers(spark, tables_dir).constructor_standings, n)


def constructor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's change since its previous season and running career totals."""
    return reports.constructor_history(Layers(spark, tables_dir).constructor_standings)


def career_record_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who broke the all-time records for wins and podiums, when, and by how much."""
    return reports.career_record_progression(Layers(spark, tables_dir).silver("results"))


def corrections_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's season as first delivered and after all corrections."""
    feeds = Layers(spark, tables_dir).feeds
    return corrections.corrections_impact(feeds.table("results"), feeds.table("sprints"))


def standings_as_known_on(spark: SparkSession, tables_dir: str, days: Sequence[date] = DEFAULT_DAYS) -> DataFrame:
    """Every season's driver standings as the files delivered by given days gave them."""
    feeds = Layers(spark, tables_dir).feeds
    return deliveries.standings_as_known_on(feeds.table("results"), feeds.table("sprints"), days)


def title_decided_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The round at which each season's driver and team championship was decided."""
    feeds = Layers(spark, tables_dir).feeds
    versions = deliveries.latest_versions(feeds.table("results"), feeds.table("sprints"))
    return titles.title_decided_round(stored(versions, "versions"))


def title_odds(spark: SparkSession, tables_dir: str, season: int = DEFAULT_ODDS[0], after_round: int = DEFAULT_ODDS[1]) -> DataFrame:
    """Each driver's chance of a championship still in progress."""
    feeds = Layers(spark, tables_dir).feeds
    return odds.title_odds(feeds.table("results"), feeds.table("sprints"), feeds.table("races"), season, after_round)


def form_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's races, points and wins in the year up to each race day it entered."""
    feeds = Layers(spark, tables_dir).feeds
    return form.form_by_date(deliveries.latest_versions(feeds.table("results"), feeds.table("sprints")), feeds.table("races"))


def driver_connections(spark: SparkSession, tables_dir: str, driver: str | None = None) -> DataFrame:
    """The shortest chain of teammates from one driver, by default the most successful, to every other."""
    return connections.driver_connections(Layers(spark, tables_dir).feeds.table("results"), driver)


def team_eras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's history split into eras of steady strength."""
    return eras.team_eras(Layers(spark, tables_dir).feeds.table("results"))


def similar_careers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every driver, the drivers of any era whose careers ran most alike."""
    return careers.similar_careers(Layers(spark, tables_dir).feeds.table("results"), k)


def driver_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver rated apart from the cars it drove."""
    return ratings.driver_ratings(Layers(spark, tables_dir).silver("results"))


def driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time career summary per driver."""
    return reports.driver_career_summary(Layers(spark, tables_dir).driver_standings)


def constructor_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time summary per constructor."""
    return reports.constructor_career_summary(Layers(spark, tables_dir).constructor_standings)


def standings_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Championship progression after every round."""
    return reports.standings_by_round(Layers(spark, tables_dir).fact)


def constructor_standings_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's championship progression after every round it entered."""
    return reports.standings_by_round(Layers(spark, tables_dir).fact, "constructor_id")


def points_leader_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the championship lead changed hands in each season."""
    return reports.points_leader_changes(Layers(spark, tables_dir).fact)


def team_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers of each team per season."""
    return reports.team_lineups(Layers(spark, tables_dir).fact)


def team_points_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's season points split among its drivers."""
    return reports.team_points_split(Layers(spark, tables_dir).fact)


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per season."""
    return reports.season_summary(Layers(spark, tables_dir).fact)


def results_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race entries per season by finishing status."""
    return reports.results_by_status(Layers(spark, tables_dir).fact)


def pole_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a start from grid slot 1 becomes a win, per season."""
    return reports.pole_conversion(Layers(spark, tables_dir).fact)


def grid_to_finish_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places gained from grid to finish, per season and driver."""
    return reports.grid_to_finish_gain(Layers(spark, tables_dir).fact)


def reliability_by_constructor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team reliability per season."""
    return reports.reliability_by_constructor(Layers(spark, tables_dir).fact)


def sprint_vs_race_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's season points split between races and sprints."""
    return reports.sprint_vs_race_points(Layers(spark, tables_dir).fact)


def podium_rate_by_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Podium and win rates by grid slot and decade."""
    return reports.podium_rate_by_grid(Layers(spark, tables_dir).fact)


def teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified teammates met and beaten per season, driver and team."""
    return reports.teammate_head_to_head(Layers(spark, tables_dir).fact)


def win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive race wins per driver."""
    return reports.win_streaks(Layers(spark, tables_dir).fact)


def nationality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of race entries and wins per nationality and season."""
    layers = Layers(spark, tables_dir)
    return reports.nationality_trend(layers.fact, layers.silver("drivers"))


def region_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points, wins and active drivers per season and nationality region."""
    layers = Layers(spark, tables_dir)
    return reports.region_standings(layers.fact, layers.dim_drivers)


def race_classification(
    spark: SparkSession, tables_dir: str, season: int = DEFAULT_RACE[0], round_: int = DEFAULT_RACE[1]
) -> DataFrame:
    """One race's classification page."""
    layers = Layers(spark, tables_dir)
    return reports.race_classification(
        layers.fact, layers.dim_drivers, layers.dim_constructors, season, round_
    )


def driver_rivalry(
    spark: SparkSession, tables_dir: str, driver_a: str | None = None, driver_b: str | None = None
) -> DataFrame:
    """Two drivers' head-to-head per season.

    A driver not given is the one with the most race wins among the others.
    Without two such drivers the result is empty.
    """
    fact = Layers(spark, tables_dir).fact
    if driver_a is None or driver_b is None:
        others = iter([d for d in reports.top_winners(fact, 3) if d not in (driver_a, driver_b)])
        driver_a = driver_a or next(others, "")
        driver_b = driver_b or next(others, "")
    return reports.driver_rivalry(fact, driver_a, driver_b)


def wins_by_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race wins per circuit and driver across all seasons."""
    layers = Layers(spark, tables_dir)
    return reports.wins_by_circuit(layers.fact, layers.dim_races)


def circuit_winners_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most successful drivers and teams at each circuit per decade."""
    layers = Layers(spark, tables_dir)
    return reports.circuit_winners_by_decade(layers.wins, layers.dim_races)


def circuit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and over which seasons each circuit hosted a race."""
    return reports.circuit_history(Layers(spark, tables_dir).dim_races)


def youngest_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each winner's first win and age at that win."""
    layers = Layers(spark, tables_dir)
    return reports.youngest_winners(layers.silver("results"), layers.silver("drivers"))


SCORING_SCHEMA = T.StructType(
    [
        T.StructField("session_type", T.StringType()),
        T.StructField("finish_position", T.IntegerType()),
        T.StructField("points", T.DoubleType()),
    ]
)


def default_scoring(spark: SparkSession) -> DataFrame:
    """The default scoring table as a DataFrame."""
    return spark.createDataFrame(reports.default_scoring_rows(), SCORING_SCHEMA)


def assign_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row rescored from the default scoring table."""
    return reports.assign_points(Layers(spark, tables_dir).whole_fact, default_scoring(spark))


def points_rescore_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed points against points assigned from places, per season and driver."""
    return reports.points_rescore_comparison(assign_points(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """A bounded, ordered preview of the results fact."""
    return reports.preview_rows(Layers(spark, tables_dir).whole_fact, n)
