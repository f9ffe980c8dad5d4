"""Reports over the gold layer: rankings, comparisons, histories and records.

Every report is a ``DataFrame -> DataFrame`` function of the fact, the
dimensions or the standings. Windows are only partitioned by an entity
(a driver, a team-race) whose row count is bounded by the number of races,
never by a season as a whole; season-wide totals are computed with a
grouped aggregate and joined back, and season-wide ranks use the score
histogram of :mod:`pitwall.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import season_number, sum_points
from pitwall.operators.ranking import rank_within

RACE = "RACE"
SPRINT = "SPRINT"


def _races(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("session_type") == F.lit(RACE))


def _points() -> F.Column:
    return F.col("points").cast("double")


def _ratio(num: str, den: str) -> F.Column:
    return (F.col(num).cast("double") / F.col(den).cast("double"))


def _season_share(count: str) -> F.Column:
    """Share of the season's total, over counts already grouped to a few rows a season."""
    return F.col(count).cast("double") / F.sum(count).over(Window.partitionBy("season"))


# --------------------------------------------------------------------------
# Standings-derived reports
# --------------------------------------------------------------------------


def season_top_n(standings: DataFrame, n: int = 10) -> DataFrame:
    """Standings rows ranked ``n`` or better; ties can give more than n rows."""
    return standings.where(F.col("standing") <= F.lit(n))


def season_champions(drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Drivers and constructors standing first, one row per shared first place."""
    cols = ["season", "entity", "id", "name", "total_points", "number_of_wins"]
    d = drivers.where(F.col("standing") == 1).select(
        "season",
        F.lit("driver").alias("entity"),
        F.col("driver_id").alias("id"),
        F.col("driver_name").alias("name"),
        "total_points",
        "number_of_wins",
    )
    c = constructors.where(F.col("standing") == 1).select(
        "season",
        F.lit("constructor").alias("entity"),
        F.col("constructor_id").alias("id"),
        F.col("constructor_name").alias("name"),
        "total_points",
        "number_of_wins",
    )
    return d.unionByName(c).select(*cols)


def season_over_season(standings: DataFrame) -> DataFrame:
    """Change in points and standing since the driver's previous season entered."""
    w = Window.partitionBy("driver_id").orderBy("season")
    prev_points = F.lag("total_points").over(w)
    prev_standing = F.lag("standing").over(w)
    return standings.select(
        "driver_id",
        "season",
        "total_points",
        "standing",
        F.lag("season").over(w).alias("prev_season"),
        (F.col("total_points") - prev_points).alias("points_change"),
        (prev_standing - F.col("standing")).cast("int").alias("standing_change"),
    )


def team_comparison(standings: DataFrame) -> DataFrame:
    """Each team's share of its season's points and its gap to the leader."""
    totals = standings.groupBy("season").agg(
        F.sum("total_points").alias("_season_points"),
        F.max("total_points").alias("_leader_points"),
    )
    return standings.join(totals, "season").select(
        "season",
        "constructor_id",
        "total_points",
        F.when(F.col("_season_points") != 0, F.col("total_points") / F.col("_season_points"))
        .alias("points_share"),
        (F.col("_leader_points") - F.col("total_points")).alias("gap_to_leader"),
    )


def career_history(standings: DataFrame) -> DataFrame:
    """Running career totals per driver, season by season."""
    w = (
        Window.partitionBy("driver_id")
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    title = F.when(F.col("standing") == 1, 1).otherwise(0)
    return standings.select(
        "driver_id",
        "season",
        F.sum("total_points").over(w).alias("career_points"),
        F.sum("number_of_wins").over(w).alias("career_wins"),
        F.sum("number_of_podiums").over(w).alias("career_podiums"),
        F.sum(title).over(w).cast("bigint").alias("career_titles"),
        F.count(F.lit(1)).over(w).alias("seasons_entered"),
    )


def constructor_history(standings: DataFrame) -> DataFrame:
    """Each team's seasons with the change since its previous one and running career totals."""
    seasons = Window.partitionBy("constructor_id").orderBy("season")
    to_date = seasons.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return standings.select(
        "season",
        "constructor_id",
        "total_points",
        "number_of_wins",
        "number_of_podiums",
        "standing",
        F.lag("season").over(seasons).alias("prev_season"),
        (F.col("total_points") - F.lag("total_points").over(seasons)).alias("points_change"),
        (F.lag("standing").over(seasons) - F.col("standing")).alias("standing_change"),
        F.sum("total_points").over(to_date).alias("career_points"),
        F.sum("number_of_wins").over(to_date).alias("career_wins"),
        F.sum("number_of_podiums").over(to_date).alias("career_podiums"),
        F.count_if(F.col("standing") == 1).over(to_date).alias("career_titles"),
        F.count(F.lit(1)).over(to_date).alias("seasons_entered"),
    )


def career_record_progression(results: DataFrame) -> DataFrame:
    """Races at which the all-time record for career wins or podiums was broken, and by whom.

    ``results`` has one row per race, driver and team. The only window that isn't
    per driver sees one row per race, which the calendar bounds.
    """
    placed = results.where(F.col("finish_position").between(1, 3))
    per_race = placed.groupBy("driver_id", "season", "round").agg(
        F.count_if(F.col("finish_position") == 1).alias("wins"), F.count(F.lit(1)).alias("podiums")
    )
    career = Window.partitionBy("driver_id").orderBy("season", "round")
    career = career.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.sum(record).over(career).alias(record) for record in ("wins", "podiums")]
    careers = per_race.select("driver_id", "season", "round", *totals).unpivot(
        ["driver_id", "season", "round"], ["wins", "podiums"], "record", "value"
    )
    race = ["record", "season", "round"]
    earlier = Window.partitionBy("record").orderBy("season", "round")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    highest = careers.groupBy(*race).agg(F.max("value").alias("value"))
    broken = highest.withColumn(
        "previous_value", F.coalesce(F.max("value").over(earlier), F.lit(0)).cast("bigint")
    ).where(F.col("value") > F.col("previous_value"))
    return careers.join(broken, [*race, "value"]).select(*race, "driver_id", "value", "previous_value")


def _career_summary(standings: DataFrame, key: str, name: str) -> DataFrame:
    return standings.groupBy(key).agg(
        F.min(name).alias(name),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("seasons"),
        F.sum("race_starts").alias("race_starts"),
        F.sum("total_points").alias("total_points"),
        F.sum("number_of_wins").alias("wins"),
        F.sum("number_of_podiums").alias("podiums"),
        F.count_if(F.col("standing") == 1).alias("titles"),
    )


def driver_career_summary(standings: DataFrame) -> DataFrame:
    """All-time span, seasons, starts, points, wins, podiums and titles per driver."""
    return _career_summary(standings, "driver_id", "driver_name")


def constructor_career_summary(standings: DataFrame) -> DataFrame:
    """All-time span, seasons, starts, points, wins, podiums and titles per team."""
    return _career_summary(standings, "constructor_id", "constructor_name")


# --------------------------------------------------------------------------
# Fact-derived reports
# --------------------------------------------------------------------------


def standings_by_round(fact: DataFrame, entity: str = "driver_id") -> DataFrame:
    """Cumulative points, wins and rank after every round the entity entered.

    ``entity`` is ``driver_id`` or ``constructor_id``.
    """
    per_round = fact.groupBy("season", "round", entity).agg(
        sum_points("points").alias("_points"),
        F.count_if(F.col("is_win")).alias("_wins"),
    )
    w = (
        Window.partitionBy("season", entity)
        .orderBy("round")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = per_round.select(
        "season",
        "round",
        entity,
        F.sum(F.col("_points").cast("decimal(28,12)")).over(w).cast("double").alias("cum_points"),
        F.sum("_wins").over(w).alias("cum_wins"),
    )
    return rank_within(
        cumulative,
        ["season", "round"],
        ["cum_points", "cum_wins"],
        "rank_after_round",
        null_groups=False,
    )


def team_lineups(fact: DataFrame) -> DataFrame:
    """Drivers of each team per season with starts, first and last rounds, points."""
    return fact.groupBy("season", "constructor_id", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.min("round").alias("first_round"),
        F.max("round").alias("last_round"),
        sum_points("points").alias("points"),
    )


def season_summary(fact: DataFrame) -> DataFrame:
    """Races, sprints, entries, distinct drivers and teams, and points per season."""

    def rounds(session: str) -> F.Column:
        # The calendar bounds the set, which spares a copy of every row for a distinct count.
        held = F.collect_set(F.when(F.col("session_type") == session, F.col("round")))
        return F.size(held).cast("bigint")

    return fact.groupBy("season").agg(
        rounds(RACE).alias("races"),
        rounds(SPRINT).alias("sprints"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_distinct("constructor_id").alias("constructors"),
        sum_points("points").alias("total_points"),
    )


def results_by_status(fact: DataFrame) -> DataFrame:
    """Race entries per season and finishing status, with the season share."""
    by_status = _races(fact).groupBy("season", "status").agg(F.count(F.lit(1)).alias("entries"))
    return by_status.withColumn("share", _season_share("entries"))


def pole_conversion(fact: DataFrame) -> DataFrame:
    """Starts from grid slot 1 per season and how many became wins."""
    poles = _races(fact).where(F.col("grid_position") == 1)
    return (
        poles.groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("poles"),
            F.count_if(F.col("is_win")).alias("converted"),
        )
        .withColumn("conversion_rate", _ratio("converted", "poles"))
    )


def grid_to_finish_gain(fact: DataFrame) -> DataFrame:
    """Places gained from grid to finish per season and driver (pit-lane starts excluded)."""
    rows = _races(fact).where(
        (F.col("grid_position") > 0) & F.col("finish_position").isNotNull()
    )
    gain = F.col("grid_position") - F.col("finish_position")
    return rows.groupBy("season", "driver_id").agg(
        F.count(F.lit(1)).alias("races_counted"),
        F.avg(gain.cast("double")).alias("avg_gain"),
        F.max(gain).cast("int").alias("best_gain"),
    )


def reliability_by_constructor(fact: DataFrame) -> DataFrame:
    """Starts, classified finishes and share of unfinished starts per team and season."""
    return (
        _races(fact)
        .groupBy("season", "constructor_id")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.count("finish_position").alias("finishes"),
        )
        .withColumn("dnf_rate", F.lit(1.0) - _ratio("finishes", "starts"))
    )


def sprint_vs_race_points(fact: DataFrame) -> DataFrame:
    """Each driver's season points split between races and sprints."""
    pts = _points()
    agg = fact.groupBy("season", "driver_id").agg(
        F.coalesce(F.sum(F.when(F.col("session_type") == RACE, pts)), F.lit(0.0)).alias(
            "race_points"
        ),
        F.coalesce(F.sum(F.when(F.col("session_type") == SPRINT, pts)), F.lit(0.0)).alias(
            "sprint_points"
        ),
    )
    total = F.col("race_points") + F.col("sprint_points")
    return agg.withColumn(
        "sprint_share", F.when(total != 0, F.col("sprint_points") / total)
    )


def podium_rate_by_grid(fact: DataFrame) -> DataFrame:
    """Podium and win rates by starting grid slot, per decade."""
    rows = _races(fact).where(F.col("grid_position").isNotNull())
    decade = (F.floor(F.col("season") / 10) * 10).cast("int")
    return (
        rows.groupBy(decade.alias("decade"), "grid_position")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.count_if(F.col("is_podium")).alias("podiums"),
            F.count_if(F.col("is_win")).alias("wins"),
        )
        .withColumn("podium_rate", _ratio("podiums", "starts"))
        .withColumn("win_rate", _ratio("wins", "starts"))
    )


def teammate_head_to_head(fact: DataFrame) -> DataFrame:
    """Per season, driver and team: classified teammates met and finished ahead of.

    Teammates are the other entries of the same team in the same race. No
    pairs are formed: within its team's race, an entry's rank from the last
    place on tells how many finished behind it.
    """
    crew = Window.partitionBy("season", "round", "constructor_id")
    placed = F.col("finish_position").isNotNull()
    behind = F.rank().over(crew.orderBy(F.desc_nulls_last("finish_position"))) - 1
    per_entry = _races(fact).select(
        "season",
        "driver_id",
        "constructor_id",
        F.when(placed, F.count("finish_position").over(crew) - 1).alias("_faced"),
        F.when(placed, behind).alias("_beaten"),
    )
    return per_entry.groupBy("season", "driver_id", "constructor_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.coalesce(F.sum("_faced"), F.lit(0)).cast("bigint").alias("teammates_faced"),
        F.coalesce(F.sum("_beaten"), F.lit(0)).cast("bigint").alias("teammates_beaten"),
    )


def win_streaks(fact: DataFrame) -> DataFrame:
    """Longest run of consecutive won races per driver, over the races it entered.

    A gaps-and-islands pass: every race not won opens a new island, so the
    won races sharing an island number form one unbroken run. The window is
    per driver and holds one row per race entered.
    """
    races = (
        _races(fact)
        .groupBy("driver_id", "season", "round")
        .agg(F.max(F.coalesce(F.col("is_win"), F.lit(False))).alias("_won"))
    )
    w = (
        Window.partitionBy("driver_id")
        .orderBy("season", "round")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    islands = races.withColumn(
        "_island", F.sum(F.when(F.col("_won"), 0).otherwise(1)).over(w)
    ).where(F.col("_won"))
    runs = islands.groupBy("driver_id", "_island").agg(
        F.count(F.lit(1)).alias("_len"),
        F.min(F.struct("season", "round")).alias("_start"),
    )
    best = runs.groupBy("driver_id").agg(
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"))).alias(
            "_best"
        )
    )
    return best.select(
        "driver_id",
        (-F.col("_best.neg_len")).cast("int").alias("longest_streak"),
        F.col("_best.start.season").alias("streak_start_season"),
        F.col("_best.start.round").alias("streak_start_round"),
    )


def nationality_trend(fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """Share of race entries and wins per driver nationality and season.

    Race entries are first reduced to one row per season and driver, so the
    join with the drivers table sees drivers, not entries.
    """
    per_driver = _races(fact).groupBy("season", "driver_id").agg(
        F.count(F.lit(1)).alias("_entries"),
        F.count_if(F.col("is_win")).alias("_wins"),
    )
    joined = per_driver.join(drivers.select("driver_id", "nationality"), "driver_id")
    by_nat = joined.groupBy("season", "nationality").agg(
        F.sum("_entries").alias("entries"),
        F.sum("_wins").alias("wins"),
    )
    return by_nat.withColumn("entry_share", _season_share("entries"))


def region_standings(fact: DataFrame, dim_drivers: DataFrame) -> DataFrame:
    """Points, wins and active drivers per season and nationality region.

    The fact is reduced to one row per season and driver before meeting the
    dimension; a driver listed under two lookup rows counts under each.
    """
    per_driver = fact.groupBy("season", "driver_id").agg(
        F.count(F.lit(1)).alias("_entries"),
        sum_points("points").alias("_points"),
        F.count_if(F.col("is_win")).alias("_wins"),
    )
    joined = per_driver.join(dim_drivers.select("driver_id", "nationality_region"), "driver_id")
    return joined.groupBy("season", "nationality_region").agg(
        F.count_distinct("driver_id").alias("drivers"),
        F.sum("_entries").alias("entries"),
        F.sum("_points").alias("total_points"),
        F.sum("_wins").alias("wins"),
    )


def race_classification(
    fact: DataFrame,
    dim_drivers: DataFrame,
    dim_constructors: DataFrame,
    season: int,
    round_: int,
) -> DataFrame:
    """One race's classification with driver and team names; unknown ids kept.

    The dimensions are first cut down to the race's ids with semi-joins, in
    which the race's few entries can be broadcast, so the name lookups never
    shuffle a whole dimension.
    """
    entries = _races(fact).where((F.col("season") == season) & (F.col("round") == round_))
    drivers = (
        dim_drivers.select("driver_id", "driver_name")
        .join(entries.select("driver_id"), "driver_id", "left_semi")
        .distinct()
    )
    teams = (
        dim_constructors.select("constructor_id", "constructor_name")
        .join(entries.select("constructor_id"), "constructor_id", "left_semi")
        .distinct()
    )
    return (
        entries.join(drivers, "driver_id", "left")
        .join(teams, "constructor_id", "left")
        .select(
            "driver_id",
            "driver_name",
            "constructor_id",
            "constructor_name",
            "finish_position",
            "finish_position_text",
            "grid_position",
            "completed_laps",
            "points",
            "status",
        )
    )


def wins_by_circuit(fact: DataFrame, dim_races: DataFrame) -> DataFrame:
    """Race wins per circuit and driver across all seasons."""
    wins = _races(fact).where(F.col("is_win")).select("driver_id", "season", "round")
    venues = dim_races.select(
        season_number("season").alias("_season"), F.col("round").alias("_round"), "circuit_name"
    )
    joined = wins.join(
        venues, (wins["season"] == venues["_season"]) & (wins["round"] == venues["_round"])
    )
    return joined.groupBy("circuit_name", "driver_id").agg(
        F.count(F.lit(1)).alias("wins"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def circuit_history(dim_races: DataFrame) -> DataFrame:
    """How often and over which seasons each circuit hosted a race."""
    season = season_number("season")
    return dim_races.groupBy("circuit_name", "locality", "country_name").agg(
        F.count(F.lit(1)).alias("races"),
        F.min(season).alias("first_season"),
        F.max(season).alias("last_season"),
    )


_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _iso_date(text: F.Column, whole: bool) -> F.Column:
    """A date from text that is (``whole``) or starts with a valid yyyy-MM-dd."""
    pattern = _ISO_DAY + ("$" if whole else "")
    day = F.substring(text, 1, 10)
    parsed = F.try_to_timestamp(day, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(text.rlike(pattern), parsed)


def youngest_winners(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each winner's first win and age in days at that win."""
    race_dates = results.groupBy("season", "round").agg(
        F.min(_iso_date(F.col("race_date"), whole=False)).alias("_race_day")
    )
    firsts = (
        results.where(F.col("finish_position") == 1)
        .groupBy("driver_id")
        .agg(F.min(F.struct("season", "round")).alias("_first"))
        .select(
            "driver_id",
            F.col("_first.season").alias("first_win_season"),
            F.col("_first.round").alias("first_win_round"),
        )
    )
    born = drivers.select(
        "driver_id", _iso_date(F.col("date_of_birth"), whole=True).alias("_born")
    )
    dated = firsts.join(
        race_dates,
        (firsts["first_win_season"] == race_dates["season"])
        & (firsts["first_win_round"] == race_dates["round"]),
        "left",
    )
    return dated.join(born, "driver_id", "left").select(
        "driver_id",
        "first_win_season",
        "first_win_round",
        F.datediff("_race_day", "_born").cast("int").alias("age_days"),
    )


# --------------------------------------------------------------------------
# Rescoring
# --------------------------------------------------------------------------

# Default scoring table: points for places 1-10 of a race and 1-8 of a sprint.
RACE_POINTS = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]
SPRINT_POINTS = [8, 7, 6, 5, 4, 3, 2, 1]


def default_scoring_rows() -> list[tuple[str, int, float]]:
    """(session_type, finish_position, points) rows of the default table."""
    rows = [(RACE, i + 1, float(p)) for i, p in enumerate(RACE_POINTS)]
    rows += [(SPRINT, i + 1, float(p)) for i, p in enumerate(SPRINT_POINTS)]
    return rows


def assign_points(fact: DataFrame, scoring: DataFrame) -> DataFrame:
    """Score every fact row from a (session_type, finish_position, points) table.

    Rows without a matching entry, NULL places included, score 0. The
    scoring table has one row per session type and place; Spark broadcasts it if it is small.
    """
    table = scoring.select(
        F.col("session_type").alias("_session"),
        F.col("finish_position").alias("_place"),
        F.col("points").cast("double").alias("_assigned"),
    )
    joined = fact.join(
        table,
        (fact["session_type"] == table["_session"]) & (fact["finish_position"] == table["_place"]),
        "left",
    )
    return joined.select(
        "season",
        "round",
        "driver_id",
        "constructor_id",
        "session_type",
        "finish_position",
        F.col("points").alias("feed_points"),
        F.coalesce(F.col("_assigned"), F.lit(0.0)).alias("assigned_points"),
    )


def points_rescore_comparison(assigned: DataFrame) -> DataFrame:
    """Feed points against assigned points per season and driver."""
    feed = F.col("feed_points").cast("double")
    differs = feed.isNull() | (feed != F.col("assigned_points"))
    return assigned.groupBy("season", "driver_id").agg(
        F.sum(feed).alias("feed_total"),
        F.sum("assigned_points").alias("assigned_total"),
        F.count_if(differs).alias("rows_differing"),
    )


def preview_rows(fact: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` fact rows of a stable total order (newest races first).

    ``orderBy(...).limit(n)`` plans as a top-k per partition followed by a
    merge of those k-row lists, never a full sort of the fact.
    """
    return fact.orderBy(
        F.col("season").desc(),
        F.col("round").desc(),
        "session_type",
        "driver_id",
        "constructor_id",
    ).limit(n)


def top_winners(fact: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` drivers with the most race wins (ties by driver id)."""
    wins = (
        _races(fact)
        .where(F.col("is_win"))
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("wins"))
        .orderBy(F.col("wins").desc(), "driver_id")
        .limit(n)
    )
    return [r["driver_id"] for r in wins.collect()]


def driver_rivalry(fact: DataFrame, driver_a: str, driver_b: str) -> DataFrame:
    """Head-to-head of two drivers per season, over the races both entered.

    Each driver's race is first reduced to its best place and its points
    (a driver may enter one race for two teams); the two drivers are then
    set side by side per race with conditional aggregates, so no entries are
    paired with each other.
    """
    pair = _races(fact).where(F.col("driver_id").isin(driver_a, driver_b))
    per_race = pair.groupBy("season", "round", "driver_id").agg(
        F.min("finish_position").alias("_place"),
        sum_points("points").alias("_points"),
    )

    def of(driver: str, col: str) -> F.Column:
        return F.max(F.when(F.col("driver_id") == driver, F.col(col)))

    races = per_race.groupBy("season", "round").agg(
        F.count(F.lit(1)).alias("_drivers"),
        of(driver_a, "_place").alias("a_place"),
        of(driver_b, "_place").alias("b_place"),
        of(driver_a, "_points").alias("a_points"),
        of(driver_b, "_points").alias("b_points"),
    )
    together = races.where(F.col("_drivers") == 2)
    a_ahead = F.col("a_place") < F.col("b_place")
    b_ahead = F.col("b_place") < F.col("a_place")
    return together.groupBy("season").agg(
        F.lit(driver_a).alias("driver_a"),
        F.lit(driver_b).alias("driver_b"),
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(a_ahead).alias("a_ahead"),
        F.count_if(b_ahead).alias("b_ahead"),
        F.sum("a_points").alias("a_points"),
        F.sum("b_points").alias("b_points"),
    )


def circuit_winners_by_decade(fact: DataFrame, dim_races: DataFrame) -> DataFrame:
    """The drivers and teams with the most race wins at each circuit per decade.

    Wins are matched to circuits as in :func:`wins_by_circuit` and counted
    per (circuit, decade, winner); the leaders of each circuit and decade
    (ties included) are read from a win-count rank.
    """
    wins = _races(fact).where(F.col("is_win")).select("driver_id", "constructor_id", "season", "round")
    venues = dim_races.select(
        season_number("season").alias("_season"), F.col("round").alias("_round"), "circuit_name"
    )
    joined = wins.join(
        venues, (wins["season"] == venues["_season"]) & (wins["round"] == venues["_round"])
    ).withColumn("decade", (F.floor(F.col("season") / 10) * 10).cast("int"))
    frames = []
    for entity, key in (("driver", "driver_id"), ("constructor", "constructor_id")):
        counts = joined.groupBy("circuit_name", "decade", F.col(key).alias("id")).agg(
            F.count(F.lit(1)).alias("wins")
        )
        ranked = rank_within(counts, ["circuit_name", "decade"], ["wins"], "_rank")
        frames.append(
            ranked.where(F.col("_rank") == 1).select(
                "circuit_name", "decade", F.lit(entity).alias("entity"), "id", "wins"
            )
        )
    return frames[0].unionByName(frames[1])


def points_leader_changes(fact: DataFrame) -> DataFrame:
    """How often the championship lead changed hands in each season.

    After every round the leaders are the drivers with the greatest season
    total so far, counting drivers who skipped that round at their last
    total. Each driver's total holds from one entered round to the next, so
    those spans are spread over the season's rounds (at most the number of
    rounds per driver and season, never pairs of drivers). Each round's set
    of leaders is compared with the previous round's through an XOR of
    hashes of its members, so no set is ever collected.
    """
    progress = standings_by_round(fact).select("season", "round", "driver_id", "cum_points")
    season_rounds = fact.select("season", "round").distinct()
    last_round = season_rounds.groupBy("season").agg(F.max("round").alias("_last"))
    nxt = Window.partitionBy("season", "driver_id").orderBy("round")
    bounded = progress.join(last_round, "season").select(
        "season",
        "driver_id",
        "cum_points",
        "round",
        F.coalesce(F.lead("round").over(nxt) - 1, F.col("_last")).alias("_until"),
    )
    spans = bounded.select(
        "season",
        "driver_id",
        "cum_points",
        F.explode(F.sequence(F.col("round"), F.col("_until"))).alias("round"),
    )
    held = spans.join(season_rounds, ["season", "round"], "left_semi")
    ranked = rank_within(held, ["season", "round"], ["cum_points"], "_rank", null_groups=False)
    leaders = ranked.where(F.col("_rank") == 1)
    per_round = leaders.groupBy("season", "round").agg(
        F.bit_xor(F.xxhash64("driver_id")).alias("_set"),
        F.count(F.lit(1)).alias("_size"),
    )
    by_round = Window.partitionBy("season").orderBy("round")
    changed = (F.col("_set") != F.lag("_set").over(by_round)) | (
        F.col("_size") != F.lag("_size").over(by_round)
    )
    changes = per_round.select("season", "round", changed.alias("_changed")).groupBy("season").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if(F.col("_changed")).alias("leader_changes"),
    )
    distinct_leaders = leaders.groupBy("season").agg(F.count_distinct("driver_id").alias("leaders"))
    return changes.join(distinct_leaders, "season").select("season", "rounds", "leader_changes", "leaders")


def team_points_split(fact: DataFrame) -> DataFrame:
    """Each team's season points split among its drivers, with each driver's share.

    Points are summed per (season, team, driver) and per (season, team) by
    grouped aggregates and joined back, so a team holding many entries is
    combined map-side rather than windowed in one task.
    """
    per_driver = fact.groupBy("season", "constructor_id", "driver_id").agg(
        sum_points("points").alias("points")
    )
    per_team = per_driver.groupBy("season", "constructor_id").agg(
        F.sum("points").alias("team_points")
    )
    return per_driver.join(per_team, ["season", "constructor_id"]).select(
        "season",
        "constructor_id",
        "driver_id",
        "points",
        "team_points",
        F.when(F.col("team_points") != 0, F.col("points") / F.col("team_points")).alias("share"),
    )
