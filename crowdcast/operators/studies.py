"""Questions about games that need more than one pass: form, lasting shifts, likely misspellings, store agreement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdcast.operators.names import same_team_key
from crowdcast.session import reliable_checkpoint, written_once


def form_before(games: DataFrame, n: int = 5) -> DataFrame:
    """Each game with both teams' last ``n`` known results of the season from earlier days.

    ``games`` holds each game once, with date and two different names.  Results
    are first cut down to the last ``n`` of each team and day; a season has few
    days, so the windows over them stay small even for a team with very many games.
    """
    games = written_once(games)  # read for the results and for each side
    sides = games.select("season", "date", "row_index", F.inline(F.array(
        F.struct(F.col("home").alias("team"), F.lit(True).alias("hosts"), (F.col("home_goals") - F.col("visitor_goals")).alias("diff")),
        F.struct(F.col("visitor").alias("team"), F.lit(False).alias("hosts"), (F.col("visitor_goals") - F.col("home_goals")).alias("diff")))))
    day = Window.partitionBy("season", "team", "date")
    latest = day.orderBy(F.col("diff").isNull(), F.desc("row_index"))
    ranked = sides.select("season", "team", "date", "diff", F.max("hosts").over(day).alias("hosts"), (~F.min("hosts").over(day)).alias("visits"),
                          F.row_number().over(latest).alias("_rank"))
    results = ranked.where(F.col("_rank") <= n).groupBy("season", "team", "date").agg(
        F.max("hosts").alias("home"), F.max("visits").alias("visitor"),
        F.transform(F.sort_array(F.collect_list(F.when(F.col("diff").isNotNull(), F.struct("_rank", "diff")))), lambda r: r["diff"]).alias("diffs"))
    # dealt out once for both windows
    results = results.repartition("season", "team").withColumn("known", F.size("diffs") > 0)
    by_day = Window.partitionBy("season", "team", "known").orderBy(F.desc("date"))
    # from the latest result back
    recent = F.slice(F.flatten(F.collect_list("diffs").over(by_day.rowsBetween(0, n - 1))), 1, n)
    earlier = Window.partitionBy("season", "team").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    form = results.withColumn("recent", recent).withColumn("recent", F.last(F.when(F.col("known"), F.col("recent")), ignorenulls=True).over(earlier))
    form = form.withColumn("recent", F.coalesce("recent", F.array().cast("array<int>")))
    form = written_once(form.select(
        "season", "team", "date", "home", "visitor", F.size("recent").alias("played"), F.size(F.filter("recent", lambda d: d > 0)).alias("won"),
        F.aggregate("recent", F.lit(0), lambda a, d: a + d).alias("goal_diff")))
    for side in ("home", "visitor"):
        figures = form.where(side).select("season", "date", F.col("team").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("played", "won", "goal_diff")])
        games = games.join(figures, ["season", "date", side])
    return games


def level_shifts(clean: DataFrame, min_games: int = 41) -> DataFrame:
    """For each home team, the day that splits its crowds best into two levels.

    Works on daily totals, of which a team has at most one a day.
    """
    crowd = F.col("attendance").cast("decimal(19,0)")
    days = clean.groupBy("home", "date").agg(F.count("*").alias("n"), F.sum("attendance").alias("total"), F.sum(crowd * crowd).alias("squares"))
    before, whole = Window.partitionBy("home").orderBy("date").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("home")
    splits = days.select(
        "home", "date", *[F.sum(c).over(before).alias(f"{c}_before") for c in ("n", "total")],
        *[F.sum(c).over(whole).alias(c) for c in ("n", "total", "squares")])
    splits = splits.withColumns({"n_after": F.col("n") - F.col("n_before"), "total_after": F.col("total") - F.col("total_before")})

    def square(total: str, n: str) -> Column:
        return F.col(total).cast("decimal(19,0)") * F.col(total).cast("decimal(19,0)") / F.col(n)

    # the smallest sum of squares leaves the most to the two means
    gain = F.round(square("total_before", "n_before") + square("total_after", "n_after"), 4)
    allowed = splits.where((F.col("n_before") >= min_games) & (F.col("n_after") >= min_games)).withColumn("gain", gain)
    best = allowed.groupBy("home").agg(F.min_by(F.struct(*allowed.columns), F.struct(-F.col("gain"), "date")).alias("b")).select("b.*")
    spread = (F.col("squares") - square("total", "n")).cast("double")
    rest = (F.col("squares") - F.col("gain")).cast("double")
    means = [(F.col(f"total_{side}") / F.col(f"n_{side}")).alias(f"avg_{side}") for side in ("before", "after")]
    return best.select(
        "home", F.col("date").alias("shift_date"), F.col("n_before").alias("games_before"), means[0], F.col("n_after").alias("games_after"), means[1],
        (F.col("total_after") / F.col("n_after") - F.col("total_before") / F.col("n_before")).alias("change"),
        F.when(spread > 0.001, 1 - rest / spread).alias("explained"))


def similar_names(games: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of team names within ``max_distance`` edits, with their games and how often they met.

    Two such names become equal when at most ``max_distance`` characters are left
    out of each, so names are joined on what is left of them.
    """
    sides = games.select(same_team_key(F.col("home")).alias("home"), same_team_key(F.col("visitor")).alias("visitor"))
    rows = reliable_checkpoint(sides.select(F.explode(F.array_distinct(F.array("home", "visitor"))).alias("name"))
                               .where("name IS NOT NULL").groupBy("name").agg(F.count("*").alias("rows")))

    def shorter(names: Column) -> Column:
        cut = F.transform(names, lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))), lambda i: F.concat(
            F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w)))))
        return F.array_distinct(F.concat(names, F.flatten(cut)))

    left = reduce(lambda names, _: shorter(names), range(max_distance), F.array("name"))
    parts = rows.select("name", F.explode(left).alias("part"))
    pairs = parts.alias("a").join(parts.alias("b"), "part").where("a.name < b.name").select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")).distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("name_a", "name_b", max_distance)).where("distance >= 0")
    met = sides.groupBy(F.least("home", "visitor").alias("name_a"), F.greatest("home", "visitor").alias("name_b")).agg(F.count("*").alias("met"))
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("name").alias(f"name_{side}"), F.col("rows").alias(f"rows_{side}")), f"name_{side}")
    return pairs.join(met, ["name_a", "name_b"], "left").select(
        "name_a", "name_b", "distance", "rows_a", "rows_b", F.coalesce("met", F.lit(0)).alias("met"))


def compare_stores(flat: DataFrame, documents: DataFrame) -> DataFrame:
    """One row for each game of either store: its copies in both, and whether these agree on result and crowd."""
    columns = ("home_goals", "visitor_goals", "attendance")
    ours = flat.select("season", F.col("date").cast("string").alias("date"), "home", "visitor", F.lit(True).alias("flat"), *columns)
    theirs = documents.select("season", "date", F.col("teams.home").alias("home"), F.col("teams.visitor").alias("visitor"), F.lit(False).alias("flat"),
                              F.col("score.home").alias("home_goals"), F.col("score.visitor").alias("visitor_goals"), F.col("attendence").alias("attendance"))

    def values(flat_side: bool, *names: str) -> Column:
        own = F.filter("copies", lambda c: c["flat"] == flat_side)
        return F.array_sort(F.array_distinct(F.transform(own, lambda c: F.struct(*[c[n].alias(n) for n in names]))))

    # a game has few copies, so collecting them before they are brought together would only sort and spill all rows once more
    key = ("season", "date", "home", "visitor")
    grouped = ours.unionByName(theirs).repartition(*[F.col(c) for c in key]).groupBy(*key).agg(
        F.count_if("flat").alias("row_copies"), F.count_if(~F.col("flat")).alias("document_copies"),
        F.collect_set(F.struct("flat", *columns)).alias("copies"))
    grouped = grouped.select(*key, "row_copies", "document_copies", *[
        (values(True, *names) == values(False, *names)).alias(same)
        for names, same in ((columns[:2], "same_result"), (columns[2:], "same_attendance"))])
    both = (F.col("row_copies") > 0) & (F.col("document_copies") > 0)
    return grouped.withColumns({c: F.when(both, F.col(c)) for c in ("same_result", "same_attendance")})
