"""Listing jobs: ingest, cleaning recipes, quarantines, profiles and fences.

Library functions take DataFrames; the ``*_job`` style entry points named after
each result take ``(spark, data_dir)``, read the input tables from ``data_dir``
and keep their stored tables under ``cleanfit.session.dataset_root``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanfit.functions.columns import nan_to_null, numeric_columns, require_columns
from cleanfit.operators import cleaning as C
from cleanfit.operators.keys import assert_dense_ids, assert_unique_key, key_violations
from cleanfit.operators.ordering import dense_rank_by
from cleanfit.operators.profiling import describe, distinct_counts, feature_roles, histogram
from cleanfit.operators.quantiles import exact_quantiles
from cleanfit.operators.splits import assign_kfold
from cleanfit.session import dataset_root
from cleanfit.sources import schemas as S
from cleanfit.sources.snapshot import read_csv_snapshot, write_csv_snapshot
from cleanfit.sources.tables import TableStore, read_input

WIDE_TABLE = "flats_churn"
CLEAN_TABLE = "clean_flats_churn"
KEY = "flat_id"
PRICE = "price"


@dataclass(frozen=True)
class Recipe:
    """One way of cleaning the wide listing table.

    ``drop`` are the columns removed besides ``flat_id`` before rows are compared;
    ``dedup`` is 'first' (keep the smallest flat_id of each group of equal rows)
    or 'none' (remove every row that has a twin); the price must lie strictly
    between ``price_low`` and ``price_high`` (None leaves a side open).
    """

    name: str
    drop: tuple[str, ...]
    dedup: str
    price_low: int | None
    price_high: int | None
    flags_to_int: bool
    generate_id: bool


# The four cleaning recipes and their price thresholds.
LIVE = Recipe("live", ("build_id",), "first", 99_999, None, True, True)
DORMANT = Recipe("dormant", ("build_id", "studio"), "none", 1_100_000, 500_000_000, False, False)
NOTEBOOK_A = Recipe("notebook_a", ("build_id", "studio"), "none", 800_000, 500_000_000, False, False)
NOTEBOOK_B = Recipe("notebook_b", ("build_id",), "none", 99_999, None, True, False)
RECIPES = (LIVE, DORMANT, NOTEBOOK_A, NOTEBOOK_B)


# ---------------------------------------------------------------- library


def wide_listings(flats: DataFrame, buildings: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Inner join of listings to their buildings, renamed to the wide table; `also` names
    further listing columns to keep.

    A NULL or unknown building_id drops the listing. Spark picks a broadcast join
    when the building table's size allows, else a sort-merge join whose skewed
    partitions (one complex holding many listings) AQE splits at run time.
    """
    f = flats.alias("f")
    b = buildings.alias("b")
    joined = f.join(b, F.col("f.building_id") == F.col("b.id"), "inner")
    cols = [F.col(f"f.{src}").alias(dst) for src, dst in S.LISTING_RENAMES]
    cols += [F.col(f"b.{src}").alias(dst) for src, dst in S.BUILDING_RENAMES]
    cols += [F.col(f"f.{c}") for c in also]
    return nan_to_null(joined.select(*cols)).select(*S.WIDE_LISTINGS.fieldNames(), *also)


@dataclass
class CleaningSteps:
    deduped: DataFrame
    priced: DataFrame
    fences: list
    fenced: DataFrame
    result: DataFrame


def compared_columns(wide: DataFrame, recipe: Recipe) -> list[str]:
    require_columns(wide, recipe.drop)
    return [c for c in wide.columns if c != KEY and c not in recipe.drop]


def clean_steps(
    wide: DataFrame, recipe: Recipe, *, exact: bool = True, fences: list | None = None, deduped: DataFrame | None = None
) -> CleaningSteps:
    """Run a recipe and keep every intermediate.

    The price-filtered rows are persisted because they are read twice: once by
    the fence aggregation and once by the fence filter. The price bound is on a
    grouping column, so Catalyst pushes it below the dedup aggregate into the
    scan. Fences come from those rows, are fixed before any row is removed, and
    are applied as literals.
    """
    cols = compared_columns(wide, recipe)
    if deduped is None:
        dedup = C.keep_first if recipe.dedup == "first" else C.keep_unique
        deduped = dedup(wide.select(KEY, *cols), cols, KEY)
    priced = deduped.where(C.bounds_condition(PRICE, recipe.price_low, recipe.price_high))
    priced = priced.persist(StorageLevel.MEMORY_AND_DISK)
    if fences is None:
        checked = numeric_columns(priced, exclude=[KEY])
        fences = C.collect_fences(C.iqr_fences(priced, checked, exact=exact))
    fenced = priced.where(C.fences_condition(fences))
    out = C.booleans_to_int(fenced) if recipe.flags_to_int else fenced
    if recipe.generate_id:
        out = dense_rank_by(out, KEY, "id").select("id", *cols)
    return CleaningSteps(deduped, priced, fences, fenced, out)


def clean(wide: DataFrame, recipe: Recipe = LIVE) -> DataFrame:
    """Clean the wide table with ``recipe``; without generated ids the result is
    a set of distinct rows without a key."""
    steps = clean_steps(wide, recipe)
    if recipe.generate_id:
        return steps.result
    return steps.result.drop(KEY)


# ---------------------------------------------------------------- stored tables


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, dataset_root(spark, data_dir))


def read_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "flats", S.FLATS)


def read_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "buildings", S.BUILDINGS)


def load_wide_listings(store: TableStore, wide: DataFrame) -> DataFrame:
    """Check the key and replace the stored wide table as a whole."""
    wide = wide.persist(StorageLevel.MEMORY_AND_DISK)
    assert_unique_key(wide, KEY, WIDE_TABLE)
    store.replace(WIDE_TABLE, wide, S.WIDE_LISTINGS)
    wide.unpersist()
    return store.read(WIDE_TABLE, S.WIDE_LISTINGS)


def load_clean_listings(store: TableStore, clean_df: DataFrame) -> DataFrame:
    """Check that ids are dense and unique, then replace the stored clean table."""
    clean_df = clean_df.persist(StorageLevel.MEMORY_AND_DISK)
    assert_dense_ids(clean_df, "id", CLEAN_TABLE)
    store.replace(CLEAN_TABLE, clean_df, S.CLEAN_LISTINGS)
    clean_df.unpersist()
    return store.read(CLEAN_TABLE, S.CLEAN_LISTINGS)


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_for(spark, data_dir)
    wide = wide_listings(read_flats(spark, data_dir), read_buildings(spark, data_dir))
    return load_wide_listings(store, wide)


def current_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide listings as the inputs give them now; nothing is stored."""
    return wide_listings(read_flats(spark, data_dir), read_buildings(spark, data_dir))


def current_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean listings as the inputs give them now; nothing is stored."""
    return clean(current_wide(spark, data_dir), LIVE).to(S.CLEAN_LISTINGS)


def stored_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored wide table, built from the inputs first."""
    ingest(spark, data_dir)
    return store_for(spark, data_dir).read(WIDE_TABLE, S.WIDE_LISTINGS)


def clean_and_load(store: TableStore, wide: DataFrame) -> DataFrame:
    """Live cleaning into the stored clean table; nothing stays cached."""
    steps = clean_steps(wide, LIVE)
    stored = load_clean_listings(store, steps.result)
    steps.priced.unpersist()
    return stored


def stored_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clean table, after ingest and live cleaning."""
    return clean_and_load(store_for(spark, data_dir), stored_wide(spark, data_dir))


# ---------------------------------------------------------------- jobs


def build_wide_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listings to buildings, check flat_id, replace the stored wide table."""
    return ingest(spark, data_dir)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live cleaning of the stored wide table into the stored clean table."""
    return stored_clean(spark, data_dir)


def _recipe_job(recipe: Recipe):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return clean(current_wide(spark, data_dir), recipe)

    job.__name__ = f"clean_listings_{recipe.name}"
    job.__doc__ = f"Clean the wide listing table with the {recipe.name} recipe."
    return job


clean_listings_dormant = _recipe_job(DORMANT)
clean_listings_notebook_a = _recipe_job(NOTEBOOK_A)
clean_listings_notebook_b = _recipe_job(NOTEBOOK_B)


def _fence_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering the live outlier filter: deduplicated and price-filtered."""
    return clean_steps(current_wide(spark, data_dir), LIVE).priced


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 1.5-IQR fences of the 13 checked columns."""
    priced = _fence_input(spark, data_dir)
    fences = C.iqr_fences(priced, numeric_columns(priced, exclude=[KEY])).checkpoint()
    priced.unpersist()
    return fences


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences from approximate quartiles (rank error at most n / 10,000)."""
    priced = _fence_input(spark, data_dir)
    return C.iqr_fences(priced, numeric_columns(priced, exclude=[KEY]), exact=False).drop("iqr")


PROFILED_FLATS = ("floor", "kitchen_area", "living_area", "rooms", "total_area", "price")
PROFILED_WIDE = (
    "floor", "kitchen_area", "living_area", "rooms", "total_area", "price", "build_year",
    "build_type", "latitude", "longitude", "ceiling_height", "flats_count", "floors_total",
)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of the listing columns."""
    return describe(read_flats(spark, data_dir), PROFILED_FLATS)


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same profile with approximate quartiles."""
    return describe(read_flats(spark, data_dir), PROFILED_FLATS, exact=False)


def profile_before_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the wide table ('before') and the clean table ('after')."""
    clean_df = current_clean(spark, data_dir)
    wide = current_wide(spark, data_dir)
    cols = list(PROFILED_WIDE)
    both = wide.select(F.lit("before").alias("stage"), *cols).unionByName(
        clean_df.select(F.lit("after").alias("stage"), *cols)
    )
    return describe(both, cols, ["stage"])


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatically binned histogram of clean-listing prices."""
    return histogram(current_clean(spark, data_dir), PRICE, "auto")


def price_histogram_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin price histogram per room count of the clean listings."""
    return histogram(current_clean(spark, data_dir), PRICE, 10, ["rooms"]).withColumn(
        "rooms", F.col("rooms").cast("int")
    )


def distinct_value_counts(spark: SparkSession, data_dir: str, approx_rsd: float | None = None) -> DataFrame:
    flats = read_flats(spark, data_dir)
    users = read_input(spark, data_dir, "users_churn", S.USERS_CHURN)
    return distinct_counts(flats, "flats", approx_rsd).unionByName(
        distinct_counts(users, "users_churn", approx_rsd)
    )


def distinct_value_counts_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-NULL values and NULLs of every listing and churn column."""
    return distinct_value_counts(spark, data_dir)


def approx_distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts (relative standard error 1%)."""
    return distinct_value_counts(spark, data_dir, approx_rsd=0.01).withColumnRenamed(
        "n_distinct", "n_distinct_approx"
    )


def preview_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five raw listings with the smallest id, ranked 1..5.

    ``orderBy().limit()`` runs as a per-partition top-k merged on the driver; the
    rank window then sees only those five rows.
    """
    top = read_flats(spark, data_dir).orderBy("id").limit(5)
    return top.select(F.row_number().over(Window.orderBy("id")).alias("rank"), *S.FLATS.fieldNames())


def listings_with_known_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings whose building exists (a semi join: never repeats a listing)."""
    flats = read_flats(spark, data_dir)
    b = read_buildings(spark, data_dir).select(F.col("id").alias("_bid"))
    return flats.join(b, flats["building_id"] == b["_bid"], "left_semi")


def orphan_rows(flats: DataFrame, buildings: DataFrame) -> DataFrame:
    """Listings the building join would drop, with the reason."""
    b = buildings.select(F.col("id").alias("_bid"))
    anti = flats.join(b, flats["building_id"] == b["_bid"], "left_anti")
    reason = F.when(F.col("building_id").isNull(), "no_building_id").otherwise("unknown_building")
    return anti.withColumn("reason", reason)


def orphan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine listings without a known building into their own table."""
    store = store_for(spark, data_dir)
    store.replace("orphan_listings", orphan_rows(read_flats(spark, data_dir), read_buildings(spark, data_dir)))
    return store.read("orphan_listings")


def check_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated keys of flats.id and buildings.id (empty when sound)."""
    return key_violations(read_flats(spark, data_dir), "id", "flats").unionByName(
        key_violations(read_buildings(spark, data_dir), "id", "buildings")
    )


def rejects(wide: DataFrame, recipe: Recipe = LIVE) -> DataFrame:
    """Every wide row the recipe removes, with the first step that removed it."""
    return rejected(wide, clean_steps(wide, recipe), recipe)


def rejected(wide: DataFrame, steps: CleaningSteps, recipe: Recipe) -> DataFrame:
    """Every wide row that the steps taken removed, with the first one that did."""
    priced = F.coalesce(C.bounds_condition(PRICE, recipe.price_low, recipe.price_high), F.lit(False))
    inside = F.coalesce(C.fences_condition(steps.fences), F.lit(False))

    def keys(d: DataFrame, stage: str) -> DataFrame:
        return d.select(KEY, F.lit(stage).alias("stage"))

    duplicates = wide.select(KEY).join(steps.deduped.select(KEY), KEY, "left_anti")
    return (
        keys(duplicates, "duplicate")
        .unionByName(keys(steps.deduped.where(~priced), "price"))
        .unionByName(keys(steps.priced.where(~inside), "outlier"))
    )


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows removed by live cleaning into their own table."""
    store = store_for(spark, data_dir)
    store.replace("cleaning_rejects", rejects(current_wide(spark, data_dir)))
    return store.read("cleaning_rejects")


def outlier_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per removed row and checked column: NULL, below or above the fences."""
    steps = clean_steps(current_wide(spark, data_dir), LIVE)
    return C.fence_violations(steps.priced, KEY, steps.fences)


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of wide rows equal in all columns but the ids."""
    wide = current_wide(spark, data_dir)
    return C.duplicate_groups(wide, compared_columns(wide, LIVE), KEY).select(
        F.col("first_key").alias("first_flat_id"), "n_rows", F.col("keys").alias("flat_ids")
    )


def iqr_fences_by_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quartiles and fences per building type of the fence input."""
    priced = _fence_input(spark, data_dir)
    qs = exact_quantiles(priced, PRICE, [0.25, 0.5, 0.75], ["build_type"], names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(
        "build_type",
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
        (F.col("q3") + 1.5 * iqr).alias("upper_fence"),
    ).persist()
    f = fences.select(F.col("build_type").alias("_bt"), F.col("lower_fence").alias("_lo"), F.col("upper_fence").alias("_hi"))
    outside = (
        priced.join(F.broadcast(f) if fences.count() <= 100_000 else f, priced["build_type"].eqNullSafe(f["_bt"]))
        .groupBy("_bt")
        .agg(F.count(F.when((F.col(PRICE) < F.col("_lo")) | (F.col(PRICE) > F.col("_hi")), 1)).alias("n_outside"))
    )
    return fences.join(outside, fences["build_type"].eqNullSafe(outside["_bt"]), "left").select(
        "build_type", "n", "q1", "median", "q3", "lower_fence", "upper_fence",
        F.coalesce(F.col("n_outside"), F.lit(0)).cast("long").alias("n_outside"),
    )


def apply_fitted_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every wide row by whether it lies inside the fitted live fences."""
    wide = current_wide(spark, data_dir)
    fences = clean_steps(wide, LIVE).fences
    return wide.select(KEY, F.coalesce(C.fences_condition(fences), F.lit(False)).alias("passes"))


def approx_remove_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live cleaning with approximate-quartile fences, keyed by flat_id."""
    wide = current_wide(spark, data_dir)
    recipe = Recipe("live_approx", LIVE.drop, "first", LIVE.price_low, None, True, False)
    return clean_steps(wide, recipe, exact=False).result


def recipe_step_counts(wide: DataFrame, recipe: Recipe, n_input: int, groups: DataFrame) -> tuple:
    """(recipe, n_input, rows after dedup, after price bounds, after IQR, price total).

    ``groups`` holds each distinct row of the recipe's columns once, with its smallest
    key and its number of copies ``_copies``."""
    deduped = groups if recipe.dedup == "first" else groups.where("_copies = 1")
    steps = clean_steps(wide, recipe, deduped=deduped.drop("_copies"))
    cond = C.bounds_condition(PRICE, recipe.price_low, recipe.price_high)
    sizes = steps.deduped.agg(F.count(F.lit(1)).alias("d"), F.count(F.when(cond, 1)).alias("p")).first()
    fin = steps.fenced.agg(F.count(F.lit(1)).alias("n"), F.sum(PRICE).alias("s")).first()
    steps.priced.unpersist()
    return (recipe.name, n_input, sizes.d, sizes.p, fin.n, fin.s)


def cleaning_recipe_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each step of each recipe, and the final price total.

    Equal rows are grouped once for all recipes that compare the same columns.
    The recipes are independent, so their jobs are submitted from one driver
    thread each and Spark runs them side by side on the shared executors.
    """
    from concurrent.futures import ThreadPoolExecutor

    wide = current_wide(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    n_input = wide.count()
    groups = {}
    for cols in {tuple(compared_columns(wide, r)) for r in RECIPES}:
        found = wide.groupBy(*cols).agg(F.min(KEY).alias(KEY), F.count(F.lit(1)).alias("_copies"))
        groups[cols] = found.persist(StorageLevel.MEMORY_AND_DISK)
    with ThreadPoolExecutor(max_workers=len(RECIPES)) as pool:
        rows = list(pool.map(lambda r: recipe_step_counts(wide, r, n_input, groups[tuple(compared_columns(wide, r))]), RECIPES))
    for cached in (wide, *groups.values()):
        cached.unpersist()
    return spark.createDataFrame(
        rows,
        "recipe string, n_input bigint, n_after_dedup bigint, n_after_price bigint, "
        "n_after_iqr bigint, price_sum bigint",
    )


def listing_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles of the clean-listing columns as the price model sees them."""
    return feature_roles(current_clean(spark, data_dir).drop("id"), PRICE, "integer")


def assign_listing_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous folds of the clean listings in id order."""
    return assign_kfold(current_clean(spark, data_dir), "id", 5)


SNAPSHOT_SCHEMA = [f for f in S.CLEAN_LISTINGS.fields if f.name != "id"]


def snapshot_path(store: TableStore) -> str:
    return store.path("snapshots", "initial_data.csv")


def take_snapshot(spark: SparkSession, data_dir: str) -> str:
    """Export the stored clean table to the CSV snapshot (fails if it is missing)."""
    store = store_for(spark, data_dir)
    clean_df = store.read(CLEAN_TABLE, S.CLEAN_LISTINGS)
    return write_csv_snapshot(clean_df, snapshot_path(store), "id")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql import types as T

    return read_csv_snapshot(spark, path, T.StructType(SNAPSHOT_SCHEMA))


def snapshot_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and clean, export the CSV snapshot and read it back with line numbers."""
    stored_clean(spark, data_dir)
    return read_snapshot(spark, take_snapshot(spark, data_dir))


# ---------------------------------------------------------------- listing feature matrices


def _roles_of(df: DataFrame, candidate_types: str) -> dict[str, list[str]]:
    roles = {r.column_name: r.role for r in feature_roles(df, PRICE, candidate_types).collect()}
    out: dict[str, list[str]] = {"binary": [], "categorical": [], "numeric": []}
    for c in df.columns:
        if roles.get(c) in out:
            out[roles[c]].append(c)
    return out


def price_feature_matrix(clean_df: DataFrame) -> DataFrame:
    """Long (id, position, feature, value): binary integers unchanged, other
    integers and doubles standardised over all rows, in that group order."""
    from cleanfit.operators import features as FT

    roles = _roles_of(clean_df.drop("id"), "integer")
    scaled_cols = roles["categorical"] + roles["numeric"]
    stats = FT.fit_standard_scaler(clean_df, scaled_cols)
    parts = [FT.passthrough_long(clean_df, "id", roles["binary"]), FT.scaled_long(clean_df, "id", stats)]
    return FT.positioned(parts, "id", roles["binary"] + scaled_cols)


def prepare_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price model's feature matrix over the stored clean listings."""
    return price_feature_matrix(current_clean(spark, data_dir))


def notebook_b_feature_matrix(clean_df: DataFrame) -> DataFrame:
    """Long (id, position, feature, value): two-valued integers dropped, other
    integers ordered-target-encoded on price in id order, doubles scaled."""
    from cleanfit.operators import features as FT

    roles = _roles_of(clean_df.drop("id"), "integer")
    stats = FT.fit_standard_scaler(clean_df, roles["numeric"])
    parts = [
        FT.ordered_target_encoding(clean_df, "id", roles["categorical"], PRICE),
        FT.scaled_long(clean_df, "id", stats),
    ]
    return FT.positioned(parts, "id", roles["categorical"] + roles["numeric"])


def listing_features_notebook_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing features of the notebook_b variant over the stored clean listings."""
    return notebook_b_feature_matrix(current_clean(spark, data_dir))


def notebook_a_feature_matrix(rows: DataFrame) -> DataFrame:
    """Long (flat_id, position, feature, value): two-valued boolean and integer
    columns one-hot encoded, other integers ordered-target-encoded on price in
    flat_id order, doubles scaled."""
    from cleanfit.functions.columns import is_boolean, is_fractional, is_integral
    from cleanfit.operators import features as FT

    feats = rows.drop(KEY)
    counts = {r.column_name: r.n_distinct for r in distinct_counts(feats, "t").collect()}
    binary, cats, nums = [], [], []
    for f in feats.schema.fields:
        if f.name == PRICE:
            continue
        if is_boolean(f.dataType) or is_integral(f.dataType):
            (binary if counts[f.name] == 2 else cats).append(f.name)
        elif is_fractional(f.dataType):
            nums.append(f.name)
    one_hot = FT.fit_one_hot(rows, binary)
    stats = FT.fit_standard_scaler(rows, nums)
    order = [n for n, _, _ in FT.one_hot_features(one_hot)] + cats + nums
    parts = [
        FT.one_hot_long(rows, KEY, one_hot),
        FT.ordered_target_encoding(rows, KEY, cats, PRICE),
        FT.scaled_long(rows, KEY, stats),
    ]
    return FT.positioned(parts, KEY, order)


def listing_features_notebook_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing features of the notebook_a variant over its cleaning recipe's rows."""
    rows = clean_steps(current_wide(spark, data_dir), NOTEBOOK_A).result
    return notebook_a_feature_matrix(rows)


# ---------------------------------------------------------------- fence stability


def fence_stability(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """IQR fences fitted on each of k contiguous folds (in flat_id order) of the
    rows entering the live outlier filter, beside the fences of all those rows.

    One row per (fold, column): n non-NULL values in the fold, the fold's lower
    and upper fences, and the full-data fences. Wide gaps between folds mean the
    filter's outcome depends on which slice of listings it was fitted on.
    """
    from cleanfit.operators.profiling import unpivot_values

    priced = _fence_input(spark, data_dir)
    cols = numeric_columns(priced, exclude=[KEY])
    folds = assign_kfold(priced, KEY, k)
    long = unpivot_values(priced.join(folds, KEY), cols, ["fold"])
    per_fold = exact_quantiles(long, "v", [0.25, 0.75], ["fold", "column_name"], names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fold_fences = per_fold.select(
        "fold",
        "column_name",
        F.col("n").cast("long").alias("n"),
        (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
        (F.col("q3") + 1.5 * iqr).alias("upper_fence"),
    )
    full = C.iqr_fences(priced, cols).select(
        "column_name", F.col("lower_fence").alias("full_lower_fence"), F.col("upper_fence").alias("full_upper_fence")
    )
    return fold_fences.join(full, "column_name").select(
        "fold", "column_name", "n", "lower_fence", "upper_fence", "full_lower_fence", "full_upper_fence"
    )
