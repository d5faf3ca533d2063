"""Typed tables from landing data: tags, apps and reviews.

Each load normalises the landing rows with column expressions, then keeps one
row per key with a ``row_number() = 1`` window. Spark plans that as a per-key
group limit, which keeps only one candidate per key and task before the shuffle,
and column pruning reaches through it, so callers that need a few columns only
shuffle those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.functions.columns import (
    epoch_to_timestamp, map_figure, required, strict_decimal, strict_integer)

# A good review file: digits plus ".json"; "-failed.json" and anything else are skipped.
GOOD_REVIEW_FILE = r"^[0-9]+\.json$"

APP_COLUMNS = ("appid", "name", "reviews", "release_date", "tagids",
               "publishers", "developers", "price")

REVIEW_COLUMNS = ("recommendationid", "appid", "author", "review", "timestamp_created",
                  "timestamp_updated", "voted_up", "votes_funny", "weighted_vote_score",
                  "comment_count", "steam_purchase", "received_for_free",
                  "written_during_early_access", "primarily_steam_deck")


def keep_one_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per key, the first row by ``order``; other rows are dropped whole."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


# ---------------------------------------------------------------------------
# tags
# ---------------------------------------------------------------------------

def normalize_tags(tag_list: DataFrame) -> DataFrame:
    """Landing tag rows to typed rows: integer tag id (blanks allowed), name verbatim."""
    return tag_list.select(
        strict_integer("tagid", "int", "tagid").alias("tagid"),
        F.col("name").alias("tagname"),
        "tag_pos",
    )


def load_tags(tag_list: DataFrame) -> DataFrame:
    """The ``tags`` table: one row per tag id, the name of the last element winning.

    The winning name is kept verbatim, NULL included, so every id appears.
    """
    typed = normalize_tags(tag_list)
    return keep_one_per_key(typed, ["tagid"], [F.col("tag_pos").desc()]).select("tagid", "tagname")


# ---------------------------------------------------------------------------
# apps
# ---------------------------------------------------------------------------

def normalize_apps(store_items: DataFrame) -> DataFrame:
    """Store items to ``apps`` rows, keeping the landing order columns.

    * review summary: the three figures of ``summary_filtered`` as int; a missing
      struct, map or key gives 0, a NULL value stays NULL;
    * release date: UTC timestamp of the release epoch; missing, NULL or 0 is NULL;
    * tags in order, ``[]`` when NULL; publisher and developer names in order,
      ``[]`` when the list or ``basic_info`` is NULL;
    * price: cents / 100; a missing map or key is 0.00, a NULL value stays NULL.

    A NULL app id or a figure that is not a whole number fails the job.
    """
    summary = F.col("reviews.summary_filtered")
    release = F.col("release.steam_release_date")
    offer = F.col("best_purchase_option")
    cents = map_figure(offer, "final_price_in_cents", "bigint", 0, "final_price_in_cents")
    price = (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(12,2)")
    return store_items.select(
        required("appid", "appid").cast("int").alias("appid"),
        "name",
        F.struct(
            map_figure(summary, "review_count", "int", 0, "review_count").alias("total_reviews"),
            map_figure(summary, "percent_positive", "int", 0, "percent_positive").alias("percent_positive"),
            map_figure(summary, "review_score", "int", 0, "review_score").alias("review_score"),
        ).alias("reviews"),
        F.when(release.isNull() | (release == 0), F.lit(None))
         .otherwise(epoch_to_timestamp(release)).alias("release_date"),
        F.coalesce(F.col("tags"), F.array().cast("array<struct<tagid:int,weight:int>>")).alias("tagids"),
        _names("publishers").alias("publishers"),
        _names("developers").alias("developers"),
        price.alias("price"),
        "batch_file", "item_pos",
    )


def _names(field: str) -> Column:
    """Names of a publisher or developer list in order; ``[]`` when it is missing."""
    return F.coalesce(F.transform(F.col(f"basic_info.{field}"), lambda p: p["name"]),
                      F.array().cast("array<string>"))


def load_apps(store_items: DataFrame) -> DataFrame:
    """The ``apps`` table: one row per app, the last landed record winning whole.

    "Last" is the largest (batch file name in byte order, position in the file),
    so the result does not depend on the order files were listed in.
    """
    typed = normalize_apps(store_items)
    latest = keep_one_per_key(typed, ["appid"],
                              [F.col("batch_file").desc(), F.col("item_pos").desc()])
    return latest.select(*APP_COLUMNS)


def app_summary(apps: DataFrame) -> DataFrame:
    """Flat per-app columns most reports read: ids, name, figures, price, release."""
    return apps.select(
        "appid", "name",
        F.col("reviews.total_reviews").alias("total_reviews"),
        F.col("reviews.percent_positive").alias("percent_positive"),
        "release_date", "price", "tagids", "publishers",
    )


# ---------------------------------------------------------------------------
# reviews
# ---------------------------------------------------------------------------

def good_review_records(review_records: DataFrame) -> DataFrame:
    """Records of good review files only, with ``appid`` taken from the file name."""
    return (review_records.where(F.col("file_name").rlike(GOOD_REVIEW_FILE))
            .withColumn("appid", F.regexp_extract("file_name", r"^([0-9]+)", 1).cast("int")))


def normalize_reviews(records: DataFrame) -> DataFrame:
    """Good-file review records to ``reviews`` rows, keeping the landing order columns.

    The author id becomes a bigint, 0 when the author or the id is missing; the
    other author fields are copied (NULL without an author). Epochs become UTC
    timestamps (epoch 0 is 1970-01-01) and the vote score an exact decimal.
    """
    author = F.col("author")
    steamid = F.coalesce(strict_integer("author.steamid", "bigint", "steamid"), F.lit(0).cast("bigint"))
    return records.select(
        strict_integer("recommendationid", "bigint", "recommendationid").alias("recommendationid"),
        "appid",
        F.struct(
            steamid.alias("steamid"),
            author["num_games_owned"].alias("num_games_owned"),
            author["num_reviews"].alias("num_reviews"),
            author["playtime_forever"].alias("playtime_forever"),
            author["playtime_last_two_weeks"].alias("playtime_last_two_weeks"),
            author["playtime_at_review"].alias("playtime_at_review"),
            epoch_to_timestamp(author["last_played"]).alias("last_played"),
        ).alias("author"),
        "review",
        epoch_to_timestamp("timestamp_created").alias("timestamp_created"),
        epoch_to_timestamp("timestamp_updated").alias("timestamp_updated"),
        "voted_up", "votes_funny",
        strict_decimal("weighted_vote_score", "decimal(38,20)", "weighted_vote_score")
        .alias("weighted_vote_score"),
        "comment_count", "steam_purchase", "received_for_free",
        "written_during_early_access", "primarily_steam_deck",
        (author.isNull() | author["steamid"].isNull()).alias("anonymous"),
        "file_name", "rec_pos",
    )


def load_reviews(review_records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The ``reviews`` table: good files only, the first record of each review id winning.

    "First" is the smallest (file name in byte order, position in the file), so
    later copies and edits, in the same file or another app's, are ignored.
    ``extra`` keeps more columns of the winning record: ``anonymous`` (the author
    or its id was missing), ``file_name`` or ``rec_pos``.
    """
    typed = normalize_reviews(good_review_records(review_records))
    first = keep_one_per_key(typed, ["recommendationid"], [F.col("file_name"), F.col("rec_pos")])
    return first.select(*REVIEW_COLUMNS, *extra)


def review_keys(reviews: DataFrame) -> DataFrame:
    """The narrow columns of loaded reviews that the similarity build needs."""
    return reviews.select("appid", F.col("author.steamid").alias("steamid"))
