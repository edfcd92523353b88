"""Which API pages are still to be fetched, from the pages that landed and the repositories asked for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.operators.sync import fetch_work_list, repos_to_sync
from forgelens.sources.api_pages import PAGE_KEY, PATH, classified_pages, vhas_key, vinteger_only

FIRST_LISTS = ("meta", "commits", "pulls", "issues", "contributors")
FULL_PAGE = 100  # a list goes on behind a page with this many elements


def _page(entity: Column, parent: Column, page: Column, landed: bool = False, reason: Column | None = None) -> Column:
    return F.struct(entity.alias("entity"), parent.cast("long").alias("parent_number"), page.cast("int").alias("page"),
                    F.lit(landed).alias("landed"), (F.lit(None) if reason is None else reason).cast("string").alias("reason"))


def _known_and_implied(api_pages: DataFrame) -> DataFrame:
    """Every landed page, and the pages that its content calls for.

    A full page calls for the next one, a pull request for its reviews and an
    issue for its comments.
    """
    entity, is_pull = F.col("entity"), F.col("entity") == "pulls"
    listed = F.when(F.col("reason").isNull() & (entity != "meta"), F.try_variant_get("v", "$", "array<variant>"))
    pages = classified_pages(api_pages).withColumn("items", F.coalesce(listed, F.array().cast("array<variant>")))

    def child(item: Column) -> Column:
        number = vinteger_only("$.number", item)
        has_list = is_pull | ((entity == "issues") & ~vhas_key("pull_request", item))
        return F.when(has_list & number.isNotNull(),
                      _page(F.when(is_pull, "reviews").otherwise("comments"), number, F.lit(1)))

    goes_on = ~entity.isin("meta", "reviews", "comments") & (F.size("items") >= FULL_PAGE)
    own = F.array(_page(entity, F.col("parent_number"), F.col("page"), True, F.col("reason")),
                  F.when(goes_on, _page(entity, F.col("parent_number"), F.col("page") + 1)))
    found = F.array_compact(F.concat(own, F.transform("items", child)))
    return pages.select(*PATH, F.explode(found).alias("p")).select(*PATH, "p.*")


def fetch_plan(api_pages: DataFrame, requests: DataFrame, repositories: DataFrame) -> DataFrame:
    """Pages to fetch until all requested and partly landed repositories are complete.

    ``reason`` is 'missing' for a page that never landed, and otherwise says what is
    wrong with its latest copy. Each page is listed once.
    """
    new = fetch_work_list(repos_to_sync(requests, repositories)).toDF(*PATH)
    starts = api_pages.select(*PATH).unionByName(new).distinct().select(*PATH, F.explode(F.array(*[
        _page(F.lit(name), F.lit(None), F.lit(1)) for name in FIRST_LISTS])).alias("p")).select(*PATH, "p.*")
    lists = api_pages.groupBy(*PATH, "entity", "parent_number").agg(F.max("page").alias("last")).where("last > 1")
    before = lists.withColumn("page", F.explode(F.sequence(F.lit(1), F.col("last") - 1))).select(
        *PATH, _page(F.col("entity"), F.col("parent_number"), F.col("page")).alias("p")).select(*PATH, "p.*")
    pages = _known_and_implied(api_pages).unionByName(starts).unionByName(before).groupBy(*PAGE_KEY).agg(
        F.max("landed").alias("landed"), F.max("reason").alias("reason"))
    return pages.where(~F.col("landed") | F.col("reason").isNotNull()).select(
        *PAGE_KEY, F.coalesce("reason", F.lit("missing")).alias("reason"))
