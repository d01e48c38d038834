"""Reports over tagged question posts.

Two views of a post's tags are used.  The *raw tokens* split the tag string on
the literal ``|`` and keep every token as written (empty and repeated ones
too); they feed the exact-text tag counts.  The *tag set* trims, lower-cases,
drops empty tokens and keeps each tag once per post; it feeds the per-year,
pair and graph reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.tags import split_literal, tag_set
from ordermill.operators.filters import filter_since_year
from ordermill.operators.ranking import top_k, top_k_per_group
from ordermill.sinks.warehouse import WarehouseTable, read
from ordermill.tables import read_table, table_path


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "question_posts")


def tag_tokens(posts: DataFrame) -> DataFrame:
    """One row per raw tag token: post_id, creation_date, 1-based pos, tag."""
    return posts.select(
        "post_id",
        "creation_date",
        F.posexplode(split_literal("tags")).alias("pos", "tag"),
    ).withColumn("pos", (F.col("pos") + F.lit(1)).cast("int"))


def count_tokens(posts: DataFrame) -> DataFrame:
    """Occurrences of every raw token (exact text), repeats within a post counted each time."""
    tokens = posts.select(F.explode(split_literal("tags")).alias("tag"))
    return tokens.groupBy("tag").agg(F.count(F.lit(1)).alias("c"))


def post_tag_sets(posts: DataFrame) -> DataFrame:
    """One row per (post, normalised tag) with the post's creation date."""
    return posts.select("post_id", "creation_date", F.explode(tag_set("tags")).alias("tag"))


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw tag token with its number of occurrences across all posts."""
    return count_tokens(_posts(spark, tables_dir))


def run_top_tags(posts: DataFrame, since_year: int = 2014, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw tags on posts from ``since_year`` on; ties by tag (binary order).

    The year test is a comparison with the year's first instant, so it is
    pushed into the scan; only ``creation_date`` and ``tags`` are read.
    """
    recent = filter_since_year(posts.select("creation_date", "tags"), "creation_date", since_year)
    return top_k(count_tokens(recent), k, [F.desc("c"), F.asc("tag")])


def top_tags_since_year(spark: SparkSession, tables_dir: str, year: int = 2014, k: int = 10) -> DataFrame:
    """The posts table read as a warehouse table, then :func:`run_top_tags`."""
    posts = read(spark, WarehouseTable(path=table_path(tables_dir, "question_posts")))
    return run_top_tags(posts, year, k)


def post_tags_unnested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw tag token of each post, with its position."""
    return tag_tokens(_posts(spark, tables_dir))


def tags_since_year_filtered(spark: SparkSession, tables_dir: str, year: int = 2014) -> DataFrame:
    """Posts from ``year`` on, with their tags split into an array (order and empty tokens kept)."""
    posts = filter_since_year(_posts(spark, tables_dir), "creation_date", year)
    return posts.select("post_id", "creation_date", split_literal("tags").alias("tag_list"))


def yearly_tag_posts(posts: DataFrame) -> DataFrame:
    """Posts per (year, normalised tag)."""
    return (
        post_tag_sets(posts)
        .select(F.year("creation_date").alias("year"), "tag")
        .groupBy("year", "tag")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def tag_posts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar year and normalised tag, the posts carrying the tag."""
    return yearly_tag_posts(_posts(spark, tables_dir))


def top_tags_per_year(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most used normalised tags of each year, ranked 1..k (ties by tag)."""
    yearly = yearly_tag_posts(_posts(spark, tables_dir))
    ranked = top_k_per_group(yearly, ["year"], k, [F.desc("posts"), F.asc("tag")])
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "tag", "posts")


def tag_pairs(posts: DataFrame) -> DataFrame:
    """One row per post and unordered pair of distinct normalised tags (tag_a < tag_b).

    Pairs are generated inside each row from its own sorted tag set, so the
    work is bounded by the tags of one post; no join is involved.
    """
    sets = posts.select("post_id", F.array_sort(tag_set("tags")).alias("s"))
    pairs = F.flatten(
        F.transform(
            "s",
            lambda x, i: F.transform(
                F.slice("s", i + 2, F.greatest(F.size("s"), F.lit(1))),
                lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")),
            ),
        )
    )
    return sets.select("post_id", F.explode(pairs).alias("p")).select("post_id", "p.tag_a", "p.tag_b")


def pair_counts(posts: DataFrame) -> DataFrame:
    return tag_pairs(posts).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def tag_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per unordered pair of distinct normalised tags used together."""
    return pair_counts(_posts(spark, tables_dir))
