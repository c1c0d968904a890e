"""Graph analyses of page redirects and of accounts linked by shared usernames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_extract_all,
    when,
)

from pagetide.operators.graphs import connected_components, resolve_link_chains
from pagetide.operators.joins import lookup_join, salted_join
from pagetide.operators.latest import current_pages, filled
from pagetide.session import checkpoint, checkpoint_with_metrics

# A redirect's comment contains its target title in double brackets.
WIKILINK_PATTERN = r"(?s)\[\[(.*?)\]\]"


def redirect_targets(creations: DataFrame) -> DataFrame:
    """Follow each redirect to its final page and set its status to resolved, broken or loop.

    A title resolves to the matching page with the highest id in the same domain.
    """
    is_redirect = coalesce("page_is_redirect", lit(False))
    target_title = get(regexp_extract_all("comment", lit(WIKILINK_PATTERN)), 0)
    pages = checkpoint(
        current_pages(
            creations,
            "page_title",
            is_redirect.alias("is_redirect"),
            when(is_redirect, target_title).alias("title"),
        )
    )
    title_lookup = (
        pages.filter(filled("page_title"))
        .groupBy("domain", col("page_title").alias("title"))
        .agg(
            F.max("page_id").alias("target"),
            max_by("is_redirect", "page_id").alias("leads_on"),
        )
    )
    redirects = pages.filter("is_redirect").select(
        "domain", col("page_id").alias("node"), "title"
    )
    links = salted_join(redirects, title_lookup, ["domain", "title"], "left")
    is_terminal = ~coalesce("leads_on", lit(False))

    is_resolved = col("ended") & isnotnull("target")
    status = (
        when(is_resolved, "resolved").when(col("ended"), "broken").otherwise("loop")
    )
    return resolve_link_chains(
        links.withColumn("ended", is_terminal), ["domain"]
    ).select(
        "domain",
        col("node").alias("page_id"),
        status.alias("status"),
        when(is_resolved, col("target")).alias("final_page_id"),
        when(is_resolved, col("hops").cast("int")).alias("hops"),
    )


def linked_accounts(user_time_table: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared username, with totals for each group.

    Each account is linked only to the lowest user id with the same name, avoiding all-pairs edges.
    """
    user_names = checkpoint(
        user_time_table.groupBy("user_id", "user_text").agg(
            count("page_id").alias("pages")
        )
    )
    shared_names = (
        user_names.groupBy("user_text")
        .agg(F.min("user_id").alias("lowest"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    user_names = checkpoint(
        salted_join(user_names, shared_names, ["user_text"], "left")
    )
    components = connected_components(
        user_names.select("user_id", "lowest").toDF("a", "b")
    )

    # Attribute each name to its lowest user id so that it is counted once per group.
    is_lowest_id = isnull("lowest") | (col("lowest") == col("user_id"))
    accounts, metrics = checkpoint_with_metrics(
        user_names.groupBy("user_id")
        .agg(count_if(is_lowest_id).alias("names"), F.sum("pages").alias("pages"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select(
            "user_id", coalesce("root", "user_id").alias("group_id"), "names", "pages"
        )
    )
    group_totals = accounts.groupBy("group_id").agg(
        count("*").alias("group_accounts"),
        F.sum("names").alias("group_names"),
        F.sum("pages").alias("group_pages"),
    )
    # The size of accounts is an upper bound: group_totals has no more rows and the same row width.
    joined = lookup_join(
        accounts, group_totals, ["group_id"], lookup_bytes=metrics["bytes"]
    )
    return joined.select("user_id", *group_totals.columns)
