"""Assign page numbers to search pages by following their pagination links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from saleyard.operators.joins import fits_broadcast, lookup_join
from saleyard.session import materialize


def number_pages(pages: DataFrame) -> DataFrame:
    """Compute ``first_page_id``, ``page_no`` and ``is_last`` for each page.

    ``first_page_id`` and ``page_no`` are null if the page's pagination chain is broken.
    """
    links = materialize(
        pages.select("page_id", "prev_page_id", "search_key").distinct()
    )
    pages_with_next = links.select(
        col("prev_page_id").alias("page_id"), lit(False).alias("is_last")
    )
    return (
        links.join(_trace_to_first_page(links), "page_id", "left")
        .join(pages_with_next.distinct(), "page_id", "left")
        .select("page_id", "search_key", "first_page_id", "page_no", "is_last")
        .fillna({"is_last": True})
    )


def _trace_to_first_page(links: DataFrame) -> DataFrame:
    """Resolve each page's first page and page number using pointer jumping.

    Each page points to an ancestor (``anchor``) ``hops`` pages back, and each iteration replaces
    that pointer with the ancestor's own. The distance doubles, so a chain of n pages takes about
    log2(n) iterations. Pages with a missing ancestor are dropped. If an iteration resolves no new
    pages, the remaining ones are unresolvable (e.g. on a cycle) and are dropped too.
    """
    is_resolved = col("arrived")
    prev_page_id = col("prev_page_id")
    state = links.select(
        "page_id",
        coalesce(prev_page_id, "page_id").alias("anchor"),
        prev_page_id.isNotNull().cast("bigint").alias("hops"),
        prev_page_id.isNull().alias("arrived"),
    )
    can_broadcast = fits_broadcast(state)
    n_partitions = max(links.rdd.getNumPartitions(), 1)
    prev_n_resolved = 0
    while True:
        n_pages, n_resolved = state.agg(count("*"), count_if(is_resolved)).first()
        if n_resolved in (n_pages, prev_n_resolved):
            break
        prev_n_resolved = n_resolved
        ancestors = state.toDF("anchor", "next_anchor", "more_hops", "arrived")
        joined = lookup_join(
            state.filter(~is_resolved).drop("arrived"),
            ancestors,
            ["anchor"],
            "inner",
            can_broadcast,
        )
        total_hops = col("hops") + col("more_hops")
        next_state = state.filter(is_resolved).union(
            joined.select("page_id", "next_anchor", total_hops, "arrived")
        )
        state = materialize(next_state.coalesce(n_partitions))
    return state.filter(is_resolved).select(
        "page_id",
        col("anchor").alias("first_page_id"),
        (col("hops") + 1).alias("page_no"),
    )
